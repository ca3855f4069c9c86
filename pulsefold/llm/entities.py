"""Column expressions for detecting personal data (PII) in text and generating surrogates."""

import hmac
from functools import reduce
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import bind_once, alias_columns
from pulsefold.llm.person_names import GIVEN_NAMES, LETTERS, SURNAME_ENDINGS, TITLES

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE_PATTERN = "|".join(TITLES)
_SURNAME_PATTERN = (
    rf"(?=\p{{Lu}}){_START}(?:{_GIVEN_NAME_PATTERN}|(?:{_TITLE_PATTERN})\.?) "
    rf"(?!(?:{_GIVEN_NAME_PATTERN}|{_TITLE_PATTERN}){_END})(\p{{Lu}}\p{{Ll}}{{2,40}}){_END}"
)

# Patterns for each entity kind, in order of precedence: (prefix to preserve, value to replace).
ENTITY_PATTERNS = {
    "email": (
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    "secret": (
        r"(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)"
        r"[\"']? ?(?:= ?[\"']?|: ?[\"'])"
        r"|(?:AKIA|gh[oprsu]_|sk[_-](?:live_)?)(?=\w{16})",
        r"[\w+/=!#$%*@-]{6,512}+",
    ),
    "iban": (r"[A-Z]{2}", r"\d\d(?: ?[A-Z\d]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    "ip": (r"(?<!\d\.)", rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)"),
    "ssn": ("", r"\d{3}-\d\d-\d{4}"),
    "card": (r"(?<!\d\.)", r"[2-6]\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})"),
    "phone": (r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"),
    "foreign_phone": (r"\+(?:\d{1,3}[ .-]|\d)", r"\d(?:[ .-]?\d){7,12}"),
    "given_name": (r"(?=\p{Lu})", _GIVEN_NAME_PATTERN),
}

# Entity kinds whose separators are ignored when comparing mentions.
_NUMERIC_KINDS = ("iban", "ssn", "card", "phone", "foreign_phone")

# Short names and addresses can exhaust the available surrogates, so add one letter for every
# this many attempts.
_ATTEMPTS_PER_LENGTH = 4


def build_mention_pattern(text: Column) -> Column:
    """Build a regex matching all `ENTITY_PATTERNS` and every surname detected in `text`."""
    static_pattern = "|".join(
        f"(?:{prefix})(?:{value})" for prefix, value in ENTITY_PATTERNS.values()
    )
    surnames = F.array_distinct(F.regexp_extract_all(text, F.lit(_SURNAME_PATTERN), 1))
    alternatives = F.concat_ws("|", F.lit(static_pattern), surnames)
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into its `kind`, normalized `identity`, `lead` (prefix) and `value`."""

    def build_struct(kind: str, prefix: Column) -> Column:
        value = F.substr(mention, F.length(prefix) + 1)
        if kind in _NUMERIC_KINDS:
            identity = F.regexp_replace(
                mention if kind == "iban" else value, r"[^A-Z\d]", ""
            )
        else:
            identity = value if kind == "secret" else F.lower(value)
        prefix, value = (F.lit(""), mention) if kind == "iban" else (prefix, value)
        kind = F.lit(kind.removeprefix("foreign_"))
        return F.struct(
            *alias_columns(kind=kind, identity=identity, lead=prefix, value=value)
        )

    parsed_by_kind = (
        F.when(
            mention.rlike(f"^(?:{prefix})(?:{value})$"),
            build_struct(
                kind, F.regexp_extract(mention, f"^({prefix})(?:{value})$", 1)
            ),
        )
        for kind, (prefix, value) in ENTITY_PATTERNS.items()
    )
    return F.coalesce(*parsed_by_kind, build_struct("surname", F.lit("")))


def match_original_format(surrogate: Column, kind: Column, value: Column) -> Column:
    """Apply the separators (numeric kinds) or casing (other kinds) of `value` to its surrogate."""

    def substitute_char(original: Column, i: Column) -> Column:
        position = F.regexp_count(F.left(value, i + 1), F.lit(r"[A-Z\d]"))
        replacement = F.substr(surrogate, position, F.lit(1))
        return F.when(original.rlike(r"[A-Z\d]"), replacement).otherwise(original)

    def match_case(replacement: Column, original: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(replacement)).otherwise(
            replacement
        )

    characters = F.when(
        kind.isin(*_NUMERIC_KINDS), F.transform(F.split(value, ""), substitute_char)
    ).otherwise(F.zip_with(F.split(surrogate, ""), F.split(value, ""), match_case))
    return F.array_join(characters, "")


def build_given_name_surrogates(secret: str) -> dict[str, str]:
    """Map each lowercase given name to a surrogate of the same script and gender.

    The mapping is a cyclic permutation of each group of names, keyed by `secret`.
    """
    surrogates = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            (name.lower() for name in names),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        surrogates.update(zip(cycle, cycle[1:] + cycle[:1]))
    return surrogates


def draw(kind: Column, identity: Column, attempt: Column, secret: str) -> Column:
    """Generate a pseudorandom surrogate with the same kind and format as `identity`.

    The result is deterministic for a given `secret` and `attempt`.
    """
    retry_padding = F.repeat(F.lit("a"), (attempt / _ATTEMPTS_PER_LENGTH).cast("int"))

    def generate_surrogate(seed: Column) -> Column:
        def randomize(
            prefix: str = "", suffix: str = "", padding: Column | None = None
        ) -> Column:
            head, body, tail = (
                F.regexp_extract(identity, f"^({prefix})(.+?)({suffix})$", group)
                for group in (1, 2, 3)
            )
            body = body if padding is None else F.concat(body, padding)
            return F.concat(head, _randomize_characters(body, seed), tail)

        octets = (_random_int_below(seed, i, 254 if i else 223) + 1 for i in range(4))
        return (
            F.when(kind == "email", randomize(suffix=r"\.[^.]+", padding=retry_padding))
            .when(
                kind == "surname",
                randomize(
                    suffix="|".join([*SURNAME_ENDINGS, ""]), padding=retry_padding
                ),
            )
            .when(kind == "ip", F.concat_ws(".", *octets))
            .when(kind == "card", bind_once(randomize(prefix=r"\d"), _with_luhn_digit))
            .when(
                kind == "iban",
                bind_once(randomize(prefix="[A-Z]{2}"), _with_iban_check_digits),
            )
            .when(kind == "secret", randomize(padding=retry_padding))
            .otherwise(randomize())
        )

    return bind_once(
        _keyed_digest(secret, F.concat_ws(":", kind, attempt, identity)),
        generate_surrogate,
    )


def _keyed_digest(secret: str, message: Column) -> Column:
    """Compute an HMAC-style nested SHA-256 digest using two keys derived from `secret`."""
    inner_key, outer_key = (
        hmac.digest(secret.encode(), label, "sha256").hex() for label in (b"in", b"out")
    )
    return F.sha2(
        F.concat(F.lit(outer_key), F.sha2(F.concat(F.lit(inner_key), message), 256)),
        256,
    )


def _random_int_below(seed: Column, index: Column | int, limit: Column | int) -> Column:
    """Return a pseudorandom integer in [0, `limit`), determined by `seed` and `index`."""
    digest = F.sha2(F.concat_ws(":", seed, F.lit(index)), 256)
    return (F.conv(F.left(digest, F.lit(12)), 16, 10).cast("long") % limit).cast("int")


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Randomize each letter and digit within its character class. Hex strings remain valid hex."""

    def select_alphabet(character: Column, is_hex: Column) -> Column:
        known_alphabets = [
            digits,
            ascii_uppercase,
            *(letters for alphabets in LETTERS.values() for letters in alphabets),
        ]
        rules = [
            (is_hex & F.lit("abcdef").contains(character), "abcdef"),
            *(
                (F.lit(letters).contains(character), letters)
                for letters in known_alphabets
            ),
            *(
                (character.rlike(rf"\p{{Is{script}}}"), alphabets[-1])
                for script, alphabets in LETTERS.items()
            ),
            (character.rlike(r"[\p{L}\p{N}]"), LETTERS["Latin"][-1]),
        ]
        return reduce(lambda acc, rule: acc.when(*rule), rules, F).otherwise(character)

    def replace_characters(value: Column) -> Column:
        return F.transform(
            F.split(value, ""),
            lambda character, i: bind_once(
                select_alphabet(character, value.rlike(r"^[\da-f]{8,}$")),
                lambda alphabet: F.substr(
                    alphabet,
                    _random_int_below(seed, i, F.length(alphabet)) + 1,
                    F.lit(1),
                ),
            ),
        )

    return F.array_join(bind_once(text, replace_characters), "")


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of a payment card number with a valid Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    weighted_digits = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, i: digit.cast("int") * (2 - i % 2),
    )
    total = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n),
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(account: Column) -> Column:
    """Return the IBAN with its check digits recomputed (ISO 7064, modulo 97)."""
    country = F.left(account, F.lit(2))
    bban = F.substr(account, F.lit(5))
    values = F.transform(
        F.split(F.concat(bban, country, F.lit("00")), ""),
        lambda character: F.conv(character, 36, 10).cast("int"),
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), bban)
