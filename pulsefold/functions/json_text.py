"""JSON serialization using string concatenation in the JVM.

`to_json` cannot indent output or avoid scientific notation for large doubles, and re-encoding every
document in Python would cost more than downsampling it. Instead, Python renders a template once
and Spark fills in the values.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnOrName, as_column

_PLACEHOLDER = "\0"


def json_string(text: ColumnOrName) -> Column:
    """Encode `text` as a JSON string, escaping only the characters that JSON requires."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def json_ascii_string(text: ColumnOrName) -> Column:
    """Encode `text` as a JSON string in printable ASCII, for portability across encodings."""

    def escape(character: Column) -> Column:
        json_escaped = F.regexp_extract(json_string(character), '"(.*)"', 1)
        utf16_hex = F.translate(
            F.hex(F.encode(character, "UTF-16BE")), "ABCDEF", "abcdef"
        )
        hex_escaped = F.regexp_replace(utf16_hex, "....", r"\\u$0")
        return F.when(character.rlike(r"[ -~\x08\f\n\r\t]"), json_escaped).otherwise(
            hex_escaped
        )

    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.concat(
        F.lit('"'), F.array_join(F.transform(characters, escape), ""), F.lit('"')
    )


def format_json_integer(number: ColumnOrName) -> Column:
    return F.coalesce(as_column(number).cast("string"), F.lit("null"))


def json_decimal(number: ColumnOrName) -> Column:
    """Format a number that has at most two decimals in fixed-point notation, e.g. 10.0 or -0.75."""
    number = as_column(number)
    formatted = F.call_function("format_number", number, F.lit("0.0#"))
    return F.coalesce(
        F.when(F.abs(number) < 1e7, number.cast("string")), formatted, F.lit("null")
    )


def build_json_fragments(
    template: dict, indent: int | None = None, margin: str = ""
) -> list[Column]:
    """Render `template` as alternating literals and values, starting and ending with a literal.

    Columns in `template` must already be JSON-encoded. Without `indent` there is no whitespace
    between tokens; with it, `margin` is prepended to every line except the first.
    """
    values = []

    def add_placeholder(value: Column) -> str:
        values.append(value)
        return _PLACEHOLDER

    separators = (",", ": " if indent else ":")
    text = json.dumps(
        template, default=add_placeholder, indent=indent, separators=separators
    )
    prefix, *literals = text.replace("\n", f"\n{margin}").split(
        json.dumps(_PLACEHOLDER)
    )
    fragments = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        fragments += [value, F.lit(literal)]
    return fragments


def format_json_object(
    template: dict, indent: int | None = None, margin: str = ""
) -> Column:
    """Render `template` as a JSON string column. See `build_json_fragments` for formatting."""
    return F.concat(*build_json_fragments(template, indent, margin))
