"""Lookup tables for detecting person names and generating replacements."""

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Anna Barbara Carmen Catherine Elena Elizabeth Emily Emma Hannah Isabel Jennifer
        Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Olivia Patricia Sabine Sarah
        Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """
        Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier John José
        Joseph Juan Klaus Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas
        William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}

# Honorifics that precede a surname.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Gendered suffixes of Slavic and Greek surnames.
SURNAME_ENDINGS = "ova ov ska ski ová ова ов ева ев ина ин ская ский ου ος ης".split()

# Sets of interchangeable lowercase letters, by script. Unlisted letters are replaced with one from
# the script's last set.
LETTERS = {
    "Latin": ("aeiou", "àáâäèéêëíîïóôöùúûü", "bcdfghjklmnpqrstvwxyz"),
    "Cyrillic": ("аеиоуыэюя", "бвгджзклмнпрстфхцчш"),
    "Greek": ("αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρτφχψ"),
    "Arabic": ("بتثجحخدذرزسشصضطظعغفقكلمنهوي",),
    "Hebrew": ("אבגדהוזחטיכלמנסעפצקרשת",),
    "Han": ("王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗",),
}
