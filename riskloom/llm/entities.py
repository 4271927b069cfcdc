"""Recognising personal data in text, in built-in functions alone.

E-mail addresses, telephone, payment card and social security numbers and IPv4 addresses are known
by their form. People are known by a listed given name or a title in front of a capitalised word.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.names import GENDERS, SCRIPTS, TITLES
from riskloom.llm.spans import let

# The country code of a telephone number, which identifies nobody.
COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_PATTERN = r"[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,126}\p{L}{2,}+"
_NUMBER_PATTERNS_BY_KIND = {
    "ipv4": rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .-]?\d){8})\d{1,3}(?:[ .-]?\d{1,4}){2,5}"
    ),
}

_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,3}+"
_GIVEN_NAME_PATTERN = "|".join(
    name for s in SCRIPTS for names in s.given_names for name in names.split()
)
_TITLE_PATTERN = "|".join(TITLES)
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"

# Cheap tests come first in each pattern, so that the lists of names are seldom gone through.
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}})(?:{_GIVEN_NAME_PATTERN})(?= )"
    rf"|(?=\p{{Lu}}\p{{Ll}})(?<=\p{{Lu}}\p{{Ll}}{{1,10}}\.? )"
    rf"(?<={_WORD_START}(?:{_GIVEN_NAME_PATTERN}|(?:{_TITLE_PATTERN})\.?) )(?!(?:{_TITLE_PATTERN}){_WORD_END}){_NAME_PATTERN}"
)
_NUMBER_PATTERN = rf"(?=[\d(+])(?<!\d\.)(?:{'|'.join(_NUMBER_PATTERNS_BY_KIND.values())}){_WORD_END}(?!\.\d)"

BASE_MENTION_PATTERN = rf"{_WORD_START}(?:(?<![._%+-]){_EMAIL_PATTERN}|{_NUMBER_PATTERN}|{_PERSON_PATTERN})"


def build_mention_pattern(text: Column) -> Column:
    """`ANY_MENTION`, extended by the names found in this text, wherever else they stand in it."""
    names = F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"{_WORD_START}(?:{_PERSON_PATTERN})"), 0)
    )
    alternatives = F.concat_ws("|", F.lit("(?!)"), names)
    opening = rf"{BASE_MENTION_PATTERN}|(?=\p{{Lu}}){_WORD_START}(?:"
    return F.concat(F.lit(opening), alternatives, F.lit(f"){_WORD_END}"))


def classify_mention(mention: Column) -> Column:
    """What a match is, or null for a number of a card's length that fails the Luhn check."""
    is_valid = luhn_sum(extract_digits(mention)) % 10 == 0
    kind = F.when(mention.contains("@"), "email")
    for name, pattern in _NUMBER_PATTERNS_BY_KIND.items():
        checked = F.when(is_valid, name) if name == "card" else name
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), checked)
    return kind.when(
        mention.rlike(f"^(?:{_GIVEN_NAME_PATTERN})$"), "given_name"
    ).otherwise("family_name")


def normalize_mention(kind: Column, mention: Column) -> Column:
    """What all ways of writing the same entity have in common."""
    number = extract_digits(F.regexp_replace(mention, COUNTRY_CODE_PATTERN, ""))
    return (
        F.when(kind == "email", F.lower(mention))
        .when(kind.isin("card", "ssn", "phone"), number)
        .otherwise(mention)
    )


def gender_index(kind: Column, name: Column) -> Column:
    """A name's place in `GENDERS`. A family name without a feminine form counts as male."""
    female = [name for script in SCRIPTS for name in script.given_names[0].split()]
    feminine = "|".join(
        rf"^\p{{Is{s.name}}}.*{s.feminine_family_name}" for s in SCRIPTS
    )
    is_female = F.when(kind == "given_name", name.isin(female)).otherwise(
        name.rlike(feminine)
    )
    return F.when(is_female, GENDERS.index("female")).otherwise(GENDERS.index("male"))


def extract_digits(text: Column) -> Column:
    """A text without anything but its digits."""
    return F.regexp_replace(text, r"\D", "")


def split_characters(text: Column) -> Column:
    """A text's code points, as an array."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def luhn_sum(number: Column) -> Column:
    """The checksum of a card number's digits, which is a multiple of ten for a valid one."""

    def worth(digit: Column, place: Column) -> Column:
        return let(
            digit.cast("int") * (1 + place % 2),
            lambda n: F.when(n > 9, n - 9).otherwise(n),
        )

    values = F.transform(split_characters(F.reverse(number)), worth)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)
