"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs unclosed quotes, trims numbers and assumes one column order for all
files. Submitted files differ in column order and must be validated line by line, so these
expressions split and cast the fields instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from riskloom.functions.numbers import array_literal
from riskloom.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING

# Tokens parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

_VALUE_PATTERNS = {
    INT: r"-?[0-9]++",
    BIGINT: r"-?[0-9]++",
    # Require at least one digit, and limit the integer part to avoid overflowing to infinity.
    DOUBLE: r"-?(?=\.?[0-9])0*+[0-9]{0,308}+(?:\.[0-9]*+)?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BOOLEAN: r"(?i:1|0|true|false)",
}

# Possessive quantifiers keep the match iterative, so very long fields cannot overflow the stack.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of fields, or return null if it has an unclosed quote."""
    sep = rf"\{separator}"
    field_pattern = rf'(?:"{_QUOTED_CONTENT_PATTERN}"[^{sep}]*+|[^"{sep}][^{sep}]*+|)'
    terminated_line = F.concat(line, F.lit(separator))
    is_well_formed = terminated_line.rlike(rf"\A(?:{field_pattern}{sep})*+\z")
    quoted_fields = F.regexp_extract_all(
        terminated_line, F.lit(f"({field_pattern}){sep}"), 1
    )
    # Most lines contain no quotes, and a plain split is several times faster than regex extraction.
    return F.when(~line.contains('"'), F.split(line, sep)).when(
        is_well_formed, F.transform(quoted_fields, _unquote)
    )


def is_missing(text: Column) -> Column:
    """Check whether the text is one of `NULL_TOKENS`."""
    return F.array_contains(array_literal(NULL_TOKENS, STRING), text)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse the text as `data_type`, returning null if it is missing or invalid."""
    if data_type == STRING:
        return F.when(~is_missing(text), text)
    return F.when(
        text.rlike(rf"\A{_VALUE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
