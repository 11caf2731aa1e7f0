"""Strict parsing of manually entered text. Invalid values become null instead of raising an error."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_MEASURE_PATTERN = r"[ \t]*[0-9]{1,9}(\.[0-9]+)?[ \t]*"
_ID_PATTERN = r"[ \t]*[0-9]{1,18}[ \t]*"
_INTEGER_PATTERN = r" *-?[0-9]+ *"


def _cast_if_matches(text_col: str, pattern: str, sql_type: str) -> Column:
    return F.expr(
        rf"CASE WHEN {text_col} RLIKE r'\A{pattern}\z' THEN try_cast({text_col} AS {sql_type}) END"
    )


def parse_measure(text_col: str) -> Column:
    """Parse an unsigned decimal number. NaN and values with signs, units, commas or exponents become null."""
    return _cast_if_matches(text_col, _MEASURE_PATTERN, "double")


def parse_id(text_col: str) -> Column:
    """Parse an ID of 1 to 18 ASCII digits."""
    return _cast_if_matches(text_col, _ID_PATTERN, "bigint")


def parse_integer(text_col: str, sql_type: str) -> Column:
    """Parse an integer, possibly negative, that fits in ``sql_type``."""
    return _cast_if_matches(text_col, _INTEGER_PATTERN, sql_type)


def is_blank(text_col: str) -> Column:
    """Return whether the text is empty or contains only spaces and tabs."""
    return F.expr(rf"{text_col} RLIKE r'\A[ \t]*\z'")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_crop(text_col: str) -> Column:
    """Trim a crop name and lowercase its ASCII letters. Blank names become null."""
    return F.nullif(lower_ascii(F.btrim(text_col, F.lit(" \t"))), F.lit(""))
