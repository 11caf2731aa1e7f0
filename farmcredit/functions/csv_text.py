"""Column expressions for parsing individual CSV lines.

Uploaded files vary in column order and count. Spark's CSV reader applies one schema to all
files by position, so lines are split here and matched to their own file's header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farmcredit.functions.parsing import lower_ascii

# Matches a comma and the following field. Possessive quantifiers keep matching linear in the line length.
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?+)*+)'
# Skips an optional byte order mark and empty lines, then captures one line without its LF or CRLF.
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def extract_first_line(content_col: str) -> Column:
    """Return the first non-empty line of a file's contents, or an empty string if there is none."""
    return F.regexp_extract(content_col, _FIRST_LINE_PATTERN, 1)


def split_fields(line_col: str) -> Column:
    """Split a line on commas outside double quotes. Fields are unquoted but not trimmed."""
    return F.expr(
        f"""CASE WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
                 ELSE transform(
                     regexp_extract_all(concat(',', {line_col}), r'{_FIELD_PATTERN}', 1),
                     field -> if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field))
            END"""
    )


def has_unclosed_quote(line_col: str) -> Column:
    """Return whether a line has an odd number of double quotes, e.g. because it was truncated mid-field."""
    return F.expr(
        f"""(octet_length({line_col}) - octet_length(replace({line_col}, '"', ''))) % 2 = 1"""
    )


def _normalize_column_name(header: Column) -> Column:
    return lower_ascii(
        F.btrim(F.regexp_replace(header, "[^A-Za-z0-9]+", "_"), F.lit("_"))
    )


def column_names(headers_col: str) -> Column:
    """Normalize header fields to lower snake case, e.g. ``Crop Yield (kg/ha)`` to ``crop_yield_kg_ha``."""
    return F.transform(headers_col, _normalize_column_name)


def flag_duplicate_names(names_col: str) -> Column:
    """Return a boolean array flagging the column names that appear more than once in a header."""
    return F.expr(
        f"transform({names_col}, name -> size({names_col}) - size(array_remove({names_col}, name)) > 1)"
    )
