"""Column expressions that format values for display to applicants and farmers."""

from string import Formatter, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# At or above this magnitude, format_number uses a double's shortest representation, not its exact binary value.
_EXACT_FORMAT_LIMIT = "1e12D"


def format_fixed(column: str, scale: int) -> Column:
    """Format a double of up to 2**63 with ``scale`` decimal places and no thousands separators.

    The exact binary value is rounded half to even.
    """
    even_part = (
        f"2 * cast(cast(({column} - {column} % 2) / 2 AS bigint) AS decimal(19, 0))"
    )
    remainder = (
        f"cast(format_number({column} % 2, {scale}) AS decimal({scale + 1}, {scale}))"
    )
    return F.expr(
        f"""CASE WHEN abs({column}) < {_EXACT_FORMAT_LIMIT} THEN replace(format_number({column}, {scale}), ',', '')
                 ELSE cast({even_part} + {remainder} AS string) END"""
    )


def format_ratio(ratio: str) -> Column:
    """Format a ratio with two decimal places, e.g. ``2.50x``."""
    return F.concat(format_fixed(ratio, 2), F.lit("x"))


def format_percent(share: str) -> Column:
    """Format a fraction between 0 and 1 as a percentage with one decimal place, e.g. ``93.5%``."""
    return F.expr(f"concat(format_number({share} * 100, 1), '%')")


def format_money(rupees: str) -> Column:
    """Format an amount as whole rupees with thousands separators, e.g. ``₹5,000,000``."""
    return F.expr(f"concat('₹', format_number({rupees}, 0))")


def format_title(name_col: str) -> Column:
    """Convert a snake case name to title case, e.g. ``cibil_score`` to ``Cibil Score``.

    ``initcap`` gives the same result but spends seconds loading Unicode tables on every executor.
    """
    capitalized = f"concat(translate(left(word, 1), '{ascii_lowercase}', '{ascii_uppercase}'), substr(word, 2))"
    return F.expr(
        f"array_join(transform(split({name_col}, '_'), word -> {capitalized}), ' ')"
    )


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the given expression, falling back to the column of that name."""
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(F.lit(literal_text))
        if name:
            parts.append(
                values[name] if name in values else F.expr(f"cast({name} AS string)")
            )
    return F.concat(*parts)
