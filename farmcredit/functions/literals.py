"""Helpers for rendering Python values as Spark SQL literals."""


def double_sql(value: float) -> str:
    """Return the exact SQL literal for a finite double. Without the ``D`` suffix, Spark would parse a decimal."""
    return f"({float(value)!r}D)"
