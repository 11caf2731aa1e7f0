"""Date and ``TIMESTAMP_NTZ`` expressions. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a date or ``TIMESTAMP_NTZ`` value to the first day of its month."""
    return F.expr(f"trunc(cast({timestamp_col} AS date), 'MM')")


def is_before(timestamp_col: str, cutoff: str) -> Column:
    """Return whether a ``TIMESTAMP_NTZ`` value is before ``cutoff``, an ISO date or timestamp string."""
    return F.col(timestamp_col) < F.to_timestamp_ntz(F.lit(cutoff))
