"""Validation, feature encoding and derived metrics for loan forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farmcredit.domain import ASSET_FIELDS, FORM_FIELDS, RATIO_WITHOUT_INCOME, FormField


def _domain_check_sql(field: FormField) -> str:
    if field.bounds:
        low, high = field.bounds
        return f"{field.name} >= {low} AND {field.name} <= {high}"
    return f"{field.name} IN ({', '.join(map(repr, field.choices))})"


def is_valid_form() -> Column:
    """Return a filter for valid forms. It uses only simple comparisons to allow predicate pushdown."""
    return F.expr(" AND ".join(map(_domain_check_sql, FORM_FIELDS)))


def violations() -> Column:
    """Return the comma-separated names of all fields that are null or outside their domain."""
    violation_exprs = (
        f"if({_domain_check_sql(field)}, NULL, '{field.name}')" for field in FORM_FIELDS
    )
    return F.expr(f"concat_ws(',', {', '.join(violation_exprs)})")


def encode_features() -> dict[str, Column]:
    """Encode the features as doubles, in model order. Categorical fields are 1 only on an exact match."""
    return {
        field.name: F.expr(
            f"if({field.name} = '{field.encoded_as_one}', 1D, 0D)"
            if field.encoded_as_one
            else f"cast({field.name} AS double)"
        )
        for field in FORM_FIELDS
    }


def loan_to_income() -> Column:
    """Return the ratio of loan amount to annual income, or a high sentinel value if income is zero or negative."""
    return F.expr(f"""CASE WHEN income_annum > 0 THEN loan_amount / income_annum
                 WHEN income_annum <= 0 THEN {RATIO_WITHOUT_INCOME}D END""")


def total_assets() -> Column:
    """Return the sum of the four asset values, or null if any is null or the sum overflows a bigint."""
    exact_sum = " + ".join(f"cast({name} AS decimal(19, 0))" for name in ASSET_FIELDS)
    return F.expr(f"try_cast({exact_sum} AS bigint)")
