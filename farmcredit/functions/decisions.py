"""Loan decisions derived from approval probabilities, with rule-based reasons and recommendations.

A null probability means the form could not be scored. The rules never change a decision and
do not explain the model's prediction; use ``StoredForest.contributions`` for that.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from farmcredit.domain import (
    APPROVAL_THRESHOLD,
    EXCELLENT_SCORE,
    MIN_LENDING_SCORE,
    MAX_LOAN_TO_INCOME,
    STRONG_APPROVAL_THRESHOLD,
    TYPICAL_INCOME,
)


@dataclass(frozen=True)
class RejectionRule:
    """A SQL condition with the reason and recommendation codes for rejected applications that match it."""

    condition: str
    reason: str
    recommendation: str


REJECTION_RULES = (
    RejectionRule(f"cibil_score < {MIN_LENDING_SCORE}", "low_score", "raise_score"),
    RejectionRule(
        f"loan_to_income > {MAX_LOAN_TO_INCOME}",
        "high_ratio",
        "borrow_less_or_earn_more",
    ),
    RejectionRule(f"income_annum < {TYPICAL_INCOME}", "low_income", "smaller_loan"),
)
DEFAULT_REASON = "multiple_factors"
DEFAULT_RECOMMENDATIONS = ("strengthen_finances", "add_cosigner", "smaller_loan")


def prediction(prob_col: str) -> Column:
    """Return the predicted class: 1 if the probability exceeds the approval threshold, otherwise 0."""
    return F.expr(f"cast({prob_col} > {APPROVAL_THRESHOLD}D AS int)")


def loan_status(prob_col: str) -> Column:
    """Return ``Approved`` or ``Rejected``, or ``Error`` if the probability is null."""
    return F.expr(f"""CASE WHEN {prob_col} IS NULL THEN 'Error'
                 WHEN {prob_col} > {APPROVAL_THRESHOLD}D THEN 'Approved'
                 ELSE 'Rejected' END""")


def confidence(prob_col: str) -> Column:
    """Return the probability of the predicted class, or 0 if the form could not be scored."""
    return F.expr(
        f"coalesce(if({prob_col} > {APPROVAL_THRESHOLD}D, {prob_col}, 1 - {prob_col}), 0D)"
    )


def tier(prob_col: str) -> Column:
    """Return the decision tier: ``strong`` or ``conditional`` for approvals, otherwise ``rejected`` or ``error``."""
    return F.expr(f"""CASE WHEN {prob_col} IS NULL THEN 'error'
                 WHEN {prob_col} > {STRONG_APPROVAL_THRESHOLD}D THEN 'strong'
                 WHEN {prob_col} > {APPROVAL_THRESHOLD}D THEN 'conditional'
                 ELSE 'rejected' END""")


def score_band() -> Column:
    """Return the credit score band (``excellent`` or ``good``) for strong approvals, or null for other tiers."""
    return F.expr(
        f"CASE WHEN tier = 'strong' THEN if(cibil_score > {EXCELLENT_SCORE}, 'excellent', 'good') END"
    )


def _triggered_rule_codes(
    get_code: Callable[[RejectionRule], str], default: str
) -> Column:
    codes = ", ".join(
        f"if({rule.condition}, '{get_code(rule)}', NULL)" for rule in REJECTION_RULES
    )
    return F.expr(
        f"CASE WHEN tier = 'rejected' THEN coalesce(nullif(concat_ws(',', {codes}), ''), '{default}') END"
    )


def rejection_reasons() -> Column:
    """Return the comma-separated reason codes of all rules a rejection triggers, or null for other tiers."""
    return _triggered_rule_codes(lambda rule: rule.reason, DEFAULT_REASON)


def recommendations() -> Column:
    """Return the recommendation codes corresponding to ``rejection_reasons``."""
    return _triggered_rule_codes(
        lambda rule: rule.recommendation, ",".join(DEFAULT_RECOMMENDATIONS)
    )
