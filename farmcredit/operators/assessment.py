"""Assessing and explaining loan forms. Rows are independent, so batch and streaming inputs both work."""

from pyspark.sql import Column, DataFrame

from farmcredit.functions import decisions, form, wording
from farmcredit.models.forest import StoredForest
from farmcredit.operators.keyed import get_latest_per_key

APPLICATION_ORDER = ("submitted_at", "application_id")
DECISION_COLUMNS = ("loan_status", "confidence", "tier")


def approval_probability(forest: StoredForest) -> Column:
    """Return the model's approval probability. Forms that fail validation aren't scored and get null."""
    return forest.probability(
        *form.encode_features().values(), where=form.is_valid_form()
    )


def add_decision_columns(scored: DataFrame) -> DataFrame:
    """Add the decision columns and financial metrics to forms that already have ``p_approved``."""
    return scored.withColumns(
        {
            "loan_status": decisions.loan_status("p_approved"),
            "confidence": decisions.confidence("p_approved"),
            "tier": decisions.tier("p_approved"),
            "loan_to_income": form.loan_to_income(),
            "total_assets": form.total_assets(),
        }
    )


def score_forms(forms: DataFrame, forest: StoredForest) -> DataFrame:
    """Add ``p_approved``, which is null for forms that fail validation."""
    return forms.withColumn("p_approved", approval_probability(forest))


def assess_forms(forms: DataFrame, forest: StoredForest) -> DataFrame:
    """Validate and score every form and add its decision. Invalid forms get an error outcome."""
    return add_decision_columns(score_forms(forms, forest))


def add_reason_codes(assessed: DataFrame) -> DataFrame:
    """Add the rule-based codes: ``score_band``, ``reasons`` and ``recommendations``."""
    return assessed.withColumns(
        {
            "score_band": decisions.score_band(),
            "reasons": decisions.rejection_reasons(),
            "recommendations": decisions.recommendations(),
        }
    )


def explain(assessed: DataFrame) -> DataFrame:
    """Add the reason codes and their human-readable ``explanation``.

    Figures are formatted once, before the text is built. Formatting them in each tier's text makes the
    generated code too long for the JVM to compile.
    """
    figures = wording.explanation_figures()
    return (
        add_reason_codes(assessed)
        .withColumns(figures)
        .withColumn("explanation", wording.explanation())
        .drop(*figures)
    )


def latest_applications(applications: DataFrame) -> DataFrame:
    """Return the full row of each applicant's latest application, dropping rows with a null ``applicant_id``."""
    return get_latest_per_key(
        applications.filter("applicant_id IS NOT NULL"),
        ["applicant_id"],
        APPLICATION_ORDER,
    )
