"""Message templates for applicants and farmers, and prompt templates for text generators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farmcredit.domain import ASSET_FIELDS, MIN_LENDING_SCORE, MAX_SCORE, MIN_SCORE
from farmcredit.functions.decisions import (
    DEFAULT_REASON,
    DEFAULT_RECOMMENDATIONS,
    REJECTION_RULES,
)
from farmcredit.functions.formatting import (
    fill_template,
    format_money,
    format_percent,
    format_ratio,
)

ADVICE_WORD_LIMIT = 200
NO_IMPORTANCES_MESSAGE = "Feature importance not available"

_EXPLANATION_TEMPLATES = {
    "strong": (
        "Approved on a strong application, with {confidence} confidence.\n"
        "- Credit score: {cibil_score} ({score_band})\n"
        "- Loan against yearly income: {ratio}\n"
        "- Yearly income: {income}\n"
        "We expect that you can repay this loan."
    ),
    "conditional": (
        "Approved on conditions, with {confidence} confidence.\n"
        "- Credit score: {cibil_score}\n"
        "- Loan against yearly income: {ratio}\n"
        "More documents or a co-signer would strengthen your case."
    ),
    "rejected": "Rejected, with {confidence} confidence.\nWhat stands in the way:\n{issues}\nWhat you can do:\n{steps}",
}
_FAILURE_MESSAGE = "The assessment failed."

_ISSUE_TEMPLATES = {
    "low_score": "- Your credit score of {cibil_score} is too low",
    "high_ratio": "- The loan is high at {ratio} your yearly income",
    "low_income": "- Your income is lower than that of a typical borrower",
    "multiple_factors": "- Multiple factors add up to too much risk",
}
_RECOMMENDATION_MESSAGES = {
    "raise_score": f"Raise your credit score above {MIN_LENDING_SCORE}",
    "borrow_less_or_earn_more": "Borrow less or earn more",
    "smaller_loan": "Ask for a smaller loan",
    "strengthen_finances": "Strengthen your finances",
    "add_cosigner": "Add a co-signer",
}

_APPLICANT_PROMPT = (
    "You advise people who have applied for a loan. This is one application:\n{details}\n\n"
    "Decision of the model: {loan_status}, with a confidence of {confidence}.\n\n"
    "What the model weighs most, over all applications:\n{feature_text}\n\n"
    "Say why the model decided so. Give three recommendations if the loan was rejected, "
    "and name the risk factors if it was approved. "
    f"Be friendly and concrete, and answer in under {ADVICE_WORD_LIMIT} words."
)

_FARMER_PROMPT = (
    "You advise farmers who want a loan. This is one farm:\n"
    "Farm size: {farm_size_ha} ha\n"
    "Fertilizer: {fertilizer_kg} kg\n"
    "Crop yield: {crop_yield_kg_ha} kg/ha\n"
    "Rainfall: {rainfall_mm} mm a year\n"
    "Soil quality: {soil_quality} out of 10\n"
    f"Credit score: {{synthetic_agri_cibil}} on a scale of {MIN_SCORE} to {MAX_SCORE}\n"
    "Probability of default: {risk}\n\n"
    "What the default model weighs most, over all farms:\n{feature_text}\n\n"
    "{advice}\n\n"
    "Write this farmer step-by-step advice on raising the score and securing a loan."
)
_ACTIONS_HEADING = "Changes that would raise the score, each taken on its own:\n"
_ACTION_LINE = "{no}. {action}: score +{gain}, to {score}"
_NO_IMPROVEMENT_MESSAGE = "None of the farm changes on offer would raise the score."


def _format_rejection_issues(ratio: Column) -> Column:
    lines = [
        F.when(
            F.expr(rule.condition),
            fill_template(_ISSUE_TEMPLATES[rule.reason], ratio=ratio),
        )
        for rule in REJECTION_RULES
    ]
    default_line = F.when(
        F.expr(f"reasons = '{DEFAULT_REASON}'"), _ISSUE_TEMPLATES[DEFAULT_REASON]
    )
    return F.concat_ws("\n", *lines, default_line)


def _format_recommendations() -> Column:
    lines, line_number_sql = [], "1"
    for rule in REJECTION_RULES:
        line = F.concat(
            F.expr(f"cast({line_number_sql} AS string)"),
            F.lit(f". {_RECOMMENDATION_MESSAGES[rule.recommendation]}"),
        )
        lines.append(F.when(F.expr(rule.condition), line))
        line_number_sql += f" + cast({rule.condition} AS int)"
    default_lines = "\n".join(
        f"{i}. {_RECOMMENDATION_MESSAGES[code]}"
        for i, code in enumerate(DEFAULT_RECOMMENDATIONS, 1)
    )
    return F.concat_ws(
        "\n", *lines, F.when(F.expr(f"reasons = '{DEFAULT_REASON}'"), default_lines)
    )


def explanation_figures() -> dict[str, Column]:
    """Return the formatted confidence and ratio columns used by ``explanation``. Both are null for the error tier."""
    figures = {
        "_quoted_confidence": format_percent("confidence"),
        "_quoted_ratio": format_ratio("loan_to_income"),
    }
    return {
        name: F.when(F.expr("tier != 'error'"), figure)
        for name, figure in figures.items()
    }


def explanation() -> Column:
    """Build the rule-based explanation for an assessed form.

    Requires ``score_band``, ``reasons`` and the columns from ``explanation_figures``.
    """
    ratio = F.col("_quoted_ratio")
    values = {
        "confidence": F.col("_quoted_confidence"),
        "ratio": ratio,
        "income": format_money("income_annum"),
        "issues": _format_rejection_issues(ratio),
        "steps": _format_recommendations(),
    }
    tier_explanations = [
        F.when(F.expr(f"tier = '{tier}'"), fill_template(template, **values))
        for tier, template in _EXPLANATION_TEMPLATES.items()
    ]
    return F.coalesce(*tier_explanations, F.lit(_FAILURE_MESSAGE))


def format_application_details() -> dict[str, Column]:
    """Format the eleven form fields for display, keyed by label in prompt order."""
    asset_labels = (
        "Residential assets",
        "Commercial assets",
        "Luxury assets",
        "Bank assets",
    )
    return {
        "Credit score": F.expr("cast(cibil_score AS string)"),
        "Yearly income": format_money("income_annum"),
        "Loan amount": format_money("loan_amount"),
        "Loan term": fill_template("{loan_term} months"),
        "Education": F.col("education"),
        "Self-employed": F.expr("if(self_employed = 'Self Employed', 'Yes', 'No')"),
        "Dependents": F.expr("cast(no_of_dependents AS string)"),
        **{
            label: format_money(name) for label, name in zip(asset_labels, ASSET_FIELDS)
        },
    }


def build_applicant_prompt(feature_text: str) -> Column:
    """Build the prompt for explaining a decision. IDs and remarks are omitted because it is sent off the cluster."""
    details = [
        F.concat(F.lit(f"{label}: "), value)
        for label, value in format_application_details().items()
    ]
    return fill_template(
        _APPLICANT_PROMPT,
        details=F.concat_ws("\n", *details),
        confidence=format_percent("confidence"),
        feature_text=F.lit(feature_text),
    )


def format_farm_advice(outcomes_col: str) -> Column:
    """Format the outcomes of a farm's best actions as a numbered list, or a fallback message if there are none."""

    def format_line(outcome: Column, index: Column) -> Column:
        values = {
            "action": outcome.action,
            "gain": outcome.score_gain,
            "score": outcome.new_score,
        }
        return fill_template(_ACTION_LINE, no=index + 1, **values)

    advice = F.concat(
        F.lit(_ACTIONS_HEADING),
        F.array_join(F.transform(outcomes_col, format_line), "\n"),
    )
    return F.when(F.expr(f"size({outcomes_col}) > 0"), advice).otherwise(
        _NO_IMPROVEMENT_MESSAGE
    )


def build_farmer_prompt(feature_text: str) -> Column:
    """Build the prompt for a farmer's action plan from a row of the farmer report."""
    return fill_template(
        _FARMER_PROMPT,
        risk=format_percent("default_probability"),
        feature_text=F.lit(feature_text),
    )
