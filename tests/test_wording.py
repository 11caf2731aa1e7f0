"""Tests for number formatting, lending rule thresholds, and explanation and prompt text."""

import random
import re

import pytest
from pyspark.sql import functions as F

from farmcredit.functions.formatting import format_money, format_percent, format_ratio
from farmcredit.functions.wording import build_applicant_prompt
from farmcredit.operators.assessment import add_decision_columns, explain
from farmcredit.plans.advice import build_applicant_prompts
from farmcredit.sources.local import create_small_dataframe
from tests.builders import make_application, make_raw_df
from tests.expected import index_by_key, get_reference_rows


def explain_form(spark, probability, **overrides):
    applications_df = make_raw_df(
        spark, "loan_applications", [make_application(1, **overrides)]
    )
    return explain(
        add_decision_columns(
            applications_df.withColumn("p_approved", F.lit(probability).cast("double"))
        )
    )


def apply_formatter(spark, formatter, values, sql_type="double"):
    df = create_small_dataframe(
        spark, [{"value": value} for value in values], f"value {sql_type}"
    )
    return df.select(formatter("value")).toArrow().column(0).to_pylist()


def test_format_ratio_rounds_exact_binary_value(spark):
    rng = random.Random(1)
    values = [thousandths / 1000 for thousandths in range(-3000, 3000)] + [
        2.0**63,
        -(2.0**63),
        1e15 + 0.125,
        1e12,
    ]
    values += [rng.uniform(-1, 1) * 2 ** rng.randrange(-20, 63) for _ in range(5000)]
    assert apply_formatter(spark, format_ratio, values) == [
        f"{value:.2f}x" for value in values
    ]


def test_format_percent_uses_one_decimal_place(spark):
    values = [step / 2000 for step in range(2001)]
    assert apply_formatter(spark, format_percent, values) == [
        f"{value:.1%}" for value in values
    ]


def test_format_money_uses_thousands_separators(spark):
    formatted = apply_formatter(
        spark, format_money, [0, -5, 5_000_000, 2**63 - 1, None], "bigint"
    )
    assert formatted == ["₹0", "₹-5", "₹5,000,000", "₹9,223,372,036,854,775,807", None]


@pytest.mark.parametrize(
    ("probability", "score", "income", "amount", "codes", "phrases"),
    [
        (
            0.95,
            760,
            5_000_000,
            10_000_000,
            ("strong", "excellent", None),
            ["95.0%", "760", "2.00x", "₹5,000,000"],
        ),
        (0.95, 750, 5_000_000, 10_000_000, ("strong", "good", None), ["750 (good)"]),
        (
            0.9,
            800,
            5_000_000,
            10_000_000,
            ("conditional", None, None),
            ["90.0%", "800", "2.00x", "co-signer"],
        ),
        (0.9004, 800, 5_000_000, 10_000_000, ("strong", "excellent", None), ["90.0%"]),
        (0.99, 300, 100_000, 5_000_000, ("strong", "good", None), ["50.00x"]),
        (0.7, 700, 800_000, 100_000, ("conditional", None, None), ["0.12x"]),
        (0.7, 700, 4_000_000, 10_700_000, ("conditional", None, None), ["2.67x"]),
        (
            0.5,
            700,
            5_000_000,
            10_000_000,
            ("rejected", None, "multiple_factors"),
            ["50.0%", "2. Add a co-signer"],
        ),
        (
            0.2,
            650,
            2_000_000,
            6_000_000,
            ("rejected", None, "multiple_factors"),
            ["80.0%", "3. Ask"],
        ),
        (
            0.2,
            640,
            1_900_000,
            7_600_000,
            ("rejected", None, "low_score,high_ratio,low_income"),
            ["640", "4.00x", "3. Ask"],
        ),
        (0.2, 700, 1_000_000, 1_000_000, ("rejected", None, "low_income"), ["1. Ask"]),
        (
            0.2,
            700,
            0,
            1_000_000,
            ("rejected", None, "high_ratio,low_income"),
            ["999.00x", "1. Borrow", "2. Ask"],
        ),
        (
            0.2,
            700,
            -5,
            1_000_000,
            ("rejected", None, "high_ratio,low_income"),
            ["999.00x"],
        ),
        (
            0.2,
            700,
            100_000,
            100_000_000,
            ("rejected", None, "high_ratio,low_income"),
            ["1000.00x"],
        ),
    ],
)
def test_lending_rules_at_boundary_values(
    spark, probability, score, income, amount, codes, phrases
):
    row = explain_form(
        spark, probability, cibil_score=score, income_annum=income, loan_amount=amount
    ).first()
    assert (row.tier, row.score_band, row.reasons) == codes
    assert [phrase for phrase in phrases if phrase not in row.explanation] == []


def test_error_is_not_explained_as_rejection(spark):
    row = explain_form(spark, None, cibil_score=None).first()
    assert (row.loan_status, row.confidence, row.tier) == ("Error", 0.0, "error")
    assert (row.reasons, row.recommendations, row.explanation) == (
        None,
        None,
        "The assessment failed.",
    )


def test_prompt_lists_application_then_decision_then_instructions(spark):
    assessed_df = explain_form(
        spark, 0.125, applicant_id=424242, remarks="private note", bank_asset_value=1234
    )
    prompt = assessed_df.select(
        build_applicant_prompt("1. Cibil Score: 0.812")
    ).first()[0]
    form_values = [
        "700",
        "₹5,000,000",
        "₹10,000,000",
        "12 months",
        "Graduate",
        "No",
        "Dependents: 2",
        "₹1,234",
    ]
    instructions = ["why", "three recommendations", "risk factors", "under 200 words"]
    positions = [
        prompt.index(part)
        for part in [
            *form_values,
            "Rejected",
            "87.5%",
            "1. Cibil Score: 0.812",
            *instructions,
        ]
    ]
    assert positions == sorted(positions)
    assert "424242" not in prompt and "private note" not in prompt


def test_every_prompt_includes_application_details_and_top_features(spark, awkward_dir):
    feature_text = index_by_key(
        get_reference_rows("top_feature_summary", awkward_dir), "model_name"
    )["approval"]["feature_text"]
    for row in build_applicant_prompts(spark, awkward_dir).collect():
        pattern = ".*".join(
            map(re.escape, [*row.details.split("|"), row.loan_status, feature_text])
        )
        assert re.search(pattern, row.prompt, re.DOTALL)
