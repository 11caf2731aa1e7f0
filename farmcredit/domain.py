"""Loan form fields, farm measures and lending rules shared by all jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FormField:
    """A loan form field with its inclusive bounds or allowed values."""

    name: str
    sql_type: str
    bounds: tuple[int, int] | None = None
    choices: tuple[str | int, ...] = ()
    encoded_as_one: str | None = None


MIN_SCORE, MAX_SCORE = 300, 900
MIN_AMOUNT, MAX_AMOUNT = 100_000, 100_000_000

# Form fields and their domains, in the feature order expected by the approval models.
FORM_FIELDS = (
    FormField(
        "education",
        "string",
        choices=("Graduate", "Not Graduate"),
        encoded_as_one="Graduate",
    ),
    FormField(
        "self_employed",
        "string",
        choices=("Salaried", "Self Employed"),
        encoded_as_one="Self Employed",
    ),
    FormField("no_of_dependents", "int", (0, 10)),
    FormField("income_annum", "bigint", (MIN_AMOUNT, MAX_AMOUNT)),
    FormField("loan_amount", "bigint", (MIN_AMOUNT, MAX_AMOUNT)),
    FormField("loan_term", "int", choices=(6, 12, 24, 36, 60, 84, 120, 180, 240, 360)),
    FormField("cibil_score", "int", (MIN_SCORE, MAX_SCORE)),
    FormField("residential_assets_value", "bigint", (0, 100_000_000)),
    FormField("commercial_assets_value", "bigint", (0, 100_000_000)),
    FormField("luxury_assets_value", "bigint", (0, 50_000_000)),
    FormField("bank_asset_value", "bigint", (0, 50_000_000)),
)
APPLICATION_FEATURES = tuple(field.name for field in FORM_FIELDS)
CATEGORICAL_FIELDS = tuple(field.name for field in FORM_FIELDS if field.encoded_as_one)
ASSET_FIELDS = (
    "residential_assets_value",
    "commercial_assets_value",
    "luxury_assets_value",
    "bank_asset_value",
)

# Step sizes for loan amounts and credit bureau scores on the form.
AMOUNT_STEP = 100_000
SCORE_STEP = 10

# Lending rules. Comparisons are strict: a value equal to a threshold does not cross it.
APPROVAL_THRESHOLD = 0.5
STRONG_APPROVAL_THRESHOLD = 0.9
MIN_LENDING_SCORE = 650
EXCELLENT_SCORE = 750
MAX_LOAN_TO_INCOME = 3
TYPICAL_INCOME = 2_000_000
RATIO_WITHOUT_INCOME = 999

# Farm features, in the order expected by the default risk models.
REPORTED_MEASURES = ("farm_size_ha", "fertilizer_kg", "crop_yield_kg_ha")
DISTRICT_MEASURES = ("rainfall_mm", "soil_quality")
MEASURES = REPORTED_MEASURES + DISTRICT_MEASURES
FARM_SCORE = "synthetic_agri_cibil"
RISK_FEATURES = (*MEASURES, FARM_SCORE)

# Names under which the deployed forest models are stored.
APPROVAL_MODEL = "approval"
CANDIDATE_MODEL = "approval_candidate"
RISK_MODEL = "default_risk"

# Raw scores and stored forest probabilities have nine decimal places. Scaling them to
# fixed-point integers makes ties exact.
FIXED_POINT_SCALE = 10**9
