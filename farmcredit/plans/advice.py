"""Build LLM prompts and generate advice for applicants and farmers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import APPROVAL_MODEL, FARM_SCORE, RISK_MODEL
from farmcredit.functions import wording
from farmcredit.models.forest import StoredForest
from farmcredit.models.generators import ChatEndpoint
from farmcredit.operators.actions import with_advice
from farmcredit.operators.advice import Advisor, generate_advice
from farmcredit.operators.assessment import explain
from farmcredit.plans import inputs
from farmcredit.sources.files import Folder
from farmcredit.sources.raw import raw_path
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import materialize, resolve_output_dir

GENERATOR_SETTINGS = "spark.farmcredit.generator"
FARMER_ADVICE_TABLE = "farmer_advice"


def get_hosted_advisor(spark: SparkSession) -> Advisor | None:
    """Return an advisor for the hosted LLM in the Spark config, or None if none is configured.

    Prompts contain personal financial data, so nothing leaves the cluster unless ``url`` is set.
    """
    url = spark.conf.get(f"{GENERATOR_SETTINGS}.url", None)
    if not url:
        return None
    model = spark.conf.get(f"{GENERATOR_SETTINGS}.model")
    return Advisor(
        model,
        ChatEndpoint(url, model),
        threads=int(spark.conf.get(f"{GENERATOR_SETTINGS}.threads", "4")),
        instalments=int(spark.conf.get(f"{GENERATOR_SETTINGS}.instalments", "8")),
    )


def _load_decided_applications(
    spark: SparkSession, data_dir: str, forest: StoredForest
) -> DataFrame:
    return inputs.load_assessed_applications(
        spark, data_dir, forest, categories=True
    ).filter("loan_status != 'Error'")


@job
def build_applicant_prompts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Build the prompt that asks an LLM to explain each decision.

    Returns one row per valid application. The prompt contains the form, the decision and the model's five most
    important features. ``details`` lists the form values as they are formatted in the prompt.
    """
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    return _load_decided_applications(spark, data_dir, forest).select(
        "application_id",
        "loan_status",
        F.concat_ws("|", *wording.format_application_details().values()).alias(
            "details"
        ),
        wording.build_applicant_prompt(forest.feature_text()).alias("prompt"),
    )


def _generate_applicant_advice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_path: str | None,
    advisor: Advisor | None,
) -> DataFrame:
    forest = inputs.load_stored_forest(spark, data_dir, APPROVAL_MODEL, model_path)
    requests_df = explain(
        materialize(_load_decided_applications(spark, data_dir, forest))
    ).select(
        "application_id",
        "loan_status",
        wording.build_applicant_prompt(forest.feature_text()).alias("prompt"),
        F.col("explanation").alias("fallback"),
    )
    reply_cache = Table(spark, f"{output_dir}/applicant_replies")
    return generate_advice(
        requests_df, "application_id", advisor or get_hosted_advisor(spark), reply_cache
    ).drop("prompt")


def farmer_advice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    gold_dir: str | None,
    model_path: str | None,
    advisor: Advisor | None,
) -> DataFrame:
    """Generate advice for each farmer and return it with the prompt and the model outputs used in the prompt."""
    forest = inputs.load_stored_forest(spark, data_dir, RISK_MODEL, model_path)
    gold = inputs.load_scored_farms(spark, data_dir, gold_dir)
    feature_text = forest.feature_text()
    actions = (
        inputs.farm_actions(spark, data_dir)
        if Folder(spark, raw_path(data_dir, "farm_actions")).exists()
        else []
    )
    scored_df = gold.farms.withColumn("default_probability", forest.probability())
    requests_df = materialize(with_advice(scored_df, gold.population, actions)).select(
        "farmer_id",
        FARM_SCORE,
        forest.headline()[0],
        "default_probability",
        F.lit(feature_text).alias("feature_text"),
        wording.build_farmer_prompt(feature_text).alias("prompt"),
        F.col("advice").alias("fallback"),
    )
    return generate_advice(
        requests_df,
        "farmer_id",
        advisor or get_hosted_advisor(spark),
        Table(spark, f"{output_dir}/farmer_replies"),
    )


@job
def advise_applicants_with_fallback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    advisor: Advisor | None = None,
) -> DataFrame:
    """Explain each decision with a text generator, falling back to the rule-based explanation on failure.

    Uses ``advisor`` if given, otherwise the configured hosted LLM; with neither, every row uses the fallback.
    Overwrites the ``applicant_advice`` table, which also includes ``failure_reason``. Replies are cached in
    ``applicant_replies`` and are not requested again.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    advice_df = _generate_applicant_advice(
        spark, data_dir, output_dir, model_path, advisor
    )
    return (
        Table(spark, f"{output_dir}/applicant_advice")
        .replace(advice_df)
        .drop("failure_reason")
    )


@job
def advise_farmers_with_fallback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gold_dir: str | None = None,
    model_path: str | None = None,
    advisor: Advisor | None = None,
) -> DataFrame:
    """Write each farmer's action plan with a text generator, falling back to their ranked actions on failure.

    Uses ``advisor`` if given, otherwise the configured hosted LLM; with neither, every row uses the fallback.
    Overwrites the ``farmer_advice`` table, which also includes ``failure_reason``. Replies are cached in
    ``farmer_replies`` and are not requested again.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    advice_df = farmer_advice(
        spark, data_dir, output_dir, gold_dir, model_path, advisor
    )
    saved_df = Table(spark, f"{output_dir}/{FARMER_ADVICE_TABLE}").replace(advice_df)
    return saved_df.select(
        "farmer_id", FARM_SCORE, "prompt", "reply", "advice_source", "advice"
    )


@job
def write_applicant_advice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    advisor: Advisor | None = None,
) -> DataFrame:
    """Have the hosted language model explain each decision in under 200 words.

    A longer reply is kept as it is and flagged in ``is_too_long``. Where no model is configured or it fails,
    advice comes from the rules, as ``advice_source`` and ``failure_reason`` show. Replaces ``applicant_letters``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    advice_df = _generate_applicant_advice(
        spark, data_dir, output_dir, model_path, advisor
    ).drop("reply")
    is_too_long = F.regexp_count("advice", F.lit(r"\S+")) >= wording.ADVICE_WORD_LIMIT
    return Table(spark, f"{output_dir}/applicant_letters").replace(
        advice_df.withColumn("is_too_long", is_too_long)
    )


@job
def write_farmer_action_plans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gold_dir: str | None = None,
    model_path: str | None = None,
    advisor: Advisor | None = None,
) -> DataFrame:
    """Have the hosted language model write each farmer a step-by-step plan for raising their score.

    Prompts quote the best ``farm_actions`` if there is such a table. Where no model is configured or it fails,
    advice comes from the rules, as ``advice_source`` and ``failure_reason`` show. Replaces ``farmer_action_plans``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    advice_df = farmer_advice(
        spark, data_dir, output_dir, gold_dir, model_path, advisor
    )
    plans_df = advice_df.select(
        "farmer_id", FARM_SCORE, "advice_source", "advice", "failure_reason"
    )
    return Table(spark, f"{output_dir}/farmer_action_plans").replace(plans_df)
