"""Train, tune and select the model that predicts loan default from farm measures."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.catalog import job
from farmcredit.domain import FARM_SCORE, MEASURES, RISK_FEATURES
from farmcredit.models.runs import RunTable, Trial, trial_id
from farmcredit.models.selection import (
    compute_holdout_metrics,
    build_loan_training_set,
    evaluate_risk_model,
    run_trials,
)
from farmcredit.models.trees import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    TreeModel,
    TreeSettings,
)
from farmcredit.operators.importances import rank_importances
from farmcredit.operators.joins import find_hot_keys, salted_join
from farmcredit.operators.keyed import deduplicate
from farmcredit.operators.outcomes import join_loan_outcomes, is_held_out
from farmcredit.operators.population import score_farms
from farmcredit.operators.scoring import MeasuredFarms
from farmcredit.plans import inputs
from farmcredit.session import map_concurrently
from farmcredit.sources.local import create_small_dataframe
from farmcredit.sources.raw import read_raw
from farmcredit.sources.workspace import materialize, resolve_output_dir

RISK_FOREST = TreeSettings(RANDOM_FOREST, max_depth=5, num_trees=30, min_leaf_rows=20)
RISK_BOOSTED = TreeSettings(
    BOOSTED_TREES, max_depth=3, num_trees=10, min_leaf_rows=20, learning_rate=0.15
)
# Default labels are noisy, so deeper boosted trees use fewer iterations to avoid overfitting.
RISK_CANDIDATES = (
    TreeSettings(RANDOM_FOREST, max_depth=3, num_trees=30, min_leaf_rows=20),
    RISK_FOREST,
    TreeSettings(RANDOM_FOREST, max_depth=8, num_trees=30, min_leaf_rows=20),
    RISK_BOOSTED,
    TreeSettings(
        BOOSTED_TREES, max_depth=5, num_trees=6, min_leaf_rows=20, learning_rate=0.15
    ),
    TreeSettings(
        BOOSTED_TREES, max_depth=8, num_trees=4, min_leaf_rows=20, learning_rate=0.15
    ),
)

_TRIALS_SCHEMA = """model_family string, max_depth int, train_rows bigint, holdout_rows bigint, r2 double, auc double,
                    is_best boolean"""
_IMPORTANCES_SCHEMA = "model_family string, feature string, feature_no int, train_rows bigint, importance double"
_BACKTEST_SCHEMA = """test_year int, population_farms bigint, train_rows bigint, loans bigint, defaults bigint,
                      mean_score double, mean_probability double, r2 double, auc double"""
_WEIGHTS_SCHEMA = "term string, coefficient double"


def load_borrower_outcomes(
    spark: SparkSession, data_dir: str, gold_dir: str | None
) -> DataFrame:
    """Load and materialize each scored borrower's features with their ``loans`` and ``defaults`` counts."""
    farms = inputs.load_scored_farms(spark, data_dir, gold_dir).farms.select(
        "farmer_id", *RISK_FEATURES
    )
    return materialize(
        join_loan_outcomes(farms, inputs.load_finished_loans(spark, data_dir))
    )


def _load_labelled_loans(
    spark: SparkSession, data_dir: str, farms: DataFrame
) -> DataFrame:
    """Join finished loans to the given farms, returning one row per matched loan."""
    hot_keys = find_hot_keys(read_raw(spark, data_dir, "loan_history"), "farmer_id")
    loans = inputs.load_finished_loans(spark, data_dir)
    return salted_join(
        loans, farms, "farmer_id", hot=hot_keys, row_id="loan_id", how="inner"
    )


@job
def build_default_training_set(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Join finished loans to farm features and assign a train/holdout split by farmer.

    Returns one row per repaid or defaulted loan of a scored farm. A farmer's loans share the same features, so
    splitting by loan would leak holdout labels into training.
    """
    loans = _load_labelled_loans(
        spark, data_dir, inputs.load_scored_farms(spark, data_dir, gold_dir).farms
    )
    is_holdout = is_held_out("farmer_id").alias("is_holdout")
    return loans.select("loan_id", "farmer_id", *RISK_FEATURES, "defaulted", is_holdout)


@job
def train_default_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gold_dir: str | None = None,
    settings: TreeSettings = RISK_FOREST,
) -> DataFrame:
    """Train and save ``default_forest``, then predict default probability for all farmers, including non-borrowers.

    Returns one row per farmer, scored by the reloaded model. ``training_loans`` counts the farmer's loans used
    in training, and is 0 for the 20% of farmers in the holdout set.
    """
    model_path = f"{resolve_output_dir(spark, output_dir)}/default_forest"
    farms = inputs.load_scored_farms(spark, data_dir, gold_dir).farms.select(
        "farmer_id", *RISK_FEATURES
    )
    training_loans = inputs.load_finished_loans(spark, data_dir).filter(
        ~is_held_out("farmer_id")
    )
    outcomes = materialize(join_loan_outcomes(farms, training_loans, how="left"))
    settings.fit(build_loan_training_set(outcomes)).save(spark, model_path)
    scored = TreeModel.load(spark, model_path).score(outcomes, "default_probability")
    return scored.selectExpr(
        "farmer_id", "coalesce(loans, 0) AS training_loans", "default_probability"
    )


@job
def train_default_boosted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gold_dir: str | None = None,
    settings: TreeSettings = RISK_BOOSTED,
) -> DataFrame:
    """Train and save ``default_boosted``, log its holdout metrics to ``runs``, and score the holdout loans.

    Returns one row per holdout loan, scored by the reloaded model. The iteration count is fixed, so holdout
    labels can't leak through early stopping. With no finished loans, no model is saved and the result is empty.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    experiment = "default_boosted"
    model_path = f"{output_dir}/{experiment}"
    outcomes = load_borrower_outcomes(spark, data_dir, gold_dir)
    is_holdout = is_held_out("farmer_id")
    train_set = build_loan_training_set(outcomes.filter(~is_holdout))
    if not train_set.size and outcomes.isEmpty():
        return create_small_dataframe(
            spark,
            [],
            "loan_id bigint, farmer_id bigint, defaulted int, default_probability double",
        )
    settings.fit(train_set).save(spark, model_path)

    model = TreeModel.load(spark, model_path)
    metrics = compute_holdout_metrics(model, outcomes, train_set)
    trial = Trial(
        trial_id(experiment, settings, train_set), settings, metrics, model_path
    )
    RunTable(spark, output_dir).log(experiment, [trial])
    loans = _load_labelled_loans(
        spark, data_dir, model.score(outcomes.filter(is_holdout), "default_probability")
    )
    return loans.select("loan_id", "farmer_id", "defaulted", "default_probability")


@job
def select_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Train random forests and boosted trees at several depths, and select the best by holdout R-squared.

    Returns one row per trial. Ties go to the shallower model, then to the random forest.

    Saves every model under ``default_trials``, logs it to ``runs``, and marks the best for
    ``load_best_model``.
    """
    trials = run_trials(
        load_borrower_outcomes(spark, data_dir, gold_dir),
        RISK_CANDIDATES,
        resolve_output_dir(spark, output_dir),
    )
    rows = [
        {**trial.settings.headline(), **trial.metrics, "is_best": trial is trials[0]}
        for trial in trials
    ]
    return create_small_dataframe(spark, rows, _TRIALS_SCHEMA)


@job
def learned_default_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Fit a random forest and boosted trees on all finished loans, and rank each model's feature importances.

    Saves the models and their importances under ``default_models``. Skips training and returns no rows
    unless both outcome classes are present.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    train_set = build_loan_training_set(
        load_borrower_outcomes(spark, data_dir, gold_dir)
    )

    def fit_and_get_importances(settings: TreeSettings) -> list[dict]:
        model = settings.fit(train_set)
        model.save(spark, f"{output_dir}/default_models/{settings.family}")
        metadata = {"model_family": settings.family, "train_rows": train_set.size}
        importances = enumerate(model.importances().items())
        return [
            {**metadata, "feature": name, "feature_no": i, "importance": value}
            for i, (name, value) in importances
        ]

    candidates = (RISK_FOREST, RISK_BOOSTED) if train_set.has_both_classes else ()
    rows = [
        row
        for model_rows in map_concurrently(spark, fit_and_get_importances, candidates)
        for row in model_rows
    ]
    return rank_importances(
        create_small_dataframe(spark, rows, _IMPORTANCES_SCHEMA), "model_family"
    )


@job
def backtest_default_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = RISK_FOREST
) -> DataFrame:
    """Run a yearly walk-forward backtest, training on earlier years' loans with farm features as of the issue date.

    Returns one row per issue year except the first. Farms are imputed and scored against the population as of
    the start of the test year. This measures out-of-time performance, which a split by farmer cannot.
    """
    finished_loans = read_raw(spark, data_dir, "loan_history").filter(
        inputs.IS_FINISHED
    )
    farms_at_issue = inputs.load_farms_as_of_issue(spark, data_dir, finished_loans)
    daily_outcomes = join_loan_outcomes(
        farms_at_issue,
        deduplicate(finished_loans, "loan_id"),
        on=["farmer_id", "issued_on"],
    )
    outcomes = materialize(
        daily_outcomes.selectExpr(
            "year(issued_on) AS year", *MEASURES, "loans", "defaults"
        )
    )
    reports = read_raw(spark, data_dir, "farm_reports")
    conditions = inputs.district_conditions(spark, data_dir)

    def backtest_year(year: int) -> dict:
        earlier_reports = reports.filter(
            f"received_at < make_timestamp_ntz({year}, 1, 1, 0, 0, 0)"
        )
        population = score_farms(
            inputs.build_unfilled_farms(earlier_reports, conditions)
        ).population
        scored = population.score(population.fill(outcomes))
        train_set = build_loan_training_set(scored.filter(f"year < {year}"))
        test_df = scored.filter(f"year = {year}")
        return {
            "test_year": year,
            "population_farms": population.size,
            "train_rows": train_set.size,
            "mean_score": test_df.selectExpr(
                f"sum(loans * {FARM_SCORE}) / sum(loans)"
            ).first()[0],
            **evaluate_risk_model(settings.fit(train_set), test_df).asDict(),
        }

    years = sorted(outcomes.agg(F.collect_set("year")).first()[0])
    metrics = create_small_dataframe(
        spark, map_concurrently(spark, backtest_year, years[1:]), _BACKTEST_SCHEMA
    )
    return metrics.withColumnsRenamed(
        {"loans": "test_rows", "defaults": "test_defaults"}
    )


@job
def fit_score_weights_to_defaults(
    spark: SparkSession, data_dir: str, penalty: float = 0.0001
) -> DataFrame:
    """Suggest score weights from a logistic regression of default on the five scaled measures.

    Minimizes mean log loss plus ``penalty`` times the sum of squared coefficients (L2 regularization).
    A measure's weight is its share of the sum of negative (risk-reducing) coefficients. Returns no rows
    unless both outcome classes are present.
    """
    measured = MeasuredFarms.of(inputs.current_farms(spark, data_dir))
    scaled_exprs = [
        f"{measured.scales.scaled_sql(name, name)} AS {name}" for name in MEASURES
    ]
    farms = measured.filled().selectExpr("farmer_id", *scaled_exprs)
    train_set = build_loan_training_set(
        materialize(
            join_loan_outcomes(farms, inputs.load_finished_loans(spark, data_dir))
        ),
        MEASURES,
    )

    terms = {}
    if train_set.has_both_classes:
        # Spark ML halves the L2 penalty and applies it to standardized coefficients by default.
        regression = LogisticRegression(
            weightCol="weight", regParam=2 * penalty, standardization=False, tol=1e-14
        )
        model = regression.setMaxIter(500).fit(train_set.examples)
        terms = {
            "intercept": model.intercept,
            **dict(zip(MEASURES, model.coefficients.toArray().tolist())),
        }
    coefficients = create_small_dataframe(
        spark,
        [{"term": term, "coefficient": terms[term]} for term in terms],
        _WEIGHTS_SCHEMA,
    )
    risk_reduction = (
        "CASE WHEN term != 'intercept' THEN if(coefficient < 0, -coefficient, 0) END"
    )
    return coefficients.withColumn(
        "suggested_weight",
        F.expr(f"try_divide({risk_reduction}, sum({risk_reduction}) OVER ())"),
    )
