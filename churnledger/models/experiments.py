"""Model selection experiments: out-of-time backtests, label horizons, tree depth, and shared vs. independent models."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    inline,
    least,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from churnledger.functions.numbers import to_indicator
from churnledger.functions.predicates import in_horizon
from churnledger.models.boosting import (
    DEFAULT_BOOSTING_CONFIG,
    BoostingConfig,
    RiskModel,
)
from churnledger.models.encoding import FEATURES_COLUMN, Encoding
from churnledger.models.preparation import prepare_training_rows, single_precision
from churnledger.models.training import has_enough_rows_per_class, train_model
from churnledger.operators.labels import first_late_day, late_days_by_customer
from churnledger.operators.metrics import compute_score_metrics
from churnledger.operators.sampling import assign_stratified_folds, stratified_split
from churnledger.rules import CHURN_LABEL, LATE_PAYMENT_LABEL, SCORE_COLUMNS, Rules
from churnledger.runtime import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    union_all,
)
from churnledger.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, schema

SHARED_MODEL_PENALTY = 0.01

BACKTEST_SCHEMA = schema(
    test_date=DATE, customer_id=STRING, train_date=DATE, label_value=INT, score=DOUBLE
)
HORIZON_SCORES_SCHEMA = schema(
    horizon_days=INT,
    customer_id=STRING,
    label_value=INT,
    in_holdout=BOOLEAN,
    score=DOUBLE,
    n_categories=BIGINT,
)
APPROACH_SCORES_SCHEMA = schema(
    customer_id=STRING,
    in_holdout=BOOLEAN,
    churn_label=INT,
    late_payment_label=INT,
    churn_score=DOUBLE,
    late_score=DOUBLE,
    shared_churn_score=DOUBLE,
    shared_late_score=DOUBLE,
)

_RISK_CLASS_COLUMN = "risk_class"


def out_of_time_backtest(
    frames: DataFrame,
    train_dates: Mapping[date, date],
    config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Score each test date's customers with a late-payment model fitted on the full frame of an earlier date.

    ``frames`` is the union of the training frames for all dates involved. ``train_dates`` maps each
    test date to its training date, which must be at least one label horizon earlier so that the
    training labels are known by the test date.
    """
    spark = frames.sparkSession
    frames = checkpoint(frames)

    def get_frame(as_of: date) -> DataFrame:
        return frames.filter(col("as_of_date") == as_of)

    def fit_and_score(test_date: date) -> DataFrame:
        model = RiskModel.fit(
            get_frame(train_dates[test_date]), LATE_PAYMENT_LABEL, config
        )
        return (
            model.score(get_frame(test_date))
            .withColumn("train_date", lit(train_dates[test_date]))
            .withColumnsRenamed(
                {"as_of_date": "test_date", LATE_PAYMENT_LABEL: "label_value"}
            )
        )

    test_dates = [
        test
        for test, train in train_dates.items()
        if has_enough_rows_per_class(get_frame(train), LATE_PAYMENT_LABEL)
    ]
    return union_all(
        spark, map_concurrently(spark, fit_and_score, test_dates), BACKTEST_SCHEMA
    )


def horizon_scores(
    inputs: DataFrame,
    usage: DataFrame,
    as_of: date,
    horizons: Sequence[int],
    config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Fit and score a late-payment model per horizon (in days), each with its own train/holdout split.

    The result follows ``HORIZON_SCORES_SCHEMA``. ``n_categories`` is the number of categories in the
    model's encoding. Horizons with too few rows in either class are skipped.
    """
    spark = inputs.sparkSession
    future_usage = usage.filter(in_horizon([as_of], Rules(horizon_days=max(horizons))))
    df = checkpoint(
        inputs.join(late_days_by_customer(future_usage), "customer_id", "left")
    )

    def fit_and_score(horizon: int) -> DataFrame | None:
        label = to_indicator(first_late_day(Rules(horizon_days=horizon)).isNotNull())
        trained = train_model(
            df.withColumn(LATE_PAYMENT_LABEL, label).drop("late_days"),
            LATE_PAYMENT_LABEL,
            config,
        )
        if trained is None:
            return None
        n_categories = sum(trained.model.encoding.sizes.values())
        return trained.scores().withColumns(
            {"horizon_days": lit(horizon), "n_categories": lit(n_categories)}
        )

    return checkpoint(
        union_all(
            spark,
            filter(None, map_concurrently(spark, fit_and_score, horizons)),
            HORIZON_SCORES_SCHEMA,
        )
    )


def cross_validate_depths(
    df: DataFrame,
    label: str,
    depths: Sequence[int],
    n_folds: int,
    config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Return each customer's out-of-fold score at each tree depth, using the same stratified folds throughout.

    ``chosen`` flags the depth with the highest mean AUC across folds. Ties go to the smallest depth.
    """
    spark = df.sparkSession
    score_schema = schema(
        max_depth=INT, customer_id=STRING, fold=INT, **{label: INT}, score=DOUBLE
    )
    df = checkpoint(df)
    if not has_enough_rows_per_class(df, label, min_rows=n_folds):
        return union_all(spark, [], schema(score_schema, chosen=BOOLEAN))
    folds_df = checkpoint(assign_stratified_folds(df, label, n_folds, config.seed))

    def fit_and_score(trial: tuple[int, int]) -> DataFrame:
        depth, fold = trial
        # Divide the cores among the folds of a single depth, since the deepest fits run on after the rest finish.
        model = RiskModel.fit(
            folds_df.filter(col("fold") != fold),
            label,
            replace(config, max_depth=depth),
            n_folds,
        )
        fold_scores = model.score(folds_df.filter(col("fold") == fold)).withColumn(
            "max_depth", lit(depth)
        )
        return checkpoint(fold_scores.select(*score_schema.names))

    scores = union_all(
        spark,
        map_concurrently(spark, fit_and_score, product(depths, range(1, n_folds + 1))),
        score_schema,
    )
    best = (
        compute_score_metrics(scores, ["max_depth", "fold"], outcome=label)
        .groupBy("max_depth")
        # Decimal sums are order-independent, so depths with equal AUCs tie exactly.
        .agg(avg(col("auc").cast("decimal(18, 15)")).alias("mean_auc"))
        .orderBy(desc("mean_auc"), "max_depth")
        .first()
    )
    return scores.withColumn("chosen", col("max_depth") == best.max_depth)


def compare_shared_and_independent(
    df: DataFrame, config: BoostingConfig = DEFAULT_BOOSTING_CONFIG
) -> DataFrame:
    """Score both risks with two binary models and one shared three-class model, all on the same split.

    The result follows ``APPROACH_SCORES_SCHEMA``. The shared model's classes are mutually exclusive (churned,
    late or neither, in that order of precedence), so it cannot represent a customer with both risks.
    """
    spark = df.sparkSession
    risk_class = (
        when(col(CHURN_LABEL) == 1, 0)
        .when(col(LATE_PAYMENT_LABEL) == 1, 1)
        .otherwise(2)
    )
    df = checkpoint(df.withColumn(_RISK_CLASS_COLUMN, risk_class))
    if not has_enough_rows_per_class(df, _RISK_CLASS_COLUMN, classes=3):
        return union_all(spark, [], APPROACH_SCORES_SCHEMA)
    split_df = checkpoint(stratified_split(df, CHURN_LABEL, seed=config.seed))
    train_df = split_df.filter(~col("in_holdout"))

    churn_model, late_model, scores = run_concurrently(
        spark,
        lambda: RiskModel.fit(train_df, CHURN_LABEL, config),
        lambda: RiskModel.fit(train_df, LATE_PAYMENT_LABEL, config),
        lambda: checkpoint(_with_shared_scores(train_df, split_df)),
    )
    scores = churn_model.score(
        late_model.score(scores, SCORE_COLUMNS[LATE_PAYMENT_LABEL]),
        SCORE_COLUMNS[CHURN_LABEL],
    )
    return checkpoint(scores.select(*APPROACH_SCORES_SCHEMA.names))


def approach_metrics(scores: DataFrame) -> DataFrame:
    """Compute holdout AUC and Brier score per label and ``approach`` from ``compare_shared_and_independent`` output."""
    entries = [
        struct(
            lit(label).alias("label_name"),
            lit(approach).alias("approach"),
            col(prefix + column).alias("score"),
            col(label).alias("outcome"),
        )
        for label, column in SCORE_COLUMNS.items()
        for approach, prefix in (("independent", ""), ("shared", "shared_"))
    ]
    holdout = scores.filter("in_holdout").select(inline(array(*entries)))
    return compute_score_metrics(holdout, ["label_name", "approach"]).select(
        "label_name", "approach", "auc", "brier_score"
    )


def _with_shared_scores(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add scores from a multinomial logistic regression. Sparse vectors allow any number of categories."""

    def signed_log1p(name: str) -> Column:
        return signum(name) * log1p(F.abs(single_precision(name)))

    encoding = Encoding.learn(train_df)
    # Set the class count explicitly because a rare class may appear only in the holdout set.
    examples = prepare_training_rows(
        encoding.with_vector(train_df, signed_log1p), _RISK_CLASS_COLUMN
    ).withMetadata(_RISK_CLASS_COLUMN, {"ml_attr": {"type": "nominal", "num_vals": 3}})
    shared_model = LogisticRegression(
        featuresCol=FEATURES_COLUMN,
        labelCol=_RISK_CLASS_COLUMN,
        family="multinomial",
        regParam=SHARED_MODEL_PENALTY,
    ).fit(examples)
    churn_prob, late_prob = (
        vector_to_array("probability")[index] for index in range(2)
    )
    return shared_model.transform(encoding.with_vector(df, signed_log1p)).select(
        *df.columns,
        churn_prob.alias("shared_churn_score"),
        # Rounding error can push the sum of the two probabilities slightly above 1.
        least(late_prob, 1 - churn_prob).alias("shared_late_score"),
    )
