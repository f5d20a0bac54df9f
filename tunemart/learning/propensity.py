"""Churn and upgrade propensity models with a one-month prediction horizon.

Each monthly snapshot computes user features only from records before the first of that month and
takes its labels from activity during the month. A logistic regression is trained on snapshots whose
month ended before the cutoff. The cutoff snapshot is scored, and its labels are used only for evaluation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bround,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from tunemart.functions.clock import utc_date
from tunemart.functions.numbers import sum_if
from tunemart.learning.scorecard import write_scorecard
from tunemart.operators.records import (
    OFFER_PAGE,
    SUBSCRIBE_PAGE,
    distinct_records,
    filter_not_null,
    is_play,
)
from tunemart.storage.scratch import materialize_with_metrics

TRAINING_MONTHS = 3
MIN_EXAMPLES_PER_OUTCOME = 10

CHURN_FEATURES = (
    "log_recent_plays",
    "log_recent_days",
    "log_idle_days",
    "log_visit_rate",
)
UPGRADE_FEATURES = (
    "log_offer_views",
    "log_offer_rate",
    "log_idle_days",
    "log_visit_rate",
)


def predict_churn(
    log: DataFrame, cut: date, model_dir: str, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Predict the probability of no plays in the month after the cutoff for users with plays in the month before it."""
    listeners = build_feature_snapshots(log, cut, training_months).filter(
        col("recent_plays") > 0
    )
    scored = _fit_and_score(listeners, "churned", CHURN_FEATURES, cut, model_dir)
    return scored.select(
        "user_id", "recent_plays", "churned", col("chance").alias("churn_probability")
    )


def predict_upgrades(
    log: DataFrame, cut: date, model_dir: str, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Predict next-month subscription probability for users who ended the month before the cutoff on the free tier."""
    free_users = build_feature_snapshots(log, cut, training_months).filter(
        col("recent_level") == "free"
    )
    scored = _fit_and_score(free_users, "upgraded", UPGRADE_FEATURES, cut, model_dir)
    return scored.select(
        "user_id", "offer_views", "upgraded", col("chance").alias("upgrade_probability")
    )


def build_feature_snapshots(
    log: DataFrame, cut: date, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Build per-user features and labels ``as_of`` the cutoff and each of the preceding ``training_months``.

    ``training_months`` limits the labelled examples (one per user and month). Features still use all earlier records.
    """
    day, as_of = col("date"), col("as_of")
    in_history = day < as_of
    in_prior_month = in_history & (day >= add_months(as_of, -1))
    in_label_month = ~in_history & (day < add_months(as_of, 1))
    has_plays = col("plays") > 0

    offer_views = sum_if(in_history, "offer_views")
    tenure_days = datediff(as_of, F.min(when(in_history, day)))
    idle_days = coalesce(
        datediff(as_of, F.max(when(in_history & has_plays, day))), tenure_days
    )
    snapshot_dates = array(
        *(
            add_months(lit(cut), -months_back)
            for months_back in range(training_months + 1)
        )
    )
    return (
        _aggregate_daily_activity(log)
        .withColumn("as_of", explode(snapshot_dates))
        .groupBy(col("userid").alias("user_id"), "as_of")
        .agg(
            sum_if(in_prior_month, "plays").alias("recent_plays"),
            offer_views.alias("offer_views"),
            F.max(when(in_prior_month, col("last_level")))["level"].alias(
                "recent_level"
            ),
            (sum_if(in_label_month, "plays") == 0).alias("churned"),
            (sum_if(in_label_month, "subscriptions") > 0).alias("upgraded"),
            log1p(sum_if(in_prior_month, "plays")).alias("log_recent_plays"),
            log1p(count_if(in_prior_month & has_plays)).alias("log_recent_days"),
            log1p(idle_days).alias("log_idle_days"),
            log1p(offer_views).alias("log_offer_views"),
            # Smooth both rates so that a single day or record cannot produce an extreme value.
            F.log((count_if(in_history) + 0.5) / (tenure_days + 7)).alias(
                "log_visit_rate"
            ),
            F.log(
                (offer_views + 0.5) / (sum_if(in_history, "free_records") + 20)
            ).alias("log_offer_rate"),
        )
    )


def _aggregate_daily_activity(log: DataFrame) -> DataFrame:
    return (
        distinct_records(
            filter_not_null(log, "userid", "ts"), "userid", "ts", "page", "level"
        )
        .groupBy("userid", utc_date("ts").alias("date"))
        .agg(
            count_if(is_play()).alias("plays"),
            count_if(col("page") == OFFER_PAGE).alias("offer_views"),
            count_if(col("page") == SUBSCRIBE_PAGE).alias("subscriptions"),
            count_if(col("level") == "free").alias("free_records"),
            F.max(when(isnotnull("level"), struct("ts", "level"))).alias("last_level"),
        )
    )


def _fit_and_score(
    snapshots: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    cut: date,
    model_dir: str,
) -> DataFrame:
    is_train = col("as_of") < cut
    is_positive = col(label_col)
    snapshots, counts = materialize_with_metrics(
        snapshots.withColumn("label", is_positive.cast("double")),
        training_yes=count_if(is_train & is_positive),
        training_no=count_if(is_train & ~is_positive),
        held_out_yes=count_if(~is_train & is_positive),
        held_out_no=count_if(~is_train & ~is_positive),
    )
    num_positive = counts["training_yes"]
    num_negative = counts["training_no"]
    base_rate = (num_positive + 1) / (num_positive + num_negative + 2)
    can_fit = min(num_positive, num_negative) >= MIN_EXAMPLES_PER_OUTCOME
    if can_fit:
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LogisticRegression(regParam=0.01),
        ]
        model = Pipeline(stages=stages).fit(snapshots.filter(is_train))
        model.save(f"{model_dir}/model")
        # Round for reproducibility: the last digits depend on the order in which tasks sum the gradient.
        probability = bround(vector_to_array("probability")[1], 6)
        scored = model.transform(snapshots.filter(~is_train)).withColumn(
            "chance", probability
        )
    else:
        scored = snapshots.filter(~is_train).withColumn("chance", lit(base_rate))

    can_evaluate = counts["held_out_yes"] and counts["held_out_no"]
    roc_auc = (
        BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(scored)
        if can_evaluate
        else None
    )
    metrics = {**counts, "base_rate": base_rate, "fitted": can_fit, "roc_area": roc_auc}
    write_scorecard(snapshots.sparkSession, model_dir, metrics)
    return scored
