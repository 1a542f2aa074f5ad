"""Predict each vehicle's daily motor fault probability using only its earlier telemetry."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.analytics.vehicles import LOW_BATTERY_PCT
from fleetspark.functions.aggregates import count_anomalies
from fleetspark.functions.times import utc_date
from fleetspark.operators.ordered import order_within_keys, running_sum
from fleetspark.session import materialize

REGULARIZATION = 0.05
INTERCEPT = "intercept"

# Use rates rather than totals so that features are comparable across history lengths. Additive
# smoothing keeps a short history from producing extreme rates.
FEATURES = {
    "fault_day_rate": "ln((past_fault_days + 1) / (past_days + 14))",
    "fault_rate": "ln((past_faults + 1) / (past_days + 14))",
    "other_anomaly_rate": "ln((past_anomalies - past_faults + 2) / (past_days + 14))",
    "riding_rate": "ln((past_riding + 20) / (past_days + 14))",
    "low_battery_share": "past_low_battery / (past_readings + 20)",
}


def build_examples(telemetry: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Build features and ``had_fault`` per vehicle and ``target_date`` after its first reading."""
    is_fault = F.col("anomaly_type") == "motor_fault"
    counts = {
        "days": F.lit(1),
        "readings": F.count("*"),
        "riding": F.count("trip_id"),
        "anomalies": count_anomalies(),
        "low_battery": F.count_if(F.col("battery_pct") < LOW_BATTERY_PCT),
        "faults": F.count_if(is_fault),
        "fault_days": F.least(F.count_if(is_fault), F.lit(1)),
    }
    # Pre-aggregate so the window processes one row per vehicle and day, whatever the reading count.
    daily_counts = telemetry.groupBy(
        "scooter_id", utc_date("ts").alias("target_date")
    ).agg(*(count.alias(name) for name, count in counts.items()))
    target_dates = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias(
        "target_date"
    )
    date_spine = (
        daily_counts.select("scooter_id").distinct().select("scooter_id", target_dates)
    )
    history_window = (
        Window.partitionBy("scooter_id")
        .orderBy("target_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = daily_counts.join(
        date_spine, ["scooter_id", "target_date"], "full"
    ).select(
        "scooter_id",
        "target_date",
        *(F.sum(name).over(history_window).alias(f"past_{name}") for name in counts),
        F.max(F.expr("if(days = 1, target_date, NULL)"))
        .over(history_window)
        .alias("last_seen"),
        F.expr("coalesce(faults > 0, false) AS had_fault"),
    )
    is_eligible = F.col("target_date").between(first_day, last_day) & F.isnotnull(
        "last_seen"
    )
    features = {
        name: F.expr(formula).cast("double") for name, formula in FEATURES.items()
    }
    return history.filter(is_eligible).withColumns(features)


def fit(examples: DataFrame, cutoff: date, in_service_days: int) -> dict[str, float]:
    """Fit a logistic regression on the examples before ``cutoff`` and return its weights.

    Examples where the vehicle has not reported for more than ``in_service_days`` are excluded as
    out of service. If either class is missing, fall back to an intercept-only model that predicts
    the smoothed fault rate.
    """
    in_service = F.datediff("target_date", "last_seen") <= in_service_days
    training = examples.filter((F.col("target_date") < cutoff) & in_service)
    example_count, fault_count = training.agg(
        F.count("*"), F.count_if("had_fault")
    ).first()
    if fault_count in (0, example_count):
        return {
            INTERCEPT: math.log(
                (fault_count + 0.5) / (example_count - fault_count + 0.5)
            )
        }
    labelled = training.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("had_fault").cast("double").alias("label"),
    )
    # Wear never lowers fault risk, so require non-negative coefficients to reduce ranking noise.
    lower_bounds = Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
    estimator = LogisticRegression(
        regParam=REGULARIZATION, lowerBoundsOnCoefficients=lower_bounds
    )
    model = estimator.fit(labelled)
    weights = {INTERCEPT: model.intercept, **dict(zip(FEATURES, model.coefficients))}
    # Round for reproducibility: the last digits depend on task completion order.
    return {name: round(float(weight), 6) for name, weight in weights.items()}


def predict(examples: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Predict the fault ``probability`` for each example."""
    terms = (F.col(name) * weights[name] for name in FEATURES if name in weights)
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(weights[INTERCEPT]))))
    return examples.select(
        "scooter_id",
        "target_date",
        "past_faults",
        "had_fault",
        probability.alias("probability"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the model's ROC AUC and calibration, and a baseline AUC from past faults alone.

    AUC is the probability that a positive example scores above a negative one, ties counting half.
    """
    scores = "stack(2, 'auc', probability, 'baseline_auc', double(past_faults)) AS (metric, score)"
    counts_by_score = (
        predictions.selectExpr("had_fault", scores)
        .groupBy("metric", "score")
        .agg(
            F.expr("count_if(had_fault) AS faulty"),
            F.expr("count_if(NOT had_fault) AS sound"),
        )
    )
    ranked = order_within_keys(
        materialize(counts_by_score), ["metric"], ["score"]
    ).scan(passed=running_sum("sound"))
    auc_expr = "try_divide(sum(faulty * (passed - sound / 2)), double(sum(faulty)) * sum(sound))"
    calibration = predictions.selectExpr(
        "count(*) AS rows",
        "avg(probability) AS mean_probability",
        "avg(double(had_fault)) AS fault_share",
    )
    auc_metrics = ranked.rows.groupBy("metric").agg(F.expr(auc_expr).alias("value"))
    return auc_metrics.unionByName(calibration.unpivot([], None, "metric", "value"))
