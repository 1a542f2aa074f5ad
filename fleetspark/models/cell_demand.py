"""Forecast daily rides per grid cell.

A cell's daily count is mostly noise, so the forecast is the cell's average share of fleet rides
times the fleet's expected rides on that weekday, plus a learned fraction of last week's residual.
All training days are used, weighted by recency and ride volume, so days affected by an outage or a
wrong clock are down-weighted rather than excluded.

Days are offsets from the first forecast day, so training days are negative.
"""

import json
import statistics
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetspark.analytics.places import daily_rides
from fleetspark.operators.grid import CELL, cell_centre_columns
from fleetspark.session import materialize

WEEK_DAYS = 7
# A day's weight is inversely proportional to its age plus WEIGHT_DAYS. Weights are integers so
# that sums do not depend on task completion order.
WEIGHT_DAYS, WEIGHT_SCALE = 14, 2**22


class DemandModel(NamedTuple):
    """``cells`` holds each cell's ``weighted_rides``, which sum to the fleet total."""

    cells: DataFrame
    weighted_rides: int
    weekday_rides: list[float]
    weekday_carry_over: Sequence[float] = ()


def build_ride_history(telemetry: DataFrame, cutoff: date) -> DataFrame:
    """Count ``rides`` per cell and ``day``, omitting combinations with no rides."""
    day = F.datediff("report_date", F.lit(cutoff)).alias("day")
    return daily_rides(telemetry).select(*CELL, day, F.col("ride_count").alias("rides"))


def fit(rides: DataFrame) -> DemandModel:
    """Fit cell shares, weekday means and autoregressive coefficients on the training days."""
    weight = F.expr(f"greatest({WEIGHT_SCALE} div ({WEIGHT_DAYS} - day), 1)")
    training = rides.filter("day < 0").withColumn("weight", weight)
    cells = materialize(
        training.groupBy(*CELL).agg(F.expr("sum(weight * rides) AS weighted_rides"))
    )
    days = sorted(
        training.groupBy("day", "weight")
        .agg(F.sum("rides").alias("fleet_rides"))
        .collect()
    )

    def smoothed_mean(
        days: Iterable[Row], prior_mean: float, prior_weight: float
    ) -> float:
        """Average the daily rides with a prior, weighting each day by recency and ride count."""
        observations = [(day.fleet_rides, day.weight * day.fleet_rides) for day in days]
        return statistics.fmean(*zip(*observations, (prior_mean, prior_weight)))

    weighted_rides = sum(day.weight * day.fleet_rides for day in days) or 1
    # Smooth each weekday with a prior of one average day, as it may have few observations.
    prior = smoothed_mean(days, 0, 1), weighted_rides / (len(days) or 1)
    weekday_rides = [
        smoothed_mean((d for d in days if d.day % WEEK_DAYS == n), *prior)
        for n in range(WEEK_DAYS)
    ]
    model = DemandModel(cells, weighted_rides, weekday_rides)

    # A day with little fleet activity is a poor predictor of the same weekday a week later.
    ar_coefficient = _fit_residual_autoregression(rides, model, days)
    totals = {day.day: day.fleet_rides for day in days}
    activity_ratios = [
        min(totals.get(n - WEEK_DAYS, 0) / (weekday_rides[n] or 1), 1)
        for n in range(WEEK_DAYS)
    ]
    return model._replace(
        weekday_carry_over=[ar_coefficient * ratio for ratio in activity_ratios]
    )


def _with_rides(cell_days: DataFrame, rides: DataFrame) -> DataFrame:
    """Add ``rides`` and ``last_week_rides`` for each cell and day, defaulting to 0."""
    lagged = rides.selectExpr(
        *CELL, f"day + {WEEK_DAYS} AS day", "rides AS last_week_rides"
    )
    joined = cell_days.join(rides, [*CELL, "day"], "left").join(
        lagged, [*CELL, "day"], "left"
    )
    return joined.fillna(0, ["rides", "last_week_rides"])


def _fit_residual_autoregression(
    rides: DataFrame, model: DemandModel, days: list[Row]
) -> float:
    """Regress each day's residual on the residual a week earlier, using leave-one-out shares."""
    observed_days = {day.day for day in days}
    paired_days_json = json.dumps(
        [day.asDict() for day in days if day.day - WEEK_DAYS in observed_days]
    )
    paired_days = F.from_json(
        F.lit(paired_days_json), "array<struct<day int, weight long, fleet_rides long>>"
    )
    other_days_total = f"{model.weighted_rides} - weight * fleet_rides"
    expected_rides = (
        f"fleet_rides * ((weighted_rides - weight * rides) / ({other_days_total}))"
    )
    residuals = _with_rides(
        model.cells.select("*", F.inline(paired_days)), rides
    ).selectExpr(
        "weight",
        f"last_week_rides - {expected_rides} AS x",
        f"rides - {expected_rides} AS y",
    )
    slope = residuals.agg(
        F.expr("try_divide(sum(weight * x * y), sum(weight * x * x))")
    ).first()[0]
    return round(min(max(slope or 0.0, 0.0), 1.0), 6)


def forecast(
    rides: DataFrame, model: DemandModel, cutoff: date, horizon: int
) -> DataFrame:
    """Return predicted and actual rides per cell for ``horizon`` days starting at ``cutoff``."""
    if not 1 <= horizon <= WEEK_DAYS:
        raise ValueError(
            "a forecast reaches one to seven days ahead, as it looks a week back"
        )
    share = F.col("weighted_rides") / model.weighted_rides
    expected_rides = share * F.get(F.lit(model.weekday_rides), "day")
    ar_coefficient = F.get(F.lit(model.weekday_carry_over), "day")
    predicted = (1 - ar_coefficient) * expected_rides + ar_coefficient * F.col(
        "last_week_rides"
    )
    targets = model.cells.withColumn("day", F.explode(F.lit(list(range(horizon)))))
    return _with_rides(targets, rides).select(
        *cell_centre_columns(),
        F.date_add(F.lit(cutoff), "day").alias("target_date"),
        F.col("rides").alias("actual_rides"),
        "last_week_rides",
        predicted.alias("predicted_rides"),
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecasts and of a seasonal naive baseline that repeats last week."""
    return forecasts.selectExpr(
        "count(*) AS rows",
        "sqrt(avg(pow(predicted_rides - actual_rides, 2))) AS rmse",
        "sqrt(avg(pow(last_week_rides - actual_rides, 2))) AS baseline_rmse",
    ).unpivot([], None, "metric", "value")
