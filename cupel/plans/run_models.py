"""Baseline models of run duration and data volume, fitted on the event log.

Both models are fitted for all deployments at once from grouped sums, so no single task has to process a
deployment's full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import seconds_between
from cupel.operators.joins import lookup_join
from cupel.plans.run_trends import SERIES_KEY, get_completed_updates, join_updates
from cupel.sources.event_log import FLOW_PROGRESS, UPDATE_KEY, get_events_by_type
from cupel.sources.scratch import materialize, store

# Log-volume residual at which a run's weight drops to one quarter.
_OUTLIER_SCALE = 0.3

# Ridge penalty that shrinks a short history's trend towards zero: (daily noise / typical daily trend) squared.
_TREND_DAMPING = 100.0

# Number of runs on a weekday at which a table's own weekday effect is weighted equally with the shared effect.
# With fewer than three runs the table's effect is ignored, because a single outlier could determine the median.
_MIN_RUNS_PER_WEEKDAY = 8

# Log-scale cap that keeps predictions below the largest row count the event log can store.
_MAX_LOG_VOLUME = 43.0


def get_bronze_volumes(log: DataFrame) -> DataFrame:
    """Return the number of rows loaded (``actual_rows``) per update and bronze table."""
    return (
        get_events_by_type(
            log.filter(F.col("origin.flow_name").endswith("_bronze")), FLOW_PROGRESS
        )
        .groupBy(*UPDATE_KEY, "table_name")
        .agg(F.max("output_rows").alias("actual_rows"))
        .filter("actual_rows IS NOT NULL")
    )


def duration_fit(log: DataFrame, min_updates: int = 5) -> DataFrame:
    """Return actual and expected duration per completed update, from a per-deployment linear fit on input rows."""
    input_counts = (
        get_bronze_volumes(log)
        .groupBy(*UPDATE_KEY)
        .agg(F.sum("actual_rows").alias("input_rows"))
    )
    duration = seconds_between(
        F.col("first_progress_at"), F.col("last_progress_at")
    ).alias("duration_seconds")
    runs = materialize(
        join_updates(
            input_counts, get_completed_updates(log).select(*UPDATE_KEY, duration)
        )
    )
    coefficients = runs.groupBy("deployment").agg(
        F.expr(
            f"count(*) >= {min_updates} AND min(input_rows) < max(input_rows) AS can_fit"
        ),
        F.regr_slope("duration_seconds", "input_rows").alias("slope"),
        F.avg("input_rows").alias("mean_rows"),
        F.avg("duration_seconds").alias("mean_seconds"),
    )
    return lookup_join(
        runs, coefficients.filter("can_fit"), ["deployment"], "inner"
    ).selectExpr(
        *runs.columns,
        "mean_seconds + slope * (input_rows - mean_rows) AS expected_seconds",
        "slope * 1e6 AS seconds_per_million_rows",
    )


def volume_forecast(
    log: DataFrame, holdout_days: int = 14, least_runs: int = 7
) -> DataFrame:
    """Return actual and predicted bronze row counts for the log's last ``holdout_days``, training on earlier runs."""
    cutoff = log.agg(F.max("event_time")).scalar() - F.make_dt_interval(
        F.lit(holdout_days)
    )
    observations = join_updates(
        get_bronze_volumes(log), get_completed_updates(log)
    ).select(
        *UPDATE_KEY,
        "table_name",
        "actual_rows",
        (F.col("started_at") < cutoff).alias("training"),
        (seconds_between(cutoff, F.col("started_at")) / 86_400).alias("day"),
        F.weekday(F.col("started_at").cast("date")).alias("weekday"),
    )
    runs = materialize(observations)
    predictions = predict_volumes(
        runs.filter("training"), runs.filter("NOT training"), least_runs
    )
    return predictions.select(
        *UPDATE_KEY, "table_name", "actual_rows", "predicted_rows"
    )


def predict_volumes(
    training_runs: DataFrame, target_runs: DataFrame, least_runs: int
) -> DataFrame:
    """Add ``predicted_rows`` to ``target_runs``, keeping only tables with at least ``least_runs`` training runs.

    Both DataFrames must have ``deployment``, ``table_name``, ``day`` and ``weekday``. Log volume is modelled as a
    per-table level and trend, plus a weekday effect shared by all tables, plus a per-table weekday adjustment.
    Medians and reweighting make the fit robust to empty loads and sudden spikes.
    """
    runs = training_runs.select(
        *SERIES_KEY,
        "day",
        "weekday",
        F.expr("if(actual_rows > 0, ln(actual_rows), NULL) AS volume"),
    )
    medians = runs.groupBy(*SERIES_KEY).agg(
        _median("volume").alias("usual"), F.count("*").alias("runs")
    )
    with_baseline = lookup_join(
        runs, medians.filter(F.col("runs") >= least_runs), SERIES_KEY, "inner"
    )
    weekday_effects = store(
        with_baseline.groupBy("weekday").agg(_median("volume - usual").alias("shared"))
    )

    weight = f"pow(1 + pow((volume - usual - shared) / {_OUTLIER_SCALE}, 2), -2) AS w"
    with_effects = lookup_join(with_baseline, weekday_effects, ["weekday"])
    coefficients = store(
        _fit_weighted_regression(
            with_effects.selectExpr(
                *SERIES_KEY, "day AS x", "volume - shared AS y", weight
            )
        )
    )

    def with_fitted_values(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            lookup_join(df, coefficients, SERIES_KEY, "inner"),
            weekday_effects,
            ["weekday"],
        )
        return joined.withColumn(
            "fit", F.expr("level + trend * day + coalesce(shared, 0)")
        )

    shrinkage_factor = F.expr(
        f"if(count(volume) < 3, 0, count(volume) / (count(volume) + {_MIN_RUNS_PER_WEEKDAY}))"
    )
    table_effects = (
        with_fitted_values(runs)
        .groupBy(*SERIES_KEY, "weekday")
        .agg((_median("volume - fit") * shrinkage_factor).alias("own"))
    )
    prediction = f"if(fit IS NULL, 0, exp(least(fit + coalesce(own, 0), {_MAX_LOG_VOLUME}))) AS predicted_rows"
    return lookup_join(
        with_fitted_values(target_runs), table_effects, [*SERIES_KEY, "weekday"]
    ).selectExpr(*target_runs.columns, prediction)


def _median(expression: str) -> Column:
    return F.percentile_approx(F.expr(expression), 0.5)


def _fit_weighted_regression(points: DataFrame) -> DataFrame:
    """Fit a per-table ridge regression of ``y`` on ``x``, weighted by ``w``. The fit is null if all weights are null."""
    sums = points.groupBy(*SERIES_KEY).agg(
        *(
            F.expr(f"sum({' * '.join(factors)}) AS {factors}")
            for factors in ("w", "wx", "wy", "wxx", "wxy")
        )
    )
    with_trend = sums.withColumn(
        "trend", F.expr(f"(wxy - wx * wy / w) / (wxx - wx * wx / w + {_TREND_DAMPING})")
    )
    return with_trend.selectExpr(*SERIES_KEY, "(wy - trend * wx) / w AS level", "trend")
