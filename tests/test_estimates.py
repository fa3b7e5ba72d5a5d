"""Tests for the error bounds of approximate results and the holdout accuracy of fitted models."""

import math
from bisect import bisect_left, bisect_right
from statistics import fmean, median, pstdev

import pytest
from pyspark.sql import functions as F

from cupel.errors import ConvergenceError
from cupel.operators.clustering import assign_ntiles, k_means
from cupel.operators.rules import Rule, RuleSet, route, rule_counts
from cupel.operators.suggestions import describe_rules, suggest_rules
from cupel.plans.retail import CUSTOMERS, ENTITIES
from cupel.plans.run_models import predict_volumes, volume_forecast
from cupel.queries import profiles, raw, runs
from cupel.queries.medallion import CUSTOMER_ORDER_SUMMARY_SQL, ORDERS_SILVER_SQL
from tests.comparing import assert_rows, connect


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_root, odd_dir):
    return odd_dir if request.param == "odd" else str(sample_root / "sf0.01")


def fetch(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def test_profile_counts_are_exact_and_distinct_estimates_within_tolerance(
    spark, data_dir
):
    actual = profiles.bronze_column_profile(spark, data_dir).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 14
    for table, column, *counts, approx_distinct in actual:
        count_exprs = f"count(*), count(*) - count({column}), count(*) FILTER (trim({column}::VARCHAR, ' ') = '')"
        [(*expected, exact_distinct)] = fetch(
            data_dir, f"SELECT {count_exprs}, count(DISTINCT {column}) FROM {table}"
        )
        assert counts == expected
        assert abs(approx_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_percentile_rank_error_is_within_tolerance(spark, data_dir):
    orders = fetch(
        data_dir, f"SELECT region, amount FROM ({ORDERS_SILVER_SQL}) ORDER BY amount"
    )
    actual = profiles.amount_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 21
    for region, percentile, order_count, amount in actual:
        amounts = [
            value for order_region, value in orders if region in (order_region, "ALL")
        ]
        target_rank = percentile * order_count / 100
        tolerance = order_count / 1000 + 1
        assert order_count == len(amounts) and amount in amounts
        assert (
            bisect_left(amounts, amount) + 1 - tolerance
            <= target_rank
            <= bisect_right(amounts, amount) + tolerance
        )


def test_segments_are_compact_and_outperform_amount_quintiles(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    rows = sorted(
        profiles.customer_segments(spark, data_dir).collect(),
        key=lambda row: (row.total_amount, row[0]),
    )
    totals_sql = f"SELECT DISTINCT customer_id, order_count, total_amount FROM ({CUSTOMER_ORDER_SUMMARY_SQL})"
    assert_rows([row[:3] for row in rows], fetch(data_dir, totals_sql))

    def log_standardize(values):
        log_values = [math.log1p(max(value, 0)) for value in values]
        mean = fmean(log_values)
        stddev = pstdev(log_values)
        return [(value - mean) / stddev for value in log_values]

    points = list(
        zip(
            log_standardize(row.order_count for row in rows),
            log_standardize(row.total_amount for row in rows),
            strict=True,
        )
    )

    def get_centroid_distances(labels):
        clusters = [
            [point for point, label in zip(points, labels, strict=True) if label == i]
            for i in range(5)
        ]
        centroids = [
            [fmean(axis) for axis in zip(*cluster, strict=True)] for cluster in clusters
        ]
        distance_matrix = [
            [math.dist(point, centroid) for centroid in centroids] for point in points
        ]
        return [
            (distances[label], min(distances))
            for distances, label in zip(distance_matrix, labels, strict=True)
        ]

    assert {row.segment for row in rows} == set(range(5))
    model_dists = get_centroid_distances([row.segment for row in rows])
    baseline_dists = get_centroid_distances(
        [5 * rank // len(rows) for rank in range(len(rows))]
    )
    assert fmean(dist == min_dist for dist, min_dist in model_dists) >= 0.95
    assert sum(dist**2 for dist, _ in model_dists) < sum(
        dist**2 for dist, _ in baseline_dists
    )


@pytest.mark.parametrize(
    ("values", "groups"), [("greatest(id - 480, 0)", 5), ("pmod(id, 2)", 2), ("0", 1)]
)
def test_k_means_maximizes_nonempty_clusters_without_splitting_equal_points(
    spark, strained, values, groups
):
    points_df = spark.range(500).selectExpr("id", f"double({values}) AS x")
    initial_rows = assign_ntiles(points_df, ["x", "id"], 5, "part").collect()
    assert sorted(row.part for row in initial_rows) == sorted([*range(5)] * 100)
    assignments = {
        (row.x, row.part)
        for row in k_means(
            spark.createDataFrame(initial_rows), ["x"], "part", 5
        ).collect()
    }
    assert len({label for _, label in assignments}) == groups
    assert len(assignments) == len({x for x, _ in assignments})


def test_forecast_outperforms_median_on_holdout_without_leakage(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    holdout_rows = fetch(
        data_dir,
        f"""SELECT deployment, update_id, table_name, actual_rows, median(actual_rows) FILTER (old) OVER series
        FROM (SELECT *, started_at < (SELECT max(event_time) FROM run_event_log) - INTERVAL 14 DAY AS old
              FROM ({runs.BRONZE_VOLUMES}))
        WINDOW series AS (PARTITION BY deployment, table_name)
        QUALIFY NOT old AND count(*) FILTER (old) OVER series >= 7""",
    )
    predictions = runs.row_volume_forecast(spark, data_dir).collect()
    assert_rows([row[:4] for row in predictions], [row[:4] for row in holdout_rows])

    def median_relative_error(rows):
        return median(
            abs(predicted - actual) / actual
            for *_, actual, predicted in rows
            if actual > 0
        )

    assert len(predictions) >= 30 and median_relative_error(
        predictions
    ) <= 0.5 * median_relative_error(holdout_rows)

    log_df = raw.read_event_log(spark, data_dir)
    is_holdout = F.col("origin.update_id").isin(*{row.update_id for row in predictions})
    inflated_details = F.regexp_replace(
        "details", '"num_output_rows":([1-9])', '"num_output_rows":9$1'
    )
    altered_df = log_df.withColumn(
        "details", F.when(is_holdout, inflated_details).otherwise(F.col("details"))
    )
    assert_rows(
        volume_forecast(altered_df.union(altered_df)).drop("actual_rows"),
        [(*row[:3], row[4]) for row in predictions],
    )


def test_forecast_handles_outliers_idle_tables_and_short_histories(spark):
    def expected_volume(day):
        return 1000 * math.exp(0.01 * day) * (0.5 if day % 7 == 6 else 1)

    def make_df(rows):
        rows = [
            ("prod", table, float(day), day % 7, int(volume))
            for table, day, volume in rows
        ]
        schema = "deployment string, table_name string, day double, weekday int, actual_rows long"
        return spark.createDataFrame(rows, schema)

    history = [
        *(
            (
                "growing",
                day,
                expected_volume(day) * {-3: 0, -5: 40, -20: 0.1}.get(day, 1),
            )
            for day in range(-56, 0)
        ),
        *(("idle", day, 0) for day in range(-7, 0)),
        *[("one_day", -7, 2**62)] * 7,
        *(("young", day, 5) for day in range(-6, 0)),
    ]
    future_runs = [
        ("growing", 5, 0),
        ("growing", 6, 0),
        ("idle", 1, 0),
        ("one_day", 7, 0),
        ("young", 1, 0),
    ]
    predictions = predict_volumes(
        make_df(history), make_df(future_runs), least_runs=7
    ).collect()
    actual = {(row.table_name, row.day): row.predicted_rows for row in predictions}
    expected = {
        ("growing", 5): expected_volume(5),
        ("growing", 6): expected_volume(6),
        ("idle", 1): 0,
        ("one_day", 7): 2**62,
    }
    assert actual == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_suggested_rules_generalize_to_holdout_rows(spark, sample_root, entity):
    train_df, holdout_df = raw.export(
        spark, str(sample_root / "sf0.01"), entity
    ).randomSplit([0.7, 0.3], seed=5)
    counts = rule_counts(
        holdout_df, suggest_rules(train_df, identifiers=["customer_id", "order_id"])
    ).collect()
    assert len(counts) >= 8
    assert all(row.passed_records >= 0.92 * row.output_rows for row in counts)


def test_suggested_rules_detect_anomalies(spark):
    train_rows = [
        (n, n % 12, f"AB-{n}", ["it's", "a\\b", "${env:HOME}"][n % 3], None)
        for n in range(1, 400)
    ]
    expected_violations = {
        (5000, 10, "AB-500", "${env:HOME}", None): "",
        (-1, 999, "AB-1", "a\\b", None): "id_positive, size_in_range",
        (
            None,
            -1,
            "AB-1",
            "it's",
            None,
        ): "id_not_null, size_non_negative, size_in_range",
        (1, 1, " AB-1", "it's", "x"): "the.code_trimmed",
        (1, 1, "AB_1", "IT'S", None): "the.code_format, kind_allowed",
    }
    schema = "id int, size int, `the.code` string, kind string, unused string"
    rules = suggest_rules(spark.createDataFrame(train_rows, schema), identifiers=["id"])
    routed_rows = route(
        spark.createDataFrame(list(expected_violations), schema), rules
    ).collect()
    assert {row[:5]: row.broken_rules for row in routed_rows} == expected_violations


def test_reported_suggestions_are_usable_as_rules(spark, data_dir):
    suggestions = (
        profiles.quality_rule_suggestion(spark, data_dir)
        .filter("table_name = 'customers_bronze'")
        .collect()
    )
    assert all((row.condition is None) != (row.withheld is None) for row in suggestions)
    suggestions = [row for row in suggestions if row.condition]
    rules = RuleSet(
        [Rule(row.rule_name, row.condition, row.severity) for row in suggestions]
    )
    counts_df = rule_counts(raw.export(spark, data_dir, CUSTOMERS), rules).select(
        "rule_name", "failed_records"
    )
    assert suggestions
    assert_rows(counts_df, [(row.rule_name, row.failed_records) for row in suggestions])


def test_value_lists_are_complete_or_withheld_with_reason(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 25 = 0, repeat('x', 65), 'short') AS long",
        "concat('v', id % 600) AS many",
        "concat('a', repeat('-', int(id % 6)), id) AS shaped",
    )
    rules_by_name = {
        row.rule_name: row for row in describe_rules(df, suggest_rules(df)).collect()
    }
    assert [
        rules_by_name[name].failed_records
        for name in ("long_allowed", "many_allowed", "shaped_format")
    ] == [0, 0, 0]
    assert rules_by_name["shaped_allowed"].withheld == "nothing was seen 3 times"
    assert (
        suggest_rules(df, max_list_bytes=1000)
        .withheld["many_allowed"]
        .startswith("600 entries take 2290 bytes")
    )
    assert not suggest_rules(spark.range(3)).withheld


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(100).selectExpr(
        "double(id * id) AS x", "int(id % 4) AS part"
    )
    with pytest.raises(ConvergenceError):
        k_means(points_df, ["x"], "part", 4, tolerance=0, max_passes=2)
