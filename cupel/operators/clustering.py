"""K-means initialized from existing cluster assignments, which MLlib does not support.

The resulting clustering is never worse than the initial one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.errors import ConvergenceError
from cupel.operators.windows import with_row_numbers

Centers = dict[int, Sequence[float]]


def assign_ntiles(
    df: DataFrame, order_by: Sequence[str], num_buckets: int, output_column: str
) -> DataFrame:
    """Assign rows to equal-sized buckets numbered from 0, without a single-task sort. ``order_by`` must be unique."""
    bucket = F.expr(f"int((place - 1) * {num_buckets} DIV places)")
    return (
        with_row_numbers(df, [], order_by)
        .withColumn(output_column, bucket)
        .drop("place", "places")
    )


def standardize(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the feature columns, scaled to zero mean and unit variance. Constant features are set to 0."""
    stats = df.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in features.values())
    ).first()
    return df.withColumns(
        {
            name: (value - mean) / stddev if stddev else F.lit(0.0)
            for (name, value), (mean, stddev) in zip(
                features.items(), stats, strict=True
            )
        }
    )


def k_means(
    points: DataFrame,
    features: Sequence[str],
    cluster_column: str,
    k: int,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> DataFrame:
    """Refine the assignments in ``cluster_column`` (0 to k - 1) using Lloyd's algorithm.

    Each iteration scans ``points``, which should be materialized, once and collects k aggregate rows. The algorithm
    converges when the fraction of points closer to another cluster's center than to their own is at most
    ``tolerance``. Identical points always end up in the same cluster. An empty cluster is reseeded at the point
    farthest from all centers. Raises :class:`~cupel.errors.ConvergenceError` if the algorithm does not converge
    within ``max_passes`` iterations.
    """
    assignment = F.col(cluster_column)
    means, _ = _update_centers(points, features, assignment, assignment)
    if not means:
        return points
    for iteration in range(max_passes):
        centers = _reseed_empty_clusters(points, features, means, k)
        next_assignment = _nearest_center(features, centers)["center"]
        next_means, reassigned_fraction = _update_centers(
            points, features, assignment, next_assignment
        )
        # Never return the initial assignment, since it may split identical points across clusters.
        if iteration > 0 and reassigned_fraction <= tolerance and centers == means:
            return points.withColumn(cluster_column, assignment)
        assignment, means = next_assignment, next_means
    raise ConvergenceError(
        f"k-means did not reach the tolerance {tolerance} in {max_passes} passes"
    )


def _update_centers(
    points: DataFrame, features: Sequence[str], old_cluster: Column, new_cluster: Column
) -> tuple[Centers, float]:
    """Return the mean of each ``new_cluster`` and the fraction of points reassigned from their ``old_cluster``."""
    cluster_stats = (
        points.withColumns({"_before": old_cluster, "_after": new_cluster})
        .groupBy("_after")
        .agg(
            F.array(*map(F.avg, features)).alias("mean"),
            F.count("*").alias("points"),
            F.expr("count_if(_before <> _after) AS moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        1, sum(row.points for row in cluster_stats)
    )
    return {row["_after"]: row.mean for row in cluster_stats}, reassigned_fraction


def _nearest_center(features: Sequence[str], centers: Centers) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and its cluster ID (``center``)."""

    def build_distance_sql(cluster_id: int, center: Sequence[float]) -> str:
        deltas = [
            f"({feature} - ({value!r}D))"
            for feature, value in zip(features, center, strict=True)
        ]
        return f"struct({' + '.join(f'{delta} * {delta}' for delta in deltas)} AS distance, {cluster_id} AS center)"

    return F.expr(
        f"array_min(array({', '.join(build_distance_sql(*center) for center in centers.items())}))"
    )


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centers: Centers, k: int
) -> Centers:
    for cluster_id in sorted(set(range(k)) - set(centers)):
        distance, *point = points.agg(
            F.max(F.struct(_nearest_center(features, centers)["distance"], *features))
        ).first()[0]
        if distance < 1e-18:
            break
        centers = {**centers, cluster_id: point}
    return centers
