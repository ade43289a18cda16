"""K-means on numeric feature columns, using MLlib's seeded initialisation or fixed initial centres."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.groups import ALL_ROWS, GROUP_SIZE, POSITION, Order

MAX_ITERATIONS = 100

_POINTS_PER_TASK = 20_000
_MAX_TASKS = 10_000

Centres = list[list[float]]


def _with_centres(points: DataFrame, **centres: Centres) -> DataFrame:
    """Add each set of centres as a flat array column. As literals, they would be compiled into every iteration."""
    fields = (
        f"array({', '.join(f'{coordinate!r}D' for centre in centre_set for coordinate in centre)}) AS {name}"
        for name, centre_set in centres.items()
    )
    return points.selectExpr("*", f"inline(array(struct({', '.join(fields)})))")


def _squared_distances(features: Sequence[str], centres: str, k: int) -> list[str]:
    def build_distance_expr(cluster_id: int) -> str:
        diffs = (
            f"(`{name}` - {centres}[{index}])"
            for index, name in enumerate(features, cluster_id * len(features))
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return [build_distance_expr(cluster_id) for cluster_id in range(k)]


def _nearest_centre(features: Sequence[str], centres: str, k: int) -> Column:
    """Return the index of the nearest centre in a column added by ``_with_centres``; ties go to the lowest index."""
    distances = _squared_distances(features, centres, k)
    candidates = (
        f"struct({distance} AS distance, {index} AS number)"
        for index, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).number")


def _to_feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*features)).alias("features")


def kmeans(
    points: DataFrame, key: str, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Assign each point a ``cluster``, numbered from 0 in ascending order of the centres' first feature.

    MLlib seeds each partition separately, so the points are first repartitioned and sorted by their unique key.
    This makes the result deterministic regardless of input partitioning. ``points`` is read more than once.
    """
    n_points = points.count()
    if n_points == 0:
        return points.withColumn("cluster", F.lit(0))
    n_partitions = min(n_points // _POINTS_PER_TASK + 2, _MAX_TASKS)
    repartitioned = points.repartition(n_partitions, key).sortWithinPartitions(key)
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS).fit(
        repartitioned.select(_to_feature_vector(features))
    )
    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    cluster = _nearest_centre(features, "centres", len(centres))
    return _with_centres(points, centres=centres).select(
        *points.columns, cluster.alias("cluster")
    )


def select_initial_centres(
    points: DataFrame, features: Sequence[str], order: Order, k: int
) -> Centres:
    """Return the middle point of each of ``k`` equal-sized buckets of the sorted points, or [] for empty input."""
    midpoints = F.expr(
        f"transform(sequence(1, {2 * k}, 2), half -> half * {GROUP_SIZE} div {2 * k} + 1)"
    )
    numbered = ALL_ROWS.numbered(points, order).withColumn("middles", midpoints)
    centre_rows = numbered.filter(
        F.array_contains("middles", F.col(POSITION))
    ).collect()
    centres_by_position = {
        row[POSITION]: [row[name] for name in features] for row in centre_rows
    }
    return (
        [centres_by_position[position] for position in centre_rows[0].middles]
        if centre_rows
        else []
    )


def kmeans_from_centres(
    points: DataFrame, features: Sequence[str], initial_centres: Centres
) -> DataFrame:
    """Run Lloyd's algorithm from explicit initial centres, which MLlib's DataFrame API does not support.

    Adds ``cluster``, the ``squared_distance`` to its final centre, and the number of ``iterations`` up to
    and including the first with no reassignments. Each iteration is one aggregation that returns a row per
    cluster. An empty cluster keeps its previous centre.
    """
    k = len(initial_centres)
    cluster = _nearest_centre(features, "centres", k)
    prev_cluster = _nearest_centre(features, "earlier", k)
    mean = F.array(*map(F.avg, features)).alias("mean")
    has_reassignments = F.bool_or(F.col("cluster") != prev_cluster).alias(
        "has_newcomers"
    )
    centres = prev_centres = initial_centres
    coordinates = points.select(*features).persist()
    try:
        for iteration in range(1, MAX_ITERATIONS + 1):
            assigned = _with_centres(
                coordinates, centres=centres, earlier=prev_centres
            ).withColumn("cluster", cluster)
            stats = {
                row.cluster: row
                for row in assigned.groupBy("cluster")
                .agg(mean, has_reassignments)
                .collect()
            }
            prev_centres = centres
            centres = [
                stats[index].mean if index in stats else centre
                for index, centre in enumerate(prev_centres)
            ]
            if iteration > 1 and not any(row.has_newcomers for row in stats.values()):
                break
    finally:
        coordinates.unpersist()
    distance_expr = (
        f"array({', '.join(_squared_distances(features, 'centres', k))})[cluster]"
    )
    return (
        _with_centres(points, centres=centres, earlier=prev_centres)
        .withColumn("cluster", prev_cluster)
        .withColumns(
            {"squared_distance": F.expr(distance_expr), "iterations": F.lit(iteration)}
        )
        .drop("centres", "earlier")
    )


def silhouette(clustered: DataFrame, features: Sequence[str]) -> float | None:
    """Return the mean silhouette score using squared Euclidean distance, or None with fewer than two clusters.

    This distance lets MLlib compare each point with per-cluster sums instead of computing all pairwise distances.
    """
    if clustered.select("cluster").distinct().count() < 2:
        return None
    return ClusteringEvaluator(predictionCol="cluster").evaluate(
        clustered.select("cluster", _to_feature_vector(features))
    )
