"""k-means clustering with few passes over the data.

k-means is sensitive to initialization, and each full pass is expensive. Several initializations
are therefore fitted on a bounded-size grid summary, and only the best is refined on the full
dataset. Results do not depend on partitioning, so runs are reproducible.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsefold.functions.columns import alias_columns
from pulsefold.operators.groups import spread

Centroids = list[list[float]]

# Grid extent on either side of zero, and cell width: at most 129 cells per feature.
_GRID_REACH, _GRID_STEP = 8, 0.125
_STARTS, _START_ITERATIONS = 8, 100
_MAX_ITERATIONS = 100
# The centroids have converged once at most this fraction of points would change cluster.
_CONVERGENCE_TOLERANCE = 0.005


def k_means(
    points: DataFrame, features: Sequence[str], k: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster points on a small number of standardised `features`.

    Returns the points with their `cluster` and `distance` to its centroid, and each cluster's
    centroid, which is the exact mean of its points. Clusters are numbered by the first feature.
    """
    previous, centres = _refine_centroids(
        points, features, _best_start(points, features, k)
    )
    centre_sql = [
        f"{_centroids_sql(centres)}[cluster][{axis}]" for axis in range(len(features))
    ]
    assigned = points.selectExpr(
        "*", f"{_nearest_centroid_sql(features, previous)} AS cluster"
    ).selectExpr(
        "*", f"sqrt({_squared_distance_sql(features, centre_sql)}) AS distance"
    )
    cluster_ids = points.sparkSession.range(len(centres), numPartitions=1)
    clusters = cluster_ids.selectExpr("int(id) AS cluster")
    return assigned, clusters.select(
        "*", *alias_columns(**dict(zip(features, centre_sql, strict=True)))
    )


def _best_start(points: DataFrame, features: Sequence[str], k: int) -> Centroids:
    def fit_on_grid(grid: pa.Table) -> pa.Table:
        grid = grid.sort_by([(name, "ascending") for name in features])
        cells = (
            np.column_stack([grid[name].to_numpy() for name in features]) * _GRID_STEP
        )
        cost, centres = _fit_weighted_kmeans(
            cells, grid["count"].to_numpy(), k, grid["seed"][0].as_py()
        )
        return pa.table({"cost": [cost], "centres": [centres]})

    cell_exprs = {
        name: f"rint(least(greatest({name}, -{_GRID_REACH}), {_GRID_REACH}) / {_GRID_STEP})"
        for name in features
    }
    grid = points.groupBy(*alias_columns(**cell_exprs)).count()
    best_fit = (
        spread(grid.selectExpr("*", f"explode(sequence(1, {_STARTS})) AS seed"), "seed")
        .groupBy("seed")
        .applyInArrow(fit_on_grid, "cost double, centres array<array<double>>")
        .orderBy("cost", "centres")
        .first()
    )
    return sorted(best_fit.centres) if best_fit else []


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, list[np.ndarray]]:
    """Fit weighted k-means with k-means++ initialization and return the cost and centroids."""

    def squared_distances(centres: list[np.ndarray]) -> np.ndarray:
        return np.stack([((cells - centre) ** 2).sum(axis=1) for centre in centres])

    rng = np.random.default_rng(seed)
    centres, sampling_weights = [], weights
    while len(centres) < k and sampling_weights.any():
        centres.append(rng.choice(cells, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = weights * squared_distances(centres).min(axis=0)

    labels = None
    for _ in range(_START_ITERATIONS):
        previous, labels = labels, squared_distances(centres).argmin(axis=0)
        if np.array_equal(previous, labels):
            break
        masks = (labels == cluster for cluster in np.unique(labels))
        centres = [
            np.average(cells[mask], axis=0, weights=weights[mask]) for mask in masks
        ]
    return weights @ squared_distances(centres).min(axis=0), centres


def _refine_centroids(
    points: DataFrame, features: Sequence[str], start: Centroids
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm from `start` until convergence.

    Returns the centroids used to assign points and the resulting cluster means, which give nearly
    the same assignments. An empty cluster is reinitialized at the point farthest from all
    centroids. Raises RuntimeError if it has not converged after `_MAX_ITERATIONS` passes.
    """
    previous = start
    means, _ = _update_centroids(points, features, previous, previous)
    for _ in range(_MAX_ITERATIONS):
        centres = [means[cluster] for cluster in sorted(means)]
        while len(centres) < len(start):
            centres = sorted(
                [*centres, _find_farthest_point(points, features, centres)]
            )
        next_means, reassigned_fraction = _update_centroids(
            points, features, centres, previous
        )
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE and len(means) == len(start):
            return previous, centres
        previous, means = centres, next_means
    raise RuntimeError(f"k-means has not settled after {_MAX_ITERATIONS} passes.")


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: Centroids
) -> list[float]:
    farthest = f"max(array(array_min({_distances_sql(features, centres)}), {', '.join(features)}))"
    return points.selectExpr(farthest).first()[0][1:]


def _update_centroids(
    points: DataFrame, features: Sequence[str], centres: Centroids, previous: Centroids
) -> tuple[dict[int, list[float]], float]:
    """Return the cluster means for `centres` and the fraction reassigned since `previous`."""
    labels = alias_columns(
        cluster=_nearest_centroid_sql(features, centres),
        before=_nearest_centroid_sql(features, previous),
    )
    means_sql = ", ".join(f"avg({name})" for name in features)
    clusters = (
        points.select(*features, *labels)
        .groupBy("cluster")
        .agg(
            *alias_columns(
                mean=f"array({means_sql})",
                size="count(*)",
                moved="count_if(cluster != before)",
            )
        )
        .collect()
    )
    reassigned = sum(row.moved for row in clusters)
    total = sum(row.size for row in clusters)
    return {row.cluster: row.mean for row in clusters}, reassigned / max(total, 1)


def _squared_distance_sql(features: Sequence[str], centre: Sequence[str]) -> str:
    return " + ".join(
        f"pow({name} - {coord}, 2)"
        for name, coord in zip(features, centre, strict=True)
    )


def _nearest_centroid_sql(features: Sequence[str], centres: Centroids) -> str:
    if not centres:
        return "int(NULL)"
    distances = _distances_sql(features, centres)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _distances_sql(features: Sequence[str], centres: Centroids) -> str:
    distances = (
        _squared_distance_sql(features, _to_double_literals(centre))
        for centre in centres
    )
    return f"array({', '.join(distances)})"


def _centroids_sql(centres: Centroids) -> str:
    rows = ", ".join(
        f"array({', '.join(_to_double_literals(centre))})" for centre in centres
    )
    return f"CAST(array({rows}) AS array<array<double>>)"


def _to_double_literals(centre: Sequence[float]) -> list[str]:
    return [f"{coord!r}D" for coord in centre]
