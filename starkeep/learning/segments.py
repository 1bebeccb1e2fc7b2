"""Deterministic k-means segmentation, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from starkeep.session import checkpointed

_CELLS_PER_STDDEV = 10
_CELL_PARTITIONS = 4
_ROUNDING_DIGITS = 6


def assign_segments(
    df: DataFrame, measures: Sequence[str], num_segments: int
) -> DataFrame:
    """Add a 1-based `segment` using k-means on the standardised logs of non-negative `measures`.

    Segments are numbered in ascending order of the last measure. Centroids are fitted on a fine,
    weighted grid, so the cost of an iteration does not scale with the row count. Each row is then
    assigned to the centroid nearest to its exact feature values. `df` is scanned three times.
    """
    features = _standardise_log_measures(df, measures)
    centroids = sorted(
        _fit_centroids(df, features, num_segments), key=lambda centroid: centroid[::-1]
    )
    distances = (
        struct(
            sum(
                (x - c) * (x - c) for x, c in zip(features, centroid, strict=True)
            ).alias("distance"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids, start=1)
    )
    return df.withColumn("segment", array_min(array(*distances))["segment"])


def _standardise_log_measures(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    log_measures = [log1p(name) for name in measures]
    moments = df.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_measures)
    ).first()
    rounded_moments = (
        [round(moment or 0.0, _ROUNDING_DIGITS) for moment in pair] for pair in moments
    )
    return [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_measures, rounded_moments, strict=True)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    feature_cols = [f"axis_{i}" for i in range(len(features))]
    quantised = (rint(x * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV for x in features)
    cells = df.select(*quantised).toDF(*feature_cols).groupBy(*feature_cols).count()
    # Seeded k-means initialisation depends on partitioning and row order, so pin both.
    cells = checkpointed(
        cells.repartition(_CELL_PARTITIONS, *feature_cols).sortWithinPartitions(
            *feature_cols
        )
    )
    if cells.count() <= num_segments:
        return [list(cell) for cell in cells.select(*feature_cols).collect()] or [
            [0.0] * len(feature_cols)
        ]
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        cells
    )
    model = KMeans(k=num_segments, weightCol="count", seed=0, tol=0.01, maxIter=40).fit(
        vectors
    )
    return [
        centroid.round(_ROUNDING_DIGITS).tolist() for centroid in model.clusterCenters()
    ]
