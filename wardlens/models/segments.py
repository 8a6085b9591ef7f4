"""K-means segmentation of admissions by age, length of stay and billing amount."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.cleaning import BASIC, clean
from wardlens.operators.grouping import drop_null_rows
from wardlens.schema import BILL, STAY
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset

FEATURE_CENTRE_COLUMNS = {
    "age": "center_age",
    STAY: "center_stay",
    BILL: "center_billing",
}

# Distances are in standard deviations.
CELL_WIDTH = 0.25
CONVERGENCE_TOLERANCE = 0.05
MAX_ITERATIONS = 200

Point = list[float]


def find_segments(df: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Return the centres and sizes of ``k`` segments, or one segment per distinct point if fewer.

    K-means is first fitted on weighted grid cells, whose number grows slowly with the row count.
    Lloyd iterations over the full data, usually one, then refine the centres until they converge.
    """
    points = drop_null_rows(df, *FEATURE_CENTRE_COLUMNS).selectExpr(
        *(f"double({name}) {name}" for name in FEATURE_CENTRE_COLUMNS)
    )
    points = stage_to_parquet(points)
    scale_exprs = (
        f"if(min({name}) < max({name}), 1 / stddev({name}), 0)"
        for name in FEATURE_CENTRE_COLUMNS
    )
    row_count, *scales = points.selectExpr("count(*)", *scale_exprs).first()
    centres = (
        _initialise_centres(points, scales, k, seed)
        if row_count
        else [[0.0] * len(FEATURE_CENTRE_COLUMNS)]
    )
    for _ in range(MAX_ITERATIONS):
        segments = stage_to_parquet(_assign_to_centres(points, centres, scales))
        new_centres = (
            _update_centres(sorted(segments.collect()), centres, scales, k)
            if row_count
            else None
        )
        if new_centres is None:
            return segments.select("segment", "n", *FEATURE_CENTRE_COLUMNS.values())
        centres = new_centres
    raise ArithmeticError(f"the segments did not settle in {MAX_ITERATIONS} passes")


def _initialise_centres(
    points: DataFrame, scales: Point, k: int, seed: int
) -> list[Point]:
    cell_keys = [
        F.rint(F.col(name) * scale / CELL_WIDTH)
        for name, scale in zip(FEATURE_CENTRE_COLUMNS, scales)
    ]
    means = [F.avg(name).alias(name) for name in FEATURE_CENTRE_COLUMNS]
    cells = stage_to_parquet(
        points.groupBy(*cell_keys)
        .agg(F.count("*").alias("n"), *means)
        .select("n", *FEATURE_CENTRE_COLUMNS)
    )
    sample = [list(row) for row in cells.select(*FEATURE_CENTRE_COLUMNS).head(k + 1)]
    if len(sample) <= k or k == 1:
        return sorted(sample)[:k]
    scaled_features = F.array(
        *(F.col(name) * scale for name, scale in zip(FEATURE_CENTRE_COLUMNS, scales))
    )
    # One init step per centre yields enough candidates even if each step picks only one outlier.
    kmeans = KMeans(k=k, initSteps=k, seed=seed, weightCol="n", tol=0.01, maxIter=100)
    model = kmeans.fit(cells.withColumn("features", array_to_vector(scaled_features)))
    return sorted(
        [
            float(coord / scale) if scale else constant
            for coord, scale, constant in zip(centre, scales, sample[0])
        ]
        for centre in model.clusterCenters()
    )


def _assign_to_centres(
    points: DataFrame, centres: list[Point], scales: Point
) -> DataFrame:
    """Group points by nearest centre and return each cluster's size, mean and farthest point."""

    def squared_distance_sql(centre: Point) -> str:
        deltas = (
            f"({name} - {coord!r}D) * {scale!r}D"
            for name, coord, scale in zip(FEATURE_CENTRE_COLUMNS, centre, scales)
        )
        return " + ".join(f"pow({delta}, 2)" for delta in deltas)

    distances_df = points.selectExpr(
        "*", f"array({', '.join(map(squared_distance_sql, centres))}) AS distances"
    ).selectExpr("*", "array_min(distances) AS distance")
    has_variance = " OR ".join(
        f"min({name}) < max({name})" for name in FEATURE_CENTRE_COLUMNS
    )
    segment_id = F.expr("int(array_position(distances, distance) - 1) AS segment")
    segments = distances_df.groupBy(segment_id).agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, FEATURE_CENTRE_COLUMNS)).alias("mean"),
        F.expr(f"if({has_variance}, sum(distance), 0)").alias("spread"),
        F.array(*(F.max_by(name, "distance") for name in FEATURE_CENTRE_COLUMNS)).alias(
            "farthest"
        ),
    )
    centre_coords = (F.lit(list(values))[F.col("segment")] for values in zip(*centres))
    return segments.withColumns(
        dict(zip(FEATURE_CENTRE_COLUMNS.values(), centre_coords))
    )


def _update_centres(
    segments: list[Row], centres: list[Point], scales: Point, k: int
) -> list[Point] | None:
    """Return the cluster means as the new centres, or None on convergence.

    Empty clusters are dropped. If fewer than ``k`` remain, the farthest point of the cluster with
    the largest non-zero spread is added as a centre.
    """
    means = [segment.mean for segment in segments]
    max_spread_segment = max(segments, key=lambda segment: segment.spread)
    if len(means) < k and max_spread_segment.spread > 0:
        return [*means, max_spread_segment.farthest]
    if len(means) < len(centres):
        return means
    centre_shifts = np.linalg.norm((np.array(means) - centres) * scales, axis=1)
    return means if centre_shifts.max() > CONVERGENCE_TOLERANCE else None


def admission_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the admissions in the main export into six segments."""
    return find_segments(
        clean(dataset.admissions(spark, data_dir), BASIC, list(FEATURE_CENTRE_COLUMNS))
    )
