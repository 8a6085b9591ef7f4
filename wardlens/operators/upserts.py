"""Upserts of versioned rows. For each key, the latest row by the ``version`` columns is kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.dedup import latest_per_key
from wardlens.operators.joins import KeySet


def upsert_changes(
    base_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Upsert stored changes into a base table with unique keys, keeping the latest row per key.

    If the changed keys can be broadcast, unaffected base rows are not shuffled.
    """
    changed_keys = KeySet(changes_df, keys)
    if not changed_keys.fits_broadcast():
        return latest_per_key(base_df.unionByName(changes_df), keys, version)
    affected_df = changed_keys.members(base_df).unionByName(changes_df)
    return changed_keys.others(base_df).union(
        latest_per_key(affected_df, keys, version)
    )


def compute_signed_deltas(
    existing_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Return applied changes with ``sign`` 1 and the rows they supersede with ``sign`` -1.

    Signed sums over these deltas incrementally maintain any total over the table.
    """
    value_cols = [
        column for column in changes_df.columns if column not in (*keys, *version)
    ]
    versioned_row = F.struct(*version, *value_cols)
    matched_df = (
        KeySet(changes_df, keys)
        .members(existing_df)
        .withColumn("_earlier", F.lit(True))
    )
    before_after_df = (
        matched_df.unionByName(changes_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("_earlier"), versioned_row)).alias("before"),
            F.max(versioned_row).alias("after"),
        )
        .where("before IS DISTINCT FROM after")
    )
    deltas_df = before_after_df.selectExpr(
        *keys, "stack(2, -1, before, 1, after) AS (sign, held)"
    )
    return deltas_df.where("held IS NOT NULL").select(*keys, "held.*", "sign")
