"""Detect groups of near-duplicate records that differ in a single column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import fingerprint, fingerprint_hex, row_hash
from wardlens.operators.components import connected_components
from wardlens.operators.joins import look_up, with_group_sums
from wardlens.scratch import stage_to_parquet

_BLOCKING_KEY = ["left_out", "rest_a", "rest_b"]


def find_near_duplicate_groups(df: DataFrame) -> DataFrame:
    """Return the distinct near-duplicate rows with ``n_links``, ``group_size`` and ``group_id``.

    Two rows are linked when they differ in exactly one column, and groups are the connected
    components of those links. Rows that match with one column left out share a blocking key, so
    all rows in a block are linked. Link counts therefore follow from block sizes, and components
    need only one edge from each row to its block's minimum node. This avoids pairwise comparisons
    regardless of block size.
    """
    columns = df.columns
    candidates_df = stage_to_parquet(
        _filter_candidate_rows(df).withColumn("node", fingerprint_hex(columns))
    )
    blocking_keys_df = _leave_one_out_fingerprints(candidates_df, columns)
    blocks_df = blocking_keys_df.groupBy(*_BLOCKING_KEY).agg(
        F.count("*").alias("size"), F.min("node").alias("other")
    )
    edges_df = stage_to_parquet(
        look_up(
            blocking_keys_df,
            stage_to_parquet(blocks_df.where("size > 1")),
            _BLOCKING_KEY,
        ).drop(*_BLOCKING_KEY)
    )

    components_df = connected_components(edges_df.select("node", "other")).withColumn(
        "one", F.lit(1)
    )
    groups_df = with_group_sums(components_df, ["component"], {"group_size": "one"})
    link_counts_df = edges_df.groupBy("node").agg(
        F.expr("sum(size - 1)").alias("n_links")
    )
    return (
        candidates_df.join(link_counts_df, "node")
        .join(
            groups_df.selectExpr("node", "group_size", "component AS group_id"), "node"
        )
        .drop("node")
    )


def _leave_one_out_fingerprints(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per ``node`` and column, with a 128-bit fingerprint of the other columns.

    The fingerprint is the XOR of per-column hashes, so XORing a hash again removes that column.
    """
    indices = range(len(columns))
    column_hashes = [
        row_hash([column], seed=2 * i + seed_offset).alias(f"{prefix}{i}")
        for i, column in enumerate(columns)
        for seed_offset, prefix in enumerate("ab")
    ]
    combined_hashes = (
        " ^ ".join(f"{prefix}{i}" for i in indices) + f" AS {prefix}" for prefix in "ab"
    )
    stack_args = ", ".join(f"{i}, a ^ a{i}, b ^ b{i}" for i in indices)
    return (
        df.select("node", *column_hashes)
        .selectExpr("*", *combined_hashes)
        .selectExpr(
            "node",
            f"stack({len(columns)}, {stack_args}) AS ({', '.join(_BLOCKING_KEY)})",
        )
    )


def _filter_candidate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows that match a different row on all even- or all odd-indexed columns.

    A single-column difference leaves one half unchanged, so there are no false negatives. Most
    other rows are filtered out, at a cost of two narrow shuffled rows instead of one per column.
    """
    columns = df.columns
    half_hash = F.explode(
        F.array(row_hash(columns[0::2], 1), row_hash(columns[1::2], 2))
    ).alias("_half")
    hashes_df = df.select(*fingerprint(columns, ("a", "b")), half_hash)
    rows_differ = F.expr("min(a) < max(a) OR min(b) < max(b)").alias("differ")
    shared_hashes_df = stage_to_parquet(
        hashes_df.groupBy("_half").agg(rows_differ).where("differ").drop("differ")
    )
    return (
        look_up(df.select("*", half_hash), shared_hashes_df, ["_half"], "left_semi")
        .drop("_half")
        .distinct()
    )
