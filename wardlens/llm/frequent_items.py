"""Two-pass heavy hitters algorithm from Misra and Gries, "Finding Repeated Elements" (1982).

The first pass keeps a fixed number of counters. When none is free for a new value, all counters
are decremented, so only frequent values are guaranteed to remain. Spark's ``freqItems`` does this
in each task and merges the summaries. The second pass counts the remaining candidates exactly.
Neither pass shuffles the input rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of counters that Spark supports.
MAX_COUNTERS = 9999

# A single task merges the summaries, so cap their number. Larger tables get larger partitions.
SUMMARIES = 2048


def misra_gries(
    df: DataFrame, item_col: str, counters: int, *agg_exprs: Column
) -> DataFrame:
    """Return up to ``counters`` values of ``item_col`` with exact ``count`` and ``agg_exprs``.

    Every value that occurs in more than 1 / (``counters`` + 1) of the rows is included. Which other
    values appear depends on row order. Null is treated as a regular value.
    """
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be from 1 to {MAX_COUNTERS}")
    # Hashes keep the summaries small and, unlike binary values, are compared by value in freqItems.
    item_hash = F.xxhash64(item_col)
    hashes = df.select(item_hash.alias("hash")).coalesce(SUMMARIES)
    summary = hashes.freqItems(["hash"], support=1 / (counters + 0.5))
    candidates = summary.select(F.explode("hash_freqItems").alias("suspect"))
    candidate_rows = df.join(
        F.broadcast(candidates), item_hash == candidates["suspect"], "left_semi"
    )
    exact_counts = candidate_rows.groupBy(item_col).agg(
        F.count("*").alias("count"), *agg_exprs
    )
    return exact_counts.orderBy(F.desc("count"), item_col).limit(counters)
