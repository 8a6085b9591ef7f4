"""Exact prefix and bitmap filters for a set similarity join across components.

With shingles ordered by ascending frequency, the overlap of two sets is bounded by their suffix
lengths from the first shared shingle (Xiao et al., "Efficient Similarity Joins", 2008). Only a
short prefix of each set needs comparing, and a heavily edited copy's prefix consists of its own
edits. Shingles that occur in exactly the same sets, such as those produced by a single edit, are
collapsed into one *token*.

Each set also has a bitmap in which every shingle flips one bit (Sandes et al., "Bitmap Filter",
2017). The Hamming distance between bitmaps is a lower bound on the number of differing shingles.

Each token's postings are aggregated by component before joining, which avoids a self-join of a
large cluster of near duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import look_up
from wardlens.scratch import stage_to_parquet

_BITMAP_WORD_INDICES = range(8)


def build_prefix_postings(shingles: DataFrame, percent: int) -> DataFrame:
    """Build a posting for each prefix ``token`` from rows of ``node``, ``size`` and ``shingle``.

    Each posting includes its set's bitmap and ``affords``, the maximum size of a matching set if
    this is their first shared token.
    """
    shingles = stage_to_parquet(shingles)
    agg_exprs = F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias(
        "token"
    )
    shared_shingles = stage_to_parquet(
        shingles.groupBy("shingle").agg(*agg_exprs).where("count > 1")
    )
    mask_sql = f"if(pmod(shingle >> 6, {len(_BITMAP_WORD_INDICES)}) = {{}}, 1L << int(shingle & 63), 0)"
    tokens = (
        look_up(shingles, shared_shingles, ["shingle"], "left")
        .groupBy("node", "size", "count", "token")
        .agg(
            F.count("*").alias("weight"),
            *(
                F.bit_xor(F.expr(mask_sql.format(i))).alias(f"bits_{i}")
                for i in _BITMAP_WORD_INDICES
            ),
        )
    )
    node_window = Window.partitionBy("node")
    return (
        tokens.withColumn(
            "rest", F.sum("weight").over(node_window.orderBy(F.desc("count"), "token"))
        )
        .withColumns(
            {
                f"bits_{i}": F.bit_xor(f"bits_{i}").over(node_window)
                for i in _BITMAP_WORD_INDICES
            }
        )
        .withColumn("affords", F.expr(f"({100 + percent} * rest) DIV {percent} - size"))
        .where(f"token IS NOT NULL AND 100 * affords >= {percent} * size")
        .drop("count", "weight", "rest")
    )


def likeliest_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the top-ranked set for each of its tokens, if in another ``component``.

    This yields at most one pair per posting, and connects most of a cluster to its centre.
    """
    short_postings = _filter_short_prefix_postings(postings)
    rank_key = F.struct(
        F.expr("other_affords - other_size"), *short_postings.drop("token").columns
    )
    top_postings = (
        short_postings.groupBy("token")
        .agg(F.max(rank_key).alias("best"))
        .select("token", "best.*")
    )
    pairs = look_up(postings, stage_to_parquet(top_postings), ["token"])
    return _filter_candidate_pairs(pairs, percent).select("node", "other").distinct()


def possible_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return every cross-component pair that could meet the similarity threshold."""
    short_postings = _filter_short_prefix_postings(postings)
    group_keys = ["token", "other_component"]
    component_bounds = short_postings.groupBy(*group_keys).agg(
        F.expr("min(other_size) AS other_size"),
        F.expr("max(other_affords) AS other_affords"),
        *(F.expr(f"bit_and(always_{i}) AS always_{i}") for i in _BITMAP_WORD_INDICES),
        *(F.expr(f"bit_or(ever_{i}) AS ever_{i}") for i in _BITMAP_WORD_INDICES),
    )
    candidates = _filter_candidate_pairs(
        look_up(postings, stage_to_parquet(component_bounds), ["token"]), percent
    )
    pairs = look_up(
        short_postings,
        stage_to_parquet(candidates.select(*postings.columns, "other_component")),
        group_keys,
    )
    return _filter_candidate_pairs(pairs, percent).select("node", "other").distinct()


def _filter_short_prefix_postings(postings: DataFrame) -> DataFrame:
    """Select the postings for the smaller set of a pair, which only needs a shorter prefix."""
    return postings.where("affords >= size").selectExpr(
        "token",
        "node AS other",
        "component AS other_component",
        "size AS other_size",
        "affords AS other_affords",
        *(
            f"bits_{i} AS {bound}_{i}"
            for bound in ("always", "ever")
            for i in _BITMAP_WORD_INDICES
        ),
    )


def _filter_candidate_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Keep the cross-component pairs that pass both the prefix and bitmap filters.

    ``always_*`` and ``ever_*`` hold the bitwise AND and OR of the other side's bitmaps.
    """
    hamming_sql = " + ".join(
        f"bit_count(bits_{i} & ~ever_{i} | ~bits_{i} & always_{i})"
        for i in _BITMAP_WORD_INDICES
    )
    return (
        pairs.where("component <> other_component")
        .where("other_size <= least(size, affords) AND size <= other_affords")
        .where(
            f"{100 + percent} * ({hamming_sql}) <= {100 - percent} * (size + other_size)"
        )
    )
