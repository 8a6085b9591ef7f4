"""Skew-aware exact deduplication that avoids shuffling the most duplicated texts.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. A Misra-Gries summary finds candidate frequent digests. These are counted exactly and
broadcast with the ID to keep, so their duplicates are resolved map-side. Every other group holds
at most 1 / (``counters`` + 1) of the rows and goes through a regular shuffle.

No Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import get_unused_column_name
from wardlens.llm.corpus import WHITESPACE_PATTERN, deduplicate_by_key, text_or_empty
from wardlens.llm.frequent_items import misra_gries
from wardlens.scratch import stage_to_parquet

# Number of Misra-Gries counters. Also caps the number of broadcast rows, at 48 bytes each.
COUNTERS = 4096


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text after collapsing whitespace."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "), 256)
    )


def find_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``keep_id`` is the smallest ID in the duplicate group, and is null only if all its IDs are null.
    Null and empty texts form one group. Identical rows each count towards ``group_size`` and get
    the same result; ``drop_exact_copies`` keeps just one of them.
    """
    digests = stage_to_parquet(docs.select("doc_id", text_digest().alias("digest")))
    heavy_hitters = F.broadcast(aggregate_frequent_digests(digests, counters))
    frequent_docs = digests.join(heavy_hitters, "digest")
    window = Window.partitionBy("digest")
    infrequent_docs = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return frequent_docs.unionByName(infrequent_docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ``doc_id`` in each group unchanged."""
    digest_col = get_unused_column_name(docs, "digest")
    keep_id_col = get_unused_column_name(docs, "keep_id")
    digests = stage_to_parquet(docs.select("doc_id", text_digest().alias("digest")))
    heavy_hitters = (
        aggregate_frequent_digests(digests, counters)
        .select("digest", "keep_id")
        .toDF(digest_col, keep_id_col)
    )
    joined = docs.withColumn(digest_col, text_digest()).join(
        F.broadcast(heavy_hitters), digest_col, "left"
    )
    prefiltered = joined.where(f"{keep_id_col} IS NULL OR {keep_id_col} = doc_id").drop(
        keep_id_col
    )
    return deduplicate_by_key(prefiltered, digest_col)


def aggregate_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Compute the exact ``keep_id`` and ``group_size`` of at most ``counters`` frequent digests."""
    exact_counts = misra_gries(
        digests, "digest", counters, F.min("doc_id").alias("keep_id")
    )
    duplicates = exact_counts.where("count > 1")
    return stage_to_parquet(
        duplicates.select("digest", "keep_id", F.col("count").alias("group_size"))
    )
