"""Benchmark decontamination using size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's word shingles that also
occur in the document. Unlike Jaccard similarity, it does not decrease as the document grows. It is
also the probability that one of the item's MinHash values is among the document's hashes, so the
item's smallest hashes serve as its signature, and documents are probed against these.

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition's size
bounds determine its signature length and minimum hit count. Candidates are then verified against
the exact shingle sets.

Words are lowercased runs of letters, marks and digits, so matching ignores case, punctuation and
whitespace. No Python runs on the executors.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import get_unused_column_name
from wardlens.llm.corpus import spread, text_key, text_or_empty
from wardlens.operators.joins import KeySet, fits_broadcast, look_up
from wardlens.scratch import stage_to_parquet

SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Partition p holds items with more than 2^(p-1) and at most 2^p shingles.
PARTITIONS = 32

# Signatures are sized to miss an item at the containment threshold with at most this probability.
FALSE_NEGATIVE_PROBABILITY = 1e-12


@dataclass(frozen=True)
class ContainmentRule:
    """Leak threshold: a document has at least ``percent``% of an item's ``width``-word shingles."""

    percent: int = 50
    width: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")

    def tuning(self, partition: int) -> tuple[int, int]:
        """Return a size partition's signature length and the minimum hits for a candidate."""
        min_size = 2**partition // 2 + 1
        max_size = 2**partition
        threshold = Fraction(self.percent, 100)
        if threshold == 1:
            return (min(min_size, 2),) * 2
        min_hits = min(math.ceil(threshold * min_size), 2)
        full_recall_length = math.floor((1 - threshold) * max_size) + min_hits
        length = min_hits
        while (
            length < full_recall_length
            and _binomial_lower_tail(min_hits, length, float(threshold))
            > FALSE_NEGATIVE_PROBABILITY
        ):
            length += 1
        return length, min_hits


def find_benchmark_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``n_shingles``, ``n_shared`` and ``containment`` per leak.

    ``items`` has ``item_id`` and ``text`` columns. A text shorter than the shingle width forms a
    single shingle, so a very short item only matches a document with exactly the same words. Texts
    without words never match. Duplicate items count once; duplicate documents are each reported.
    """
    leaks = _find_leaks_by_text(docs, items, rule)
    doc_keys = docs.select("doc_id", text_key().alias("text_key"))
    return look_up(doc_keys, leaks, ["text_key"]).drop("text_key")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_benchmark_leaks``, leaving other rows unchanged."""
    key_col = get_unused_column_name(docs, "text_key")
    leaks = _find_leaks_by_text(docs, items, rule).select(
        F.col("text_key").alias(key_col)
    )
    return look_up(
        docs.withColumn(key_col, text_key()), leaks, [key_col], "left_anti"
    ).drop(key_col)


def _find_leaks_by_text(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    texts = spread(docs.select(text_or_empty().alias("text"))).withColumn(
        "text_key", text_key()
    )
    item_shingles = stage_to_parquet(_build_item_shingle_sets(items, rule))
    candidates = stage_to_parquet(
        _candidates(
            texts, stage_to_parquet(_build_signatures(item_shingles, rule)), rule
        )
    )

    candidate_texts = KeySet(candidates, ["text_key"]).members(texts).distinct()
    text_shingles = _with_words(candidate_texts).select(
        "text_key", _shingle_set(rule.width).alias("found")
    )
    pairs = look_up(
        text_shingles.join(candidates, "text_key"), item_shingles, ["item_key"]
    )
    overlap_counts = pairs.select(
        "text_key",
        "item_id",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.size(F.array_intersect("found", "shingles")).cast("long").alias("n_shared"),
    )
    leaks = overlap_counts.where(f"100 * n_shared >= {rule.percent} * n_shingles")
    return stage_to_parquet(
        leaks.withColumn("containment", F.expr("n_shared / n_shingles"))
    )


def _build_item_shingle_sets(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    distinct_items = items.select("item_id", text_or_empty().alias("text")).distinct()
    return _with_words(distinct_items.withColumn("item_key", text_key())).select(
        "item_id", "item_key", "words", _shingle_set(rule.width).alias("shingles")
    )


def _build_signatures(item_shingles: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per item and signature hash, with the partition's minimum hits as ``needs``."""
    lengths, min_hits = (
        F.lit(list(values)) for values in zip(*map(rule.tuning, range(PARTITIONS)))
    )
    hashes = _shingle_hashes(item_shingles, "item_key", rule.width)
    sorted_hashes = hashes.groupBy("item_key").agg(
        F.array_sort(F.collect_set("hash")).alias("hashes")
    )
    last_index = F.size("hashes") - 1
    partition = F.when(last_index > 0, F.length(F.bin(last_index))).otherwise(0)
    signature = F.slice("hashes", 1, lengths[partition])
    return sorted_hashes.select(
        "item_key",
        min_hits[partition].alias("needs"),
        F.explode(signature).alias("hash"),
    )


def _candidates(
    texts: DataFrame, signatures: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the (text, item) pairs whose signature matches reach the minimum hit count."""
    hashes = _shingle_hashes(_with_words(texts), "text_key", rule.width)
    if not fits_broadcast(signatures):
        hashes = stage_to_parquet(KeySet(signatures, ["hash"]).members(hashes))
    hits = look_up(hashes, signatures, ["hash"]).distinct()
    hit_counts = hits.groupBy("text_key", "item_key", "needs").count()
    return hit_counts.where("count >= needs").select("text_key", "item_key")


def _with_words(texts: DataFrame) -> DataFrame:
    """Tokenize into ``words``, dropping rows with none. ``explode`` makes the split run only once."""
    words = F.array_remove(F.split(F.lower("text"), SEPARATOR_PATTERN), "")
    non_empty = F.filter(F.array(words), lambda tokens: F.size(tokens) > 0)
    return texts.withColumn("words", F.explode(non_empty)).drop("text")


def _shingle_count(width: int) -> Column:
    return F.greatest(F.size("words") - width + 1, F.lit(1))


def _shingle_set(width: int) -> Column:
    starts = F.sequence(F.lit(1), _shingle_count(width))
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    return F.array_distinct(shingles)


def _shingle_hashes(tokenized: DataFrame, key_col: str, width: int) -> DataFrame:
    """Return one hash row per shingle. Zipping shifted word arrays keeps the hashing in codegen."""
    word_cols = [f"word_{i}" for i in range(width)]
    shifted = [
        F.slice("words", i + 1, _shingle_count(width)).alias(name)
        for i, name in enumerate(word_cols)
    ]
    shingles = tokenized.select(key_col, F.inline(F.arrays_zip(*shifted)))
    return shingles.select(key_col, F.xxhash64(*word_cols).alias("hash"))


def _binomial_lower_tail(min_hits: int, trials: int, p: float) -> float:
    return sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(min_hits)
    )
