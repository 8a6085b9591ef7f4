"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, which handles both downsampling and upsampling.
Counts come from inverse transform sampling on a hash of the document, so they need no coordination
between tasks and are deterministic across retries.

No Python runs on the executors.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import get_unused_column_name
from wardlens.llm.corpus import text_or_empty
from wardlens.operators.joins import look_up
from wardlens.scratch import stage_to_parquet

# Documents with more copies than this are replicated across several tasks.
COPIES_PER_STEP = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    added: tuple[str, str] = ("copy", "shuffle_key"),
) -> DataFrame:
    """Resample documents to the target weights and shuffle them across all partitions.

    ``added`` names the output columns for the zero-based copy index and the random shuffle key.
    Rows are returned in random order; sort by the key for an order independent of partitioning.
    Rows with the same id and text share a random draw, and each is replicated. See
    ``compute_repetition_rates`` for the other arguments.
    """
    copy_col, key_col = added
    rate_col = get_unused_column_name(docs, "rate")
    count_col = get_unused_column_name(docs, "n_copies")
    rates = compute_repetition_rates(
        docs, weights, temperature=temperature, epochs=epochs, size=size
    )
    rates = stage_to_parquet(rates.select("source", F.col("rate").alias(rate_col)))
    hash_inputs = [F.lit(seed), F.col("doc_id").cast("long"), text_or_empty()]
    with_counts = (
        look_up(docs.drop(*added), rates, ["source"])
        .withColumn(
            count_col,
            poisson_quantile(
                F.col(rate_col), _hash_to_uniform(F.xxhash64(*hash_inputs))
            ),
        )
        .drop(rate_col)
    )
    has_high_rate = not rates.where(F.col(rate_col) > COPIES_PER_STEP).isEmpty()
    copies = _replicate(with_counts, count_col, copy_col, has_high_rate).withColumn(
        key_col, F.xxhash64(*hash_inputs, copy_col)
    )
    # Duplicate input rows share shuffle keys, so salt with the input partition id to avoid skew.
    salt_col = get_unused_column_name(copies, "origin")
    shuffled = copies.withColumn(salt_col, F.spark_partition_id()).repartition(
        key_col, salt_col
    )
    return shuffled.sortWithinPartitions(key_col).drop(salt_col)


def resample_documents(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, **options
) -> DataFrame:
    """Apply ``mix_sources`` and return only the original columns of ``docs``."""
    temp_cols = get_unused_column_name(docs, "copy"), get_unused_column_name(
        docs, "shuffle_key"
    )
    return mix_sources(docs, weights, added=temp_cols, **options).drop(*temp_cols)


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``share`` and repetition ``rate`` of each ``source``.

    ``weights`` sets the relative shares. Unlisted sources get zero weight, and an empty source's
    share is redistributed. By default, shares are proportional to size to the power of
    1 / ``temperature``. The target total is ``epochs`` times the corpus size. ``size`` is the
    per-document size expression, defaulting to character count; null or negative values count as 0.
    A null source is treated as its own source.
    """
    values = [epochs, *(weights or {}).values()]
    if not (temperature > 0 and all(0 <= value < math.inf for value in values)):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    size = F.greatest(F.length("text") if size is None else size, F.lit(0))
    sizes = stage_to_parquet(docs.groupBy("source").agg(F.sum(size).alias("size")))
    raw_weight = (
        F.pow("size", 1 / temperature) if weights is None else _source_weight(weights)
    )
    weight = F.when(F.col("size") > 0, raw_weight).otherwise(0.0)
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    rate = F.try_divide(share * (epochs * float(total_size or 0)), "size")
    return sizes.withColumns({"share": share, "rate": F.coalesce(rate, F.lit(0.0))})


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are summed over nine standard deviations around the mean, and scaled relative to the first
    term to avoid underflow for large means. The truncated tails are below double precision.
    """
    half_width = 9 * F.sqrt(mean) + 9
    lower_bound = F.greatest(F.floor(mean - half_width), F.lit(0))
    k_values = F.sequence(lower_bound + 1, F.ceil(mean + half_width))

    def make_state(term: Column, mass: Column, count: Column, target: Column) -> Column:
        return F.struct(
            term.alias("term"),
            mass.alias("mass"),
            count.alias("count"),
            target.alias("goal"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] * mean / k
        count = F.when(acc["mass"] <= acc["goal"], k).otherwise(acc["count"])
        return make_state(term, acc["mass"] + term, count, acc["goal"])

    def accumulate_mass(target: Column) -> Column:
        return F.aggregate(
            k_values, make_state(F.lit(1.0), F.lit(1.0), lower_bound, target), add_term
        )

    return accumulate_mass(probability * accumulate_mass(F.lit(0.0))["mass"])["count"]


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    sources = F.lit(list(by_source)).cast("array<string>")
    values = F.lit(list(by_source.values()))
    mapped_weight = F.try_element_at(
        F.map_from_arrays(sources, values), F.col("source").cast("string")
    )
    fallback_weight = F.when(
        F.col("source").isNull(), float(weights.get(None, 0))
    ).otherwise(0.0)
    return F.coalesce(mapped_weight, fallback_weight)


def _replicate(
    df: DataFrame, count_col: str, copy_col: str, repartition: bool
) -> DataFrame:
    """Replicate each row ``count_col`` times in bounded chunks, indexing copies in ``copy_col``."""
    start_col = get_unused_column_name(df, "first_copy")
    last_index = F.col(count_col) - 1
    chunk_starts = F.when(
        last_index >= 0, F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_STEP))
    )
    chunks = df.withColumn(start_col, F.explode(chunk_starts))
    if repartition:
        chunks = chunks.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    copy_indices = F.sequence(
        start_col, F.least(F.col(start_col) + COPIES_PER_STEP - 1, last_index)
    )
    return chunks.withColumn(copy_col, F.explode(copy_indices)).drop(
        start_col, count_col
    )
