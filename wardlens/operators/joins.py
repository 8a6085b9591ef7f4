"""Null-safe equi-joins that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import (
    fingerprint,
    quoted,
    row_hash,
    get_unused_column_name,
)
from wardlens.operators.skew import find_skewed_groups
from wardlens.scratch import stage_to_parquet
from wardlens.sizes import measure_decoded_size

BROADCAST_BYTES_SETTING = "spark.wardlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Skew cannot be measured up front on a stream, so every key is salted into this many buckets.
STREAM_SALTS = 16

# Maximum Bloom filter size, with one 64-bit word per row. This caps the broadcast at 32 MB
# regardless of the number of keys.
FILTER_WORDS = 2**20


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a staged or stored table's decoded size is within the broadcast threshold."""
    threshold = int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    size = measure_decoded_size(table) if threshold >= 0 else None
    return size is not None and size.bytes <= threshold


def with_join_hint(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if a staged or stored table is small enough, else a sort-merge join.

    Without a hint, Spark would choose the join strategy from the compressed size.
    """
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    aliases = {
        key: get_unused_column_name(left, f"_right_{i}") for i, key in enumerate(keys)
    }
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    renamed_df = right.toDF(*(aliases.get(column, column) for column in right.columns))
    return left.join(renamed_df, F.expr(condition), how).drop(*aliases.values())


class KeySet:
    """The keys of a stored batch, represented as 16-byte fingerprints regardless of key length."""

    def __init__(self, batch_df: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._prints = batch_df.select(*fingerprint(keys))

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join).

        If the set is too large to broadcast, a Bloom filter drops most non-matching rows before
        the shuffle.
        """
        candidates_df = (
            rows if fits_broadcast(self._prints) else self._filtered(rows, "left_semi")
        )
        return self._joined(candidates_df, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self._joined(rows, "left_anti")

    def sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using a Bloom filter.

        The rows are not shuffled.
        """
        return self._filtered(rows, "left_semi"), self._filtered(rows, "left_anti")

    def fits_broadcast(self) -> bool:
        """Return whether the set can be broadcast, so ``members`` and ``others`` avoid a shuffle."""
        return fits_broadcast(self._prints)

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        aliases = [get_unused_column_name(rows, name) for name in ("_key_a", "_key_b")]
        conditions = [
            key_hash == F.col(alias)
            for key_hash, alias in zip(fingerprint(self._keys), aliases)
        ]
        return rows.join(with_join_hint(self._prints).toDF(*aliases), conditions, how)

    def _filtered(self, rows: DataFrame, how: str) -> DataFrame:
        def get_index_and_mask(hash_a: Column, hash_b: Column) -> tuple[Column, Column]:
            one = F.lit(1).cast("long")
            bit_offsets = (
                F.shiftright(hash_b, 6 * i).bitwiseAND(63).cast("int") for i in range(3)
            )
            a, b, c = (
                F.call_function("shiftleft", one, offset) for offset in bit_offsets
            )
            return F.pmod(hash_a, F.lit(FILTER_WORDS)), a.bitwiseOR(b).bitwiseOR(c)

        word_index, mask = get_index_and_mask(*map(F.col, self._prints.columns))
        aliases = [get_unused_column_name(rows, name) for name in ("_word", "_bits")]
        bloom_filter_df = (
            self._prints.groupBy(word_index).agg(F.bit_or(mask)).toDF(*aliases)
        )
        word_index, mask = get_index_and_mask(*fingerprint(self._keys))
        conditions = [
            word_index == F.col(aliases[0]),
            mask.bitwiseAND(F.col(aliases[1])) == mask,
        ]
        return rows.join(F.broadcast(bloom_filter_df), conditions, how)


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a staged or stored lookup table.

    Uses a broadcast join if the table's measured size allows, and a salted join otherwise.
    """
    if fits_broadcast(table):
        return join_on(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how)


def prefiltered_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``look_up`` on staged rows with few matches; most unmatched rows skip the shuffle."""
    if fits_broadcast(table):
        return look_up(rows, table, keys, "left")
    candidates_df, unmatched_df = KeySet(table, keys).sift(rows)
    return look_up(candidates_df, table, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with a sort-merge join, salting skewed keys.

    Rows with a skewed key are spread across tasks, and the key's lookup rows are replicated for
    each salt value.
    """
    skewed_groups_df = None if rows.isStreaming else find_skewed_groups(rows, keys)
    if skewed_groups_df is None and not rows.isStreaming:
        return join_on(rows, table.hint("merge"), keys, how)
    hash_col, tasks_col, salt_col = (
        get_unused_column_name(rows, name) for name in ("_group", "_tasks", "_salt")
    )

    def with_task_count(df: DataFrame) -> DataFrame:
        if skewed_groups_df is None:
            return df.withColumn(tasks_col, F.lit(STREAM_SALTS))
        joined_df = df.join(
            with_join_hint(skewed_groups_df).toDF(hash_col, tasks_col),
            row_hash(keys) == F.col(hash_col),
            "left",
        )
        return joined_df.withColumn(tasks_col, F.coalesce(tasks_col, F.lit(1))).drop(
            hash_col
        )

    # Salt by partition ID: it separates even identical rows and is stable across task retries.
    salted_df = with_task_count(rows.withColumn(salt_col, F.spark_partition_id()))
    salted_df = salted_df.withColumn(salt_col, F.col(salt_col) % F.col(tasks_col)).drop(
        tasks_col
    )
    replicated_df = with_task_count(table).withColumn(
        salt_col, F.expr(f"explode(sequence(0, {tasks_col} - 1))")
    )
    return join_on(
        salted_df, replicated_df.drop(tasks_col).hint("merge"), [*keys, salt_col], how
    ).drop(salt_col)


def split_oversized_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose group fits in one task and those in oversized groups.

    Measuring the group sizes triggers a scan of the key columns.
    """
    skewed_groups_df = find_skewed_groups(rows, keys)
    if skewed_groups_df is None:
        return rows, rows.limit(0)
    join_args = (
        with_join_hint(skewed_groups_df),
        row_hash(keys) == skewed_groups_df["group_hash"],
    )
    return rows.join(*join_args, "left_anti"), rows.join(*join_args, "left_semi")


def with_group_sums(
    aggregated_df: DataFrame, keys: Sequence[str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add per-group sums to aggregated rows; ``sum_cols`` maps output names to source columns.

    Stages the input and joins the sums back, since a window would process each group in one task.
    """
    aggregated_df = stage_to_parquet(aggregated_df)
    totals_df = aggregated_df.groupBy(*keys).agg(
        *(F.sum(source).alias(name) for name, source in sum_cols.items())
    )
    return look_up(aggregated_df, stage_to_parquet(totals_df), keys)
