"""Skew-tolerant window functions for groups of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlens.functions.columns import fingerprint, quoted, row_hash
from wardlens.operators.joins import with_join_hint
from wardlens.operators.skew import fits_one_task, find_skewed_groups
from wardlens.scratch import stage_to_parquet

# Blocks are hash-partitioned across tasks, so several small blocks balance better than a large one.
BLOCKS_PER_TASK = 4

_GROUP_HASH_COLUMNS = ("_group_a", "_group_b")


@dataclass(frozen=True)
class Sequences:
    """Window operations over rows in strictly ascending order within each group.

    A Spark window sorts each group in a single task. To avoid that, oversized groups are first
    range-partitioned into consecutive blocks. Windows run within each block, and cross-block
    values come from one summary row per block. If no group is oversized, the plan is a plain
    window.
    """

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> "Sequences":
        """Measure group sizes and split oversized groups into blocks.

        ``df`` is read more than once, so it should be staged. Otherwise, set ``sized_by`` to a
        table that is cheap to scan and has at least as many rows in each group.
        """
        sized_by = df if sized_by is None else sized_by
        skewed_groups_df = (
            None if fits_one_task(sized_by) else find_skewed_groups(sized_by, keys)
        )
        unsplit_df = df.withColumn("_block", F.lit(None).cast("int"))
        if skewed_groups_df is None:
            return cls(unsplit_df, keys, order_by, is_cut=False)
        (num_blocks,) = skewed_groups_df.agg(BLOCKS_PER_TASK * F.sum("tasks")).first()
        join_args = (
            with_join_hint(skewed_groups_df),
            row_hash(keys) == skewed_groups_df["group_hash"],
        )
        oversized_df = df.join(*join_args, "left_semi")
        partitioned_df = oversized_df.repartitionByRange(
            num_blocks, *map(quoted, (*keys, *order_by))
        )
        split_df = stage_to_parquet(
            partitioned_df.withColumn("_block", F.spark_partition_id())
        )
        return cls(
            unsplit_df.join(*join_args, "left_anti").unionByName(split_df),
            keys,
            order_by,
            is_cut=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal block ID."""
        return self.blocks.drop("_block")

    def where(self, condition: Column | str) -> "Sequences":
        """Filter the rows; subsequent operations see only those that match."""
        return replace(self, blocks=self.blocks.where(condition))

    def with_running_total(self, output_col: str, value: Column) -> "Sequences":
        """Add the per-group cumulative sum of a non-null expression, including the current row."""
        block_running_total = F.sum(value).over(
            self._in_order().rowsBetween(Window.unboundedPreceding, 0)
        )
        if not self.is_cut:
            return self._add({output_col: block_running_total})
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        cross_block_aggs = {"_before": F.sum(F.sum(value)).over(preceding_blocks)}
        return self._add(
            {output_col: block_running_total + F.coalesce("_before", F.lit(0))},
            cross_block_aggs,
        )

    def with_position(self, output_col: str) -> "Sequences":
        """Add a 1-based row number within each group."""
        return self.with_running_total(output_col, F.lit(1))

    def with_totals(self, **values: Column) -> "Sequences":
        """Add the sum of each expression over the whole group."""
        block_totals = {
            name: F.sum(value).over(self._in_block()) for name, value in values.items()
        }
        if not self.is_cut:
            return self._add(block_totals)
        group_window = Window.partitionBy(*_GROUP_HASH_COLUMNS)
        cross_block_aggs = {
            f"_{name}": F.sum(F.sum(value)).over(group_window)
            for name, value in values.items()
        }
        return self._add(
            {name: F.coalesce(f"_{name}", block_totals[name]) for name in values},
            cross_block_aggs,
        )

    def with_previous(self, output_col: str, value: Column) -> "Sequences":
        """Add the lag of a non-null expression; the result is null for a group's first row."""
        return self._with_neighbour(output_col, value, F.lag, F.max_by)

    def with_next(self, output_col: str, value: Column) -> "Sequences":
        """Add the lead of a non-null expression; the result is null for a group's last row."""
        return self._with_neighbour(output_col, value, F.lead, F.min_by)

    def _with_neighbour(
        self, output_col: str, value: Column, offset_func, boundary_func
    ) -> "Sequences":
        in_block_value = offset_func(value).over(self._in_order())
        if not self.is_cut:
            return self._add({output_col: in_block_value})
        boundary_value = boundary_func(value, F.struct(*map(quoted, self.order)))
        cross_block_aggs = {
            "_beyond": offset_func(boundary_value).over(self._across_blocks())
        }
        return self._add(
            {output_col: F.coalesce(in_block_value, "_beyond")}, cross_block_aggs
        )

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*map(quoted, self.keys), "_block")

    def _in_order(self) -> WindowSpec:
        return self._in_block().orderBy(*map(quoted, self.order))

    @staticmethod
    def _across_blocks() -> WindowSpec:
        return Window.partitionBy(*_GROUP_HASH_COLUMNS).orderBy("_block")

    def _add(
        self,
        columns: Mapping[str, Column],
        cross_block_aggs: Mapping[str, Column] | None = None,
    ) -> "Sequences":
        """Add columns that may reference ``cross_block_aggs``, computed over a split group's blocks."""
        if not cross_block_aggs:
            return replace(self, blocks=self.blocks.withColumns(columns))
        block_keys = [*_GROUP_HASH_COLUMNS, "_block"]
        hashed_df = self.blocks.select(
            "*", *fingerprint(self.keys, _GROUP_HASH_COLUMNS)
        )
        block_summaries_df = (
            hashed_df.where("_block IS NOT NULL")
            .groupBy(*block_keys)
            .agg(*(expr.alias(name) for name, expr in cross_block_aggs.items()))
        )
        joined_df = hashed_df.join(
            with_join_hint(stage_to_parquet(block_summaries_df)), block_keys, "left"
        )
        return replace(
            self,
            blocks=joined_df.withColumns(columns).drop(
                *_GROUP_HASH_COLUMNS, *cross_block_aggs
            ),
        )
