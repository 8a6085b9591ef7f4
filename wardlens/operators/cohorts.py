"""Cohort selection: filter rows by a set of allowed values per column.

In every filter, a missing selection matches all values, an empty selection matches none, and a null
among the selected values matches rows where the column is null.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import column, stack
from wardlens.operators.joins import look_up
from wardlens.schema import CONDITION, require_columns
from wardlens.scratch import stage_to_parquet

FilterValues = Iterable[str | None] | None

# Per dashboard, maps each facet column to the saved-filter array column with its selected values.
FACETS = {
    "facility": {"hospital": "hospitals", "treatment": "treatments"},
    "outcome": {
        CONDITION: "conditions",
        "readmission": "readmissions",
        "survived": "survivals",
    },
}


def cohort(rows: DataFrame, selections: Mapping[str, FilterValues]) -> DataFrame:
    """Return the rows that match the selected values for every column in ``selections``."""
    require_columns(rows, selections)
    predicates = [
        _is_in_nullable(name, values)
        for name, values in selections.items()
        if values is not None
    ]
    return reduce(DataFrame.where, predicates, rows)


def _is_in_nullable(name: str, values: Iterable[str | None]) -> Column:
    if isinstance(values, str):
        raise TypeError(f"the choice for {name} must be a list of values, not one text")
    values = list(values)
    matches_non_null = column(name).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | column(name).isNull() if None in values else matches_non_null
    )


def facet_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's filter options: every distinct ``facet_value``, including null."""
    values = {name: column(name).cast("string") for name in columns}
    return rows.select(stack(values, "facet", "facet_value")).distinct()


def saved_cohorts(rows: DataFrame, filters: DataFrame, dashboard: str) -> DataFrame:
    """Return each row once per matching saved filter of the dashboard, with its ``filter_id``.

    All filters are evaluated in one scan and one equi-join. Filters are indexed by their selected
    values for the first facet, and each row probes for its own value and the "all values" entry.
    The remaining facets are applied after the join. Supports streaming DataFrames.
    """
    facets = FACETS[dashboard]
    (join_col, join_array_col), *other_facets = facets.items()
    filter_index = filters.where(F.col("dashboard") == dashboard).select(
        "filter_id",
        F.col(join_array_col).isNull().alias("_all"),
        F.expr(
            f"explode(coalesce(array_distinct({join_array_col}), array(NULL)))"
        ).alias("_choice"),
        *(F.col(array_col).alias(f"_{array_col}") for _, array_col in other_facets),
    )
    probe_df = require_columns(rows, facets).selectExpr(
        "*", f"stack(2, true, NULL, false, {join_col}) AS (_all, _choice)"
    )
    matched_df = look_up(probe_df, stage_to_parquet(filter_index), ["_all", "_choice"])
    for facet_col, array_col in other_facets:
        matched_df = matched_df.where(
            _matches_filter_array(facet_col, f"_{array_col}")
        ).drop(f"_{array_col}")
    return matched_df.drop("_all", "_choice")


def _matches_filter_array(facet_col: str, array_col: str) -> Column:
    contains_null = f"size({array_col}) > 0 AND get(sort_array({array_col}), 0) IS NULL"
    return F.expr(
        f"{array_col} IS NULL OR if({facet_col} IS NULL, {contains_null}, array_contains({array_col}, {facet_col}))"
    )
