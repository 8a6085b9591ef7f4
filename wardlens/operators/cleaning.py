"""Cleaning transformations for raw records, and the rule sets that combine them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardlens.functions.columns import column, quoted
from wardlens.functions.dates import start_of_day, parse_date
from wardlens.functions.measures import Outcome
from wardlens.functions.names import format_display_name
from wardlens.functions.numbers import clip_lower, finite_or_null
from wardlens.operators.dedup import deduplicate_rows, first_per_key
from wardlens.schema import (
    ADMISSION_KEY,
    ADMITTED,
    BILL,
    DATE_COLUMNS,
    DISCHARGED,
    STAY,
    require_columns,
    get_version_columns,
)

DEFAULT_CUTOFF = date(2022, 1, 1)


@dataclass(frozen=True)
class CleaningRules:
    """Options that control how an export is cleaned.

    ``one_per_key``: deduplicate on the admission key rather than on all columns.
    ``names``: replace each run of underscores or each underscore with a space, or leave names as is.
    ``floor_bills``: clamp negative billing amounts to 0.
    ``since``: keep only admissions on or after this date.
    """

    one_per_key: bool = True
    names: Literal["runs", "each", "untouched"] = "runs"
    floor_bills: bool = True
    since: date | None = None


BASIC = CleaningRules(one_per_key=False)
SIGNED = CleaningRules(one_per_key=False, floor_bills=False)
RECENT = CleaningRules(
    one_per_key=False, names="each", floor_bills=False, since=DEFAULT_CUTOFF
)
DISPLAY = CleaningRules(names="untouched")
FULL = CleaningRules()


def clean(
    raw_df: DataFrame, rules: CleaningRules = FULL, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate, normalize names, parse dates, round bills and derive the length of stay.

    Deduplication compares raw values, so rows that only become equal after cleaning are all kept.
    It reads every column, which prevents column pruning: pass the ``columns`` you need so that
    only those are shuffled and cleaned.
    """
    if rules.since is not None:
        raw_df = since(raw_df, ADMITTED, rules.since)
    if columns is None:
        return clean_values(deduplicate_admissions(raw_df, rules.one_per_key), rules)
    rows = deduplicate_admissions(raw_df, rules.one_per_key, source_columns(columns))
    return clean_values(rows, rules).select(*map(quoted, columns))


def source_columns(columns: Sequence[str]) -> list[str]:
    """Return the raw columns needed to derive the given cleaned columns."""
    sources = (DATE_COLUMNS if name == STAY else (name,) for name in columns)
    return list(dict.fromkeys(name for names in sources for name in names))


def deduplicate_admissions(
    raw_df: DataFrame, one_per_key: bool, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return distinct rows, or the first row per admission key by age, outcomes and treatment."""
    require_columns(
        raw_df, dict.fromkeys([*(ADMISSION_KEY if one_per_key else ()), *(keep or ())])
    )
    if not one_per_key:
        return deduplicate_rows(raw_df, keep)
    return first_per_key(
        raw_df, ADMISSION_KEY, get_version_columns(raw_df.columns), keep
    )


def clean_values(rows: DataFrame, rules: CleaningRules = FULL) -> DataFrame:
    """Clean the name, billing and date columns that are present. Supports streaming DataFrames."""
    input_cols = rows.columns
    if "name" in input_cols and rules.names != "untouched":
        rows = normalize_name(rows, collapse=rules.names == "runs")
    if BILL in input_cols:
        rows = (
            clamp_min(round_amount(rows)) if rules.floor_bills else round_amount(rows)
        )
    date_cols = [name for name in DATE_COLUMNS if name in input_cols]
    if date_cols:
        rows = parse_dates(rows, date_cols)
    return with_length_of_stay(rows) if len(date_cols) == 2 else rows


def normalize_name(
    rows: DataFrame, name: str = "name", collapse: bool = True
) -> DataFrame:
    """Normalize ``aNN__lEE`` to ``Ann Lee``; without ``collapse``, both spaces are kept."""
    return rows.withColumn(name, format_display_name(column(name), collapse))


def parse_dates(rows: DataFrame, names: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse month/day/year strings as dates; unparseable values become null.

    The dates are emitted by a single-row generator. With a plain projection, Catalyst would inline
    the pattern match into every downstream filter and join condition on a date or stay.
    """
    aliases = {name: f"_date_{i}" for i, name in enumerate(names)}
    date_struct = F.struct(
        *(_as_date(rows, name).alias(alias) for name, alias in aliases.items())
    )
    select_exprs = [
        f"{aliases.get(name, quoted(name))} AS {quoted(name)}" for name in rows.columns
    ]
    return rows.select("*", F.inline(F.array(date_struct))).selectExpr(*select_exprs)


def round_amount(rows: DataFrame, name: str = BILL, scale: int = 2) -> DataFrame:
    """Round amounts half away from zero; NaN and infinite values become null."""
    return rows.withColumn(name, F.round(finite_or_null(name), scale))


def clamp_min(rows: DataFrame, name: str = BILL, floor: float = 0) -> DataFrame:
    """Clamp values to a minimum of ``floor``, preserving nulls."""
    return rows.withColumn(name, clip_lower(name, floor))


def with_length_of_stay(
    rows: DataFrame,
    start_col: str = ADMITTED,
    end_col: str = DISCHARGED,
    output_col: str = STAY,
) -> DataFrame:
    """Add the number of days between two dates; negative stays are kept."""
    return rows.withColumn(output_col, F.datediff(column(end_col), column(start_col)))


def as_timestamp(rows: DataFrame, name: str = ADMITTED) -> DataFrame:
    """Convert a date column to a midnight timestamp, for use on a time axis."""
    return rows.withColumn(name, start_of_day(_as_date(rows, name)))


def with_flag(rows: DataFrame, name: str, value: str, output_col: str) -> DataFrame:
    """Add an indicator column that is 1 where column ``name`` equals ``value``, otherwise 0."""
    return rows.withColumn(output_col, Outcome(name, value).flag())


def since(
    rows: DataFrame, name: str = ADMITTED, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Keep rows dated on or after the cutoff. The column may hold strings or dates."""
    return rows.where(_as_date(rows, name) >= F.lit(cutoff.isoformat()).cast("date"))


def _as_date(rows: DataFrame, name: str) -> Column:
    is_string = isinstance(
        require_columns(rows, [name]).schema[name].dataType, StringType
    )
    return parse_date(column(name)) if is_string else column(name).cast("date")
