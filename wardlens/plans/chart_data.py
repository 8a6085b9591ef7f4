"""Compute all chart data for a report or dashboard in a single scan of the cleaned rows.

The scan pre-aggregates the rows into additive counts and sums, identified by the ``tally`` column.
A dashboard also groups by its filter columns and filters those aggregates instead of the rows.
Each chart is then derived from the aggregates.

The ``values`` aggregate has a row per distinct bill, so it can be far larger than the others. It is
sized and sorted once, and when it is large, charts that don't need it read a staged copy of the rest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import stack
from wardlens.functions.dates import start_of_day
from wardlens.functions.measures import RATES
from wardlens.functions.numbers import finite_or_null, to_hundredths
from wardlens.operators import boxes, trends
from wardlens.operators.distributions import Frequencies
from wardlens.operators.grouping import rank_by_frequency, with_zero_weight_row
from wardlens.operators.profiling import missing_value_predicates
from wardlens.operators.skew import fits_one_task
from wardlens.schema import (
    ADMITTED,
    BILL,
    CONDITION,
    INSURER,
    MEASURES,
    STAY,
    numeric_columns,
)
from wardlens.scratch import stage_to_parquet
from wardlens.session import once

PersistFn = Callable[[str, DataFrame], DataFrame]

# The aggregate that each chart is derived from.
_AGGREGATE_BY_CHART = {
    "missing": "gaps",
    **dict.fromkeys(("statistics", "medians", "histograms", "densities"), "values"),
    **dict.fromkeys(("condition_outcomes", "condition_shares"), "conditions"),
    **dict.fromkeys(("stay_boxes", "outlier_points"), "conditions"),
    "stay_by_gender": "genders",
    "billing_by_insurer": "insurers",
    **dict.fromkeys(("stay_trend", "stay_steps"), "days"),
}
_CELL_KEYS = ("tally", "label", "day", "value")
_COUNT_COLUMNS = ("weight", *(f"n_{rate}" for rate in RATES))
_TOTAL_COLUMNS = (*_COUNT_COLUMNS, "n_amounts", "cents")
_MEAN_SQL = "try_divide(cents, n_amounts * 100D)"


class Charts:
    """Chart data computed from cleaned rows and accessed by chart name.

    ``cohorts`` optionally maps aggregates grouped by ``facets`` to aggregates with a ``filter_id``.
    Each cohort then gets its own charts, bins, bandwidths and quartiles. ``keep`` persists a
    finished chart under its name and returns the persisted copy; without it, charts stay lazy.
    """

    def __init__(
        self,
        df: DataFrame,
        names: Sequence[str],
        keep: PersistFn | None = None,
        facets: Sequence[str] = (),
        cohorts: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._columns = df.columns
        self._by = ["filter_id"] if cohorts else []
        self._keep = keep or (
            lambda name, chart: (
                stage_to_parquet(chart) if name == "statistics" else chart
            )
        )
        required = list(dict.fromkeys(map(_AGGREGATE_BY_CHART.get, names)))

        def build_aggregates() -> DataFrame:
            if cohorts is None:
                return stage_to_parquet(
                    _aggregate_cells(with_zero_weight_row(df, "_weight"), required, ())
                )
            cells = cohorts(
                _aggregate_cells(df.withColumn("_weight", F.lit(1)), required, facets)
            )
            return stage_to_parquet(
                cells.groupBy(*self._by, *_CELL_KEYS).agg(*_sums(_TOTAL_COLUMNS))
            )

        def build_other_aggregates() -> DataFrame:
            if "values" in required and self._if_few() is None:
                return stage_to_parquet(self._tallies().where("tally != 'values'"))
            return self._tallies()

        def build_summary() -> DataFrame:
            if "medians" in names:
                return stage_to_parquet(self._frequencies().describe(with_median=True))
            return self._frequencies().describe()

        self._tallies = once(build_aggregates)
        self._other_tallies = once(build_other_aggregates)
        self._sized_by = once(
            lambda: self._tallies().withColumnRenamed("label", "column_name")
        )
        self._summary = once(build_summary)
        self._plotted = once(lambda: _filter_to_measures(self["statistics"]))
        self.jobs = {name: once(self._job(name)) for name in names}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named chart, building it only once even under concurrent access."""
        return self.jobs[name]()

    def _job(self, name: str) -> Callable[[], DataFrame]:
        return lambda: self._keep(name, getattr(self, f"_{name}")())

    def _read(self, aggregate: str, label_alias: str = "label") -> DataFrame:
        staged = self._tallies() if aggregate == "values" else self._other_tallies()
        cells = staged.where(f"tally = '{aggregate}' AND label IS NOT NULL")
        return cells.withColumnRenamed("label", label_alias)

    def _if_few(self) -> DataFrame | None:
        """Return the aggregates if they fit in one task and need no skew detection, else None."""
        return self._sized_by() if fits_one_task(self._sized_by()) else None

    def _missing(self) -> DataFrame:
        counts = {
            name: F.expr(f"if(substring(label, {position}, 1) = '1', weight, 0)")
            for position, name in enumerate(self._columns, start=1)
        }
        missing_masks = self._read("gaps").withColumn("n_rows", F.col("weight"))
        unpivoted = missing_masks.select(
            *self._by, stack(counts, "column_name", "n_missing"), "n_rows"
        )
        return unpivoted.groupBy(*self._by, "column_name").agg(
            *_sums(["n_missing", "n_rows"])
        )

    def _frequencies(self) -> Frequencies:
        keys = (*self._by, "column_name")
        counts = self._read("values", "column_name").select(*keys, "value", "weight")
        return Frequencies(counts, keys, self._sized_by())

    def _statistics(self) -> DataFrame:
        return self._summary().drop("median")

    def _medians(self) -> DataFrame:
        return (
            self._frequencies()
            .only(MEASURES)
            .observed_medians(_filter_to_measures(self._summary()))
        )

    def _histograms(self) -> DataFrame:
        return self._frequencies().only(MEASURES).histogram(summary=self._plotted())

    def _densities(self) -> DataFrame:
        return self._frequencies().only(MEASURES).density(summary=self._plotted())

    def _condition_outcomes(self) -> DataFrame:
        return self._by_condition().agg(
            F.expr("sum(weight) AS n"),
            F.expr(
                "sum(value * weight) / sum(if(value IS NULL, NULL, weight)) AS avg_stay"
            ),
            *(F.expr(f"sum(n_{rate}) / sum(weight) AS {rate}") for rate in RATES),
            F.expr("sum(n_survival_rate) AS survivors"),
        )

    def _condition_shares(self) -> DataFrame:
        counts = self._by_condition().agg(F.sum("weight").alias("n"))
        ranked = rank_by_frequency(counts, CONDITION, self._by, self._if_few())
        return ranked.select(*self._by, "position", CONDITION, "n", "pct")

    def _by_condition(self):
        return self._read("conditions", CONDITION).groupBy(*self._by, CONDITION)

    def _stays(self) -> tuple[DataFrame, list[str]]:
        keys = [*self._by, CONDITION]
        counts = self._read("conditions", CONDITION).where("value IS NOT NULL")
        return counts.select(*keys, "value", "weight"), keys

    def _stay_boxes(self) -> DataFrame:
        return boxes.box_stats_from_counts(*self._stays())

    def _outlier_points(self) -> DataFrame:
        points = boxes.outlier_points(*self._stays())
        return points.selectExpr(
            *self._by, CONDITION, f"int(value) AS {STAY}", "side", "n"
        )

    def _stay_by_gender(self) -> DataFrame:
        return self._read("genders").selectExpr(
            *self._by, "label gender", f"{_MEAN_SQL} avg_stay"
        )

    def _billing_by_insurer(self) -> DataFrame:
        insurers = self._read("insurers", INSURER)
        return insurers.selectExpr(*self._by, INSURER, f"{_MEAN_SQL} AS avg_billing")

    def _daily(self) -> DataFrame:
        daily_totals = self._read("days", CONDITION).where("day IS NOT NULL")
        return daily_totals.selectExpr(
            "day", *self._by, CONDITION, f"{_MEAN_SQL} AS avg_stay"
        )

    def _stay_trend(self) -> DataFrame:
        day = start_of_day(F.col("day")).alias("admission_day")
        return self._daily().select(day, *self._by, CONDITION, "avg_stay")

    def _stay_steps(self) -> DataFrame:
        return trends.step_intervals(self._daily(), [*self._by, CONDITION], "day")


def _filter_to_measures(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("column_name").isin(*MEASURES))


def _sums(names: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def _aggregate_cells(
    weighted_df: DataFrame, aggregates: Sequence[str], facets: Sequence[str]
) -> DataFrame:
    """Unpivot each row into entries for the requested aggregates, then sum by facets and cell keys."""
    df = weighted_df.drop("_weight")
    null_date = F.expr("date(NULL)")
    null_double = F.expr("double(NULL)")

    def make_entry(
        label: Column | str, day=null_date, value=null_double, amount=null_double
    ) -> list[Column]:
        return [F.expr(label) if isinstance(label, str) else label, day, value, amount]

    mask_sql = ", ".join(
        f"if({predicate}, '1', '0')"
        for predicate in missing_value_predicates(df).values()
    )
    entry_builders = {
        "gaps": lambda: [make_entry(f"concat({mask_sql})")],
        "values": lambda: [
            make_entry(F.lit(c), value=finite_or_null(c)) for c in numeric_columns(df)
        ],
        "conditions": lambda: [make_entry(CONDITION, value=finite_or_null(STAY))],
        "genders": lambda: [make_entry("gender", amount=finite_or_null(STAY))],
        "insurers": lambda: [make_entry(INSURER, amount=finite_or_null(BILL))],
        "days": lambda: [
            make_entry(CONDITION, day=F.col(ADMITTED), amount=finite_or_null(STAY))
        ],
    }
    entries = [
        [F.lit(name), *entry] for name in aggregates for entry in entry_builders[name]()
    ]
    stacked = F.stack(
        F.lit(len(entries)), *(field for entry in entries for field in entry)
    )
    flags = (outcome.flag().alias(f"n_{rate}") for rate, outcome in RATES.items())
    return (
        weighted_df.select(
            *facets,
            stacked.alias(*_CELL_KEYS, "amount"),
            F.expr("_weight weight"),
            *flags,
        )
        .groupBy(*facets, *_CELL_KEYS)
        .agg(
            F.count("amount").alias("n_amounts"),
            F.sum(to_hundredths("amount")).alias("cents"),
            *_sums(_COUNT_COLUMNS),
        )
    )
