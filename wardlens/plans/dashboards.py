"""Build the datasets for the facility and outcome dashboards."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import stack
from wardlens.functions.measures import OUTCOME_COLUMNS, SUCCEEDED, exact_sum
from wardlens.functions.numbers import to_hundredths
from wardlens.operators import cohorts
from wardlens.operators.boxes import BOX_STAT_COLUMNS, fences, filter_outside_fences
from wardlens.operators.cleaning import (
    DISPLAY,
    FULL,
    CleaningRules,
    as_timestamp,
    clean,
)
from wardlens.operators.cohorts import FACETS, FilterValues, cohort, saved_cohorts
from wardlens.operators.distributions import Frequencies
from wardlens.plans.chart_data import Charts
from wardlens.plans.tables import YEAR_COLUMN, materialize
from wardlens.schema import (
    BILL,
    CONDITION,
    INSURER,
    MEASURES,
    REQUIRED_COLUMNS,
    STAY,
    require_columns,
)
from wardlens.session import once, run_concurrently
from wardlens.sources import dataset
from wardlens.sources.store import Commit, Store

Selections = Mapping[str, FilterValues]


@dataclass(frozen=True)
class Dashboard:
    """Dashboard config: the name used in saved filters, cleaning rules, and metrics per panel."""

    name: str
    rules: CleaningRules
    panels: Mapping[str, Sequence[str]]

    @property
    def facets(self) -> list[str]:
        """The columns this dashboard can be filtered on."""
        return list(FACETS[self.name])


FACILITY = Dashboard(
    "facility",
    DISPLAY,
    {
        "condition_outcomes": ("avg_stay", "success_rate", "survivors"),
        "stay_boxes": BOX_STAT_COLUMNS,
        "billing_by_insurer": ("avg_billing",),
    },
)
OUTCOME = Dashboard(
    "outcome",
    FULL,
    {
        "statistics": ("n", "mean", "std", "min", "p25", "p50", "p75", "max"),
        "densities": ("x", "density", "scaled"),
        "condition_shares": ("n", "pct"),
        "condition_outcomes": (
            "avg_stay",
            "success_rate",
            "survivors",
            "readmission_rate",
            "mortality_rate",
        ),
        "missing": ("n_missing",),
        "stay_by_gender": ("avg_stay",),
        "stay_steps": ("avg_stay",),
        "stay_boxes": BOX_STAT_COLUMNS,
        "histograms": ("lo", "hi", "n"),
    },
)
DASHBOARDS = {"facility": FACILITY, "outcome": OUTCOME}

# Key columns that identify a row in each chart.
_LABELS = {
    "statistics": ("column_name",),
    "missing": ("column_name",),
    "histograms": ("column_name", "bin"),
    "densities": ("column_name", "i"),
    "condition_shares": (CONDITION,),
    "condition_outcomes": (CONDITION,),
    "stay_boxes": (CONDITION,),
    "stay_steps": (CONDITION, "valid_from"),
    "stay_by_gender": ("gender",),
    "billing_by_insurer": (INSURER,),
}

# Charts that each dashboard also displays as tables, mapped to their section.
_SECTIONS = {
    "facility": {
        "condition_outcomes": "condition",
        "stay_boxes": "condition",
        "billing_by_insurer": "insurer",
    },
    "outcome": {
        "condition_shares": "condition",
        "condition_outcomes": "condition",
        "stay_by_gender": "gender",
        "missing": "missing",
        "statistics": "describe",
    },
}

# Default cohorts for the queries below.
SURGICAL_COHORT = {
    "hospital": ("Ambrumhollow General Hospital", "Arvarwick Clinic", None),
    "treatment": ("Surgery", "Therapy"),
}
CHRONIC_COHORT = {
    CONDITION: ("Cancer", "Diabetes", "Heart Failure", None),
    "readmission": ("Yes", None),
    "survived": ("Yes",),
}
SESSION = (
    (FACILITY, {}),
    (
        FACILITY,
        {
            "hospital": ("Ambrumhollow General Hospital", None),
            "treatment": ("Surgery", "Intensive Care"),
        },
    ),
    (OUTCOME, {}),
    (OUTCOME, {CONDITION: ("Cancer", "Stroke", None), "readmission": ("Yes",)}),
)


def write_dashboard(
    raw_df: DataFrame,
    filters: DataFrame,
    dashboard: Dashboard,
    store: Store,
    active_filter_id: int | None = None,
) -> dict[str, DataFrame]:
    """Publish a dashboard's data for all its saved filters, and return the stored tables.

    Writes ``clean``, the filter ``options``, and one table per chart with a ``filter_id`` column.
    Also writes ``cohort_rows`` and ``stay_outliers`` for ``active_filter_id``, which defaults to
    the first saved filter.
    """
    require_columns(raw_df, dict.fromkeys([*REQUIRED_COLUMNS, *dashboard.facets]))
    active_filter_id, selections = get_saved_selections(
        filters, dashboard, active_filter_id
    )
    assign_cohorts = partial(saved_cohorts, filters=filters, dashboard=dashboard.name)
    with store.commit() as commit:
        df = commit.replace("clean", clean(raw_df, dashboard.rules))
        charts = Charts(
            df, list(dashboard.panels), commit.replace, dashboard.facets, assign_cohorts
        )
        options_job = partial(
            commit.replace, "options", cohorts.facet_values(df, dashboard.facets)
        )
        cohort_job = once(
            partial(commit.replace, "cohort_rows", cohort(df, selections))
        )
        detail_jobs = _detail_jobs(commit, cohort_job, charts, active_filter_id)
        jobs = {"options": options_job, **charts.jobs, **detail_jobs}
        return {"clean": df, **run_concurrently(store.spark, jobs)}


def write_adhoc_selection(
    source: Store,
    dashboard: Dashboard,
    selections: Selections,
    store: Store,
    filter_id: int = 0,
) -> dict[str, DataFrame]:
    """Publish rows and charts for an ad hoc selection as if it were saved under ``filter_id``.

    Reads only the ``clean`` table in ``source``, written by ``write_dashboard`` or ``materialize``,
    so the raw export is not needed and cleaning is not repeated. That table is scanned once:
    charts and outliers are computed from the materialized cohort rows.
    """
    filtered_df = cohort(source.read("clean").drop(YEAR_COLUMN), selections)

    def add_filter_id(agg_df: DataFrame) -> DataFrame:
        return agg_df.withColumn("filter_id", F.lit(filter_id).cast("long"))

    with store.commit() as commit:
        cohort_df = commit.replace("cohort_rows", filtered_df)
        charts = Charts(
            cohort_df, list(dashboard.panels), commit.replace, cohorts=add_filter_id
        )
        detail_jobs = _detail_jobs(commit, lambda: cohort_df, charts, filter_id)
        return run_concurrently(store.spark, {**charts.jobs, **detail_jobs})


def _detail_jobs(
    commit: Commit,
    cohort_job: Callable[[], DataFrame],
    charts: Charts,
    filter_id: int | None,
) -> dict:
    """Return the jobs that produce a cohort's stored rows and its length-of-stay outliers."""

    def write_outliers() -> DataFrame:
        box_df = charts["stay_boxes"].where(F.col("filter_id") == filter_id)
        outliers_df = filter_outside_fences(
            cohort_job(), fences(box_df, [CONDITION]), [CONDITION], STAY
        )
        return commit.replace("stay_outliers", outliers_df.drop("fence_lo", "fence_hi"))

    return {"cohort_rows": cohort_job, "stay_outliers": write_outliers}


def get_saved_selections(
    filters: DataFrame, dashboard: Dashboard, filter_id: int | None
) -> tuple[int | None, Selections]:
    """Return a saved filter's id and selections, defaulting to the dashboard's first, if any."""
    matching_df = filters.where(F.col("dashboard") == dashboard.name)
    if filter_id is not None:
        matching_df = matching_df.where(F.col("filter_id") == filter_id)
    saved = matching_df.orderBy("filter_id").first()
    if saved is None and filter_id is not None:
        raise LookupError(
            f"the {dashboard.name} dashboard has no saved filter {filter_id}"
        )
    if saved is None:
        return None, {}
    return saved.filter_id, {
        facet: saved[field] for facet, field in FACETS[dashboard.name].items()
    }


def panels(
    df: DataFrame, dashboard: Dashboard, selections: Selections
) -> dict[str, DataFrame]:
    """Compute a dashboard's charts from cleaned rows for one selection, without publishing them."""
    charts = Charts(cohort(df, selections), list(dashboard.panels))
    return run_concurrently(df.sparkSession, charts.jobs)


def figures(
    charts: Mapping[str, DataFrame], dashboard: Dashboard, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot chart metrics into one table of panel, key1, key2, metric and value."""

    def unpivot(name: str) -> DataFrame:
        key1, key2, *_ = *_LABELS[name], "NULL"
        key_exprs = (
            f"'{name}' AS panel",
            f"string({key1}) AS key1",
            f"string({key2}) AS key2",
        )
        values = {
            metric: F.expr(f"double({metric})") for metric in dashboard.panels[name]
        }
        return charts[name].select(
            *by, *map(F.expr, key_exprs), stack(values, "metric", "value")
        )

    return reduce(
        DataFrame.union, (unpivot(name) for name in charts if name in dashboard.panels)
    )


def _tabular_metrics(
    tables: Mapping[str, DataFrame], dashboard: Dashboard
) -> DataFrame:
    """Return the metrics that a dashboard displays as tables, labelled by section."""
    sections = _SECTIONS[dashboard.name]
    metrics_df = figures(
        {name: tables[name] for name in sections}, dashboard, by=["filter_id"]
    )
    metrics_df = metrics_df.replace(sections, subset="panel")
    return metrics_df.selectExpr(
        "filter_id", "panel", "key1 AS label", "metric", "value"
    )


def filter_cube(df: DataFrame) -> DataFrame:
    """Build a cube of additive totals over the outcome filters, including the "all" rollups.

    Rows are pre-aggregated to the finest grain, so only those aggregates are expanded by the cube.
    """
    facets = FACETS["outcome"]
    aggs = {
        "n": F.count("*"),
        "n_normal": SUCCEEDED.total(),
        "n_stays": F.count(STAY),
        "total_stay": F.sum(STAY),
        "n_bills": F.count(BILL),
        "cents": F.sum(to_hundredths(BILL)),
    }
    base_df = df.groupBy(*facets).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    flags = {f"all_{field}": F.grouping(facet) == 1 for facet, field in facets.items()}
    cube_df = base_df.cube(*facets).agg(
        *(flag.alias(name) for name, flag in flags.items()),
        *(F.sum(name).alias(name) for name in aggs),
    )
    return cube_df.selectExpr(
        *flags, *facets, *aggs, "cents / 100 AS total_billing"
    ).drop("cents")


def totals_from_cube(cube_df: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute summary metrics from the cube for each saved outcome filter that matches any rows."""
    base_df = cube_df.where("NOT (all_conditions OR all_readmissions OR all_survivals)")
    return (
        saved_cohorts(base_df, filters, OUTCOME.name)
        .groupBy("filter_id")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(n_normal) / sum(n) AS success_rate"),
            F.expr("try_divide(sum(total_stay), sum(n_stays)) AS avg_stay"),
            F.try_divide(exact_sum("total_billing"), F.sum("n_bills")).alias(
                "avg_billing"
            ),
        )
    )


def facility_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facility dashboard, and return its metrics for every saved filter."""
    raw_df = dataset.admissions(spark, data_dir)
    filters = dataset.saved_filters(spark, data_dir)
    tables = write_dashboard(
        raw_df, filters, FACILITY, Store.scratch(spark, "facility")
    )
    return _tabular_metrics(tables, FACILITY).select(
        "filter_id", "metric", "label", "value"
    )


def outcome_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outcome dashboard, and return its tabular panels for every saved filter."""
    raw_df = dataset.extract(spark, data_dir)
    filters = dataset.saved_filters(spark, data_dir)
    tables = write_dashboard(raw_df, filters, OUTCOME, Store.scratch(spark, "outcome"))
    return _tabular_metrics(tables, OUTCOME)


def dashboard_session(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[Dashboard, Selections]] = SESSION,
) -> DataFrame:
    """Materialize each dashboard's clean table once, then serve all requests from those tables."""
    sources = {name: Store.scratch(spark, "clean") for name in DASHBOARDS}
    materialize(
        dataset.admissions(spark, data_dir), sources[FACILITY.name], FACILITY.rules
    )
    materialize(dataset.extract(spark, data_dir), sources[OUTCOME.name], OUTCOME.rules)
    results = []
    for filter_id, (dashboard, selections) in enumerate(requests, start=1):
        store = Store.scratch(spark, "choice")
        tables = write_adhoc_selection(
            sources[dashboard.name], dashboard, selections, store, filter_id
        )
        results.append(_tabular_metrics(tables, dashboard))
    metrics_df = reduce(DataFrame.union, results)
    return metrics_df.selectExpr("int(filter_id) AS choice", "* EXCEPT (filter_id)")


def facility_panels(
    spark: SparkSession, data_dir: str, selections: Selections = SURGICAL_COHORT
) -> DataFrame:
    """Compute all facility dashboard metrics for the selected hospitals and treatments."""
    columns = [*FACILITY.facets, CONDITION, INSURER, STAY, BILL, *OUTCOME_COLUMNS]
    df = clean(dataset.admissions(spark, data_dir), FACILITY.rules, columns)
    return figures(panels(df, FACILITY, selections), FACILITY)


def outcome_panels(
    spark: SparkSession, data_dir: str, selections: Selections = CHRONIC_COHORT
) -> DataFrame:
    """Compute all outcome dashboard metrics for the selected conditions and outcomes."""
    df = clean(dataset.extract(spark, data_dir), OUTCOME.rules)
    return figures(panels(df, OUTCOME, selections), OUTCOME)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for every filter on both dashboards."""

    def get_options(df: DataFrame, dashboard: Dashboard) -> DataFrame:
        return cohorts.facet_values(
            clean(df, dashboard.rules, dashboard.facets), dashboard.facets
        )

    facility_df = get_options(dataset.admissions(spark, data_dir), FACILITY)
    return facility_df.union(get_options(dataset.extract(spark, data_dir), OUTCOME))


def cohort_facility(
    spark: SparkSession, data_dir: str, selections: Selections = SURGICAL_COHORT
) -> DataFrame:
    """Return the facility dashboard's rows for the selected hospitals and treatments."""
    return cohort(
        clean(dataset.admissions(spark, data_dir), FACILITY.rules), selections
    )


def cohort_outcome(
    spark: SparkSession, data_dir: str, selections: Selections = CHRONIC_COHORT
) -> DataFrame:
    """Return the outcome dashboard's rows for the selected conditions and outcomes."""
    return as_timestamp(
        cohort(clean(dataset.extract(spark, data_dir), OUTCOME.rules), selections)
    )


def cohort_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age, billing and stay histograms per saved outcome filter, each on its own range."""
    df = clean(
        dataset.extract(spark, data_dir), OUTCOME.rules, [*OUTCOME.facets, *MEASURES]
    )
    cohorts_df = saved_cohorts(df, dataset.saved_filters(spark, data_dir), OUTCOME.name)
    return Frequencies.of(cohorts_df, MEASURES, ["filter_id"]).histogram()


def outcome_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cube that serves any outcome filter selection without reading detail rows."""
    columns = [*OUTCOME.facets, "test_results", STAY, BILL]
    cube_df = filter_cube(
        clean(dataset.admissions(spark, data_dir), OUTCOME.rules, columns)
    )
    return Store.scratch(spark, "cube").replace("filter_cube", cube_df)


def saved_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved outcome filter's metrics from the stored cube of the main export."""
    filters = dataset.saved_filters(spark, data_dir)
    return totals_from_cube(outcome_filter_cube(spark, data_dir), filters)
