"""Streaming queries that maintain metrics over the message feed.

Each ``start_*`` function takes a stream, a dedicated store, and an optional trigger interval.
When restarted with the same store, a query resumes from its checkpoint.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import FINGERPRINT_COLUMNS, fingerprint
from wardlens.functions.measures import DIED, READMITTED
from wardlens.functions.numbers import finite_or_null
from wardlens.operators.cleaning import clean_values, parse_dates, with_length_of_stay
from wardlens.operators.cohorts import FACETS, saved_cohorts
from wardlens.operators.grouping import drop_null_rows
from wardlens.plans.corrections import (
    CONTRIBUTIONS,
    TOTAL_COLUMNS,
    contributions,
    signed_sums,
)
from wardlens.schema import ADMISSION_KEY, ADMITTED, BILL, CONDITION, DATE_COLUMNS, STAY
from wardlens.sources import dataset
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.store import Store
from wardlens.streaming.live_table import (
    LiveTable,
    start_foreach_batch,
    deduplicate_stream,
    start_upsert_stream,
)

_SCORECARD_METRICS = {
    "avg_stay": "try_divide(total_stay, n_stays)",
    "readmission_rate": "n_readmitted / n",
    "mortality_rate": "n_died / n",
    "survival_rate": "n_survived / n",
    "success_rate": "n_succeeded / n",
    "survivors": "n_survived",
}


def start_scorecard(
    feed: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Maintain the per-condition ``scorecard`` using the latest version of each admission.

    Spark's streaming aggregates do not support retractions, so each admission's contribution is
    stored and each batch applies deltas to the totals. Both tables are updated in one commit.
    """

    def build_scorecard(totals_df: DataFrame) -> DataFrame:
        sums_df = totals_df.groupBy(CONDITION).agg(*signed_sums(F.col("sign")))
        return sums_df.withColumns(
            {name: F.expr(expr) for name, expr in _SCORECARD_METRICS.items()}
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.commit() as commit:
            deltas_df = CONTRIBUTIONS.upsert(commit, batch_df).select(
                CONDITION, *TOTAL_COLUMNS, "sign"
            )
            current_df = commit.read("scorecard").selectExpr(
                CONDITION, *TOTAL_COLUMNS, "1 AS sign"
            )
            commit.replace("scorecard", build_scorecard(current_df.union(deltas_df)))

    stream_df = contributions(feed)
    store.create_if_absent(
        "scorecard", build_scorecard(stream_df.withColumn("sign", F.lit(1))).schema
    )
    query = start_foreach_batch(store, "scorecard", stream_df, process_batch, every)
    return LiveTable(
        query,
        lambda: store.read("scorecard").select(CONDITION, "n", *_SCORECARD_METRICS),
    )


def start_daily_trend(
    feed: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Maintain ``daily_trend``: admissions and mean stay by day and condition, including late data."""
    stays_df = clean_values(
        feed.select(*fingerprint(ADMISSION_KEY), CONDITION, *DATE_COLUMNS)
    )
    trend_df = (
        deduplicate_stream(
            drop_null_rows(stays_df, ADMITTED, CONDITION), FINGERPRINT_COLUMNS
        )
        .groupBy(F.col(ADMITTED).alias("admission_date"), CONDITION)
        .agg(F.count("*").alias("n"), F.avg(STAY).alias("avg_stay"))
    )
    return start_upsert_stream(
        store, "daily_trend", trend_df, ["admission_date", CONDITION], every
    )


def start_readmission_windows(
    feed: DataFrame,
    store: Store,
    every: str | None = None,
    length: str = "28 days",
    step: str = "7 days",
) -> LiveTable:
    """Maintain ``readmission_windows``: reported outcome rates per hospital and sliding window."""
    messages_df = feed.select(
        "message_id", "sent_at", "hospital", "readmission", "survived"
    )
    windowed_df = (
        deduplicate_stream(messages_df)
        .groupBy(F.window("sent_at", length, step), "hospital")
        .agg(
            F.count("*").alias("n"),
            READMITTED.rate().alias("readmission_rate"),
            DIED.rate().alias("mortality_rate"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )
    return start_upsert_stream(
        store, "readmission_windows", windowed_df, ["window_start", "hospital"], every
    )


def start_feed_quality(
    feed: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Maintain ``feed_quality``: daily counts of redeliveries, late messages and invalid values."""
    checks = {
        "n_messages": F.lit(True),
        "n_late": F.expr("received_at > sent_at + INTERVAL 24 HOURS"),
        "n_missing_stay": F.isnull(STAY),
        "n_negative_stay": F.col(STAY) < 0,
        "n_missing_bill": finite_or_null(BILL).isNull(),
        "n_negative_bill": finite_or_null(BILL) < 0,
    }
    received_date = F.col("received_at").cast("date").alias("received_date")
    deduped_df = deduplicate_stream(
        feed.select("message_id", "sent_at", "received_at", BILL, *DATE_COLUMNS)
    )
    flags_df = (
        with_length_of_stay(parse_dates(deduped_df))
        .withColumns(checks)
        .select(received_date, *checks)
    )
    counts_df = (
        feed.select(received_date, F.lit(True).alias("n_deliveries"))
        .unionByName(flags_df, allowMissingColumns=True)
        .groupBy("received_date")
        .agg(*(F.count_if(name).alias(name) for name in ("n_deliveries", *checks)))
    )
    return start_upsert_stream(
        store, "feed_quality", counts_df, ["received_date"], every
    )


def start_filter_counts(
    feed: DataFrame, filters: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Maintain ``filter_counts``: message count, mean stay and latest send time per saved filter.

    The stream pre-aggregates messages by combination of facet values, and filters are applied to
    those aggregates. Filters added on restart therefore also cover all earlier messages.
    """
    facets = [name for names in FACETS.values() for name in names]
    filters = filters.where(F.col("dashboard").isin(*FACETS))
    cells_table = KeyedTable("cells", tuple(facets), version=("n",))

    def aggregate_by_filter(cells_df: DataFrame) -> DataFrame:
        cohort_dfs = (
            saved_cohorts(cells_df, filters, dashboard) for dashboard in FACETS
        )
        return (
            reduce(DataFrame.unionByName, cohort_dfs)
            .unionByName(
                filters.selectExpr("filter_id", "0 AS n"), allowMissingColumns=True
            )
            .groupBy("filter_id")
            .agg(
                F.sum("n").alias("n"),
                F.try_divide(F.sum("total_stay"), F.sum("n_stays")).alias("avg_stay"),
                F.max("last_sent_at").alias("last_sent_at"),
            )
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.commit() as commit:
            cells_table.upsert(commit, batch_df)
            commit.replace("filter_counts", aggregate_by_filter(commit.read("cells")))

    def read_filter_counts() -> DataFrame:
        snapshot = store.snapshot()
        if "filter_counts" in snapshot:
            return snapshot.read("filter_counts")
        return aggregate_by_filter(snapshot.read("cells"))

    deduped_df = deduplicate_stream(
        feed.select("message_id", "sent_at", *facets, *DATE_COLUMNS)
    )
    totals_df = (
        clean_values(deduped_df)
        .groupBy(*facets)
        .agg(
            F.count("*").alias("n"),
            F.count(STAY).alias("n_stays"),
            F.sum(STAY).alias("total_stay"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    store.create_if_absent("cells", totals_df.schema)
    return LiveTable(
        start_foreach_batch(
            store, "filter_counts", totals_df, process_batch, every, "update"
        ),
        read_filter_counts,
    )


def stream_condition_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the final scorecard, including corrections."""
    feed = dataset.feed_stream(spark, data_dir)
    return start_scorecard(feed, Store.scratch(spark, "scorecard")).drained()


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the daily length-of-stay trend."""
    feed = dataset.feed_stream(spark, data_dir)
    return start_daily_trend(feed, Store.scratch(spark, "trend")).drained()


def stream_readmission_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission and mortality rates per hospital over four-week windows sliding weekly."""
    feed = dataset.feed_stream(spark, data_dir)
    return start_readmission_windows(feed, Store.scratch(spark, "windows")).drained()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return data quality metrics per arrival date."""
    feed = dataset.feed_stream(spark, data_dir)
    return start_feed_quality(feed, Store.scratch(spark, "quality")).drained()


def stream_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return summary metrics for each saved filter."""
    feed = dataset.feed_stream(spark, data_dir)
    filters = dataset.saved_filters(spark, data_dir)
    return start_filter_counts(feed, filters, Store.scratch(spark, "filters")).drained()
