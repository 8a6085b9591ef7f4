"""Streaming queries that maintain record tables: clean messages, current admissions and alerts.

Each ``start_*`` function takes a stream, a dedicated store, and an optional trigger interval.
Restarting with the same store resumes from the last checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.boxes import filter_outside_fences
from wardlens.operators.cleaning import BASIC, clean_values
from wardlens.plans.profile import stay_fences
from wardlens.schema import (
    ADMISSION_KEY,
    CONDITION,
    DATE_COLUMNS,
    MESSAGE_ORDER,
    RECORD_COLUMNS,
    REVISABLE_COLUMNS,
    STAY,
)
from wardlens.sources import dataset
from wardlens.sources.store import Store
from wardlens.streaming.live_table import (
    LiveTable,
    start_append_stream,
    deduplicate_stream,
    start_upsert_stream,
)

_MESSAGE_COLUMNS = ("message_id", "sent_at", *RECORD_COLUMNS)


def start_clean_ingest(
    feed: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Deduplicate and clean messages, then append them to ``clean_messages``."""
    cleaned_df = clean_values(deduplicate_stream(feed.select(*_MESSAGE_COLUMNS)), BASIC)
    return start_append_stream(store, "clean_messages", cleaned_df, every)


def start_current_admissions(
    feed: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Upsert each admission's latest version into ``current_admissions``.

    The result does not depend on message arrival order.
    """
    latest_df = (
        deduplicate_stream(feed.select(*_MESSAGE_COLUMNS))
        .groupBy(*ADMISSION_KEY)
        .agg(
            F.max(F.struct(*MESSAGE_ORDER, *REVISABLE_COLUMNS)).alias("latest"),
            F.count("*").alias("n_messages"),
            F.min("sent_at").alias("first_sent_at"),
        )
        .select("*", "latest.*")
        .select(*_MESSAGE_COLUMNS, "n_messages", "first_sent_at")
    )
    return start_upsert_stream(
        store, "current_admissions", latest_df, ADMISSION_KEY, every
    )


def start_stay_alerts(
    feed: DataFrame, history: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Append messages whose length of stay is an outlier for their condition to ``alerts``.

    IQR fences are computed from the raw export ``history`` and persisted on the first run, so
    restarts use the same thresholds. Deduplication runs after the outlier filter, so only alert
    message IDs are kept in streaming state.
    """
    if "fences" not in store.snapshot():
        store.replace("fences", stay_fences(history))
    stays_df = clean_values(
        feed.select("message_id", "hospital", CONDITION, *DATE_COLUMNS)
    )
    alerts_df = filter_outside_fences(
        stays_df.drop(*DATE_COLUMNS), store.read("fences"), [CONDITION], STAY
    )
    return start_append_stream(store, "alerts", deduplicate_stream(alerts_df), every)


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire feed and return the cleaned, deduplicated messages."""
    feed = dataset.feed_stream(spark, data_dir)
    return start_clean_ingest(feed, Store.scratch(spark, "ingest")).drained()


def stream_current_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire feed and return the latest version of each admission."""
    feed = dataset.feed_stream(spark, data_dir)
    return start_current_admissions(feed, Store.scratch(spark, "current")).drained()


def stream_stay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's length-of-stay outliers, using the main export as the baseline."""
    feed = dataset.feed_stream(spark, data_dir)
    history = dataset.admissions(spark, data_dir)
    return start_stay_alerts(feed, history, Store.scratch(spark, "alerts")).drained()
