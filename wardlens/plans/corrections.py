"""Apply the feed's new records and corrections to stored tables in incremental batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import FINGERPRINT_COLUMNS, fingerprint
from wardlens.functions.measures import DIED, READMITTED, SUCCEEDED, SURVIVED
from wardlens.operators.cleaning import clean_values, deduplicate_admissions
from wardlens.operators.dedup import first_per_key
from wardlens.operators.grouping import drop_null_rows
from wardlens.operators.sequences import Sequences
from wardlens.schema import (
    ADMISSION_KEY,
    ADMITTED,
    CONDITION,
    DATE_COLUMNS,
    MESSAGE_ORDER,
    RECORD_COLUMNS,
    REVISABLE_COLUMNS,
    STAY,
)
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset
from wardlens.sources.feed import apply_new_files
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.store import Store

FEED_BATCHES = 3

ADMISSIONS = KeyedTable("admissions", ADMISSION_KEY, MESSAGE_ORDER)

# Track each admission's current contribution to the totals so that a correction can retract it.
CONTRIBUTIONS = KeyedTable(
    "contributions", FINGERPRINT_COLUMNS, MESSAGE_ORDER, "admission_month"
)

_OUTCOME_COUNTS = {
    "n_readmitted": READMITTED,
    "n_died": DIED,
    "n_survived": SURVIVED,
    "n_succeeded": SUCCEEDED,
}
TOTAL_COLUMNS = ("n", "n_stays", "total_stay", *_OUTCOME_COUNTS)

_CONTRIBUTION_COLUMNS = (CONDITION, *DATE_COLUMNS, "test_results")
_MONTHLY_KEYS = ("admission_month", CONDITION)


def start_admissions(raw: DataFrame, store: Store) -> None:
    """Initialize ``admissions`` with an export's first row per admission key, unless the table exists."""
    if ADMISSIONS.name not in store.snapshot():
        deduped = deduplicate_admissions(_select_record_columns(raw), one_per_key=True)
        store.replace(ADMISSIONS.name, _with_null_message_columns(deduped))


def upsert_messages(
    messages: DataFrame, store: Store, batch: str | None = None
) -> None:
    """Upsert messages into ``admissions``, unless the named batch has already been committed."""
    if not store.snapshot().has_batch(batch):
        with store.commit(batch) as commit:
            ADMISSIONS.upsert(
                commit, messages.select(*RECORD_COLUMNS, "message_id", "sent_at")
            )


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per message that changed its admission."""
    tracked_values = F.struct(*REVISABLE_COLUMNS)
    key = fingerprint(ADMISSION_KEY)
    deduped = (
        messages.select("message_id", *RECORD_COLUMNS, "sent_at")
        .distinct()
        .select("*", *key)
    )
    versions = (
        Sequences.of(
            deduped, FINGERPRINT_COLUMNS, MESSAGE_ORDER, sized_by=messages.select(*key)
        )
        .with_previous("previous", tracked_values)
        .where(~F.col("previous").eqNullSafe(tracked_values))
        .with_position("position")
        .with_next("valid_to", F.col("sent_at"))
    )
    return versions.rows.selectExpr(
        "message_id",
        *RECORD_COLUMNS,
        "int(position) version_no",
        "sent_at valid_from",
        "valid_to",
    )


def contributions(messages: DataFrame) -> DataFrame:
    """Project messages to their admission fingerprint and their contribution to ``TOTAL_COLUMNS``."""
    projected = messages.select(
        *fingerprint(ADMISSION_KEY),
        *MESSAGE_ORDER,
        *_CONTRIBUTION_COLUMNS,
        "readmission",
        "survived",
    )
    return _as_contributions(projected)


def signed_sums(sign: Column | int = 1) -> list[Column]:
    """Return sum expressions for ``TOTAL_COLUMNS``, multiplying each value by ``sign``."""
    return [F.sum(F.col(name) * sign).alias(name) for name in TOTAL_COLUMNS]


def start_monthly_outcomes(raw: DataFrame, store: Store) -> None:
    """Initialize ``monthly_outcomes`` from an export, unless the table exists."""
    if "monthly_outcomes" in store.snapshot():
        return
    order_by = ["age", "readmission", "survived"]
    projected = raw.select(
        *fingerprint(ADMISSION_KEY), *_CONTRIBUTION_COLUMNS, *order_by
    )
    deduped = first_per_key(
        projected, [*FINGERPRINT_COLUMNS, *_CONTRIBUTION_COLUMNS], order_by
    )
    initial_df = drop_null_rows(
        _as_contributions(_with_null_message_columns(deduped)), "admission_month"
    )
    with store.commit() as commit:
        stored = CONTRIBUTIONS.start(commit, initial_df)
        commit.replace_partitions(
            "monthly_outcomes", _aggregate_monthly(stored), "admission_month"
        )


def refresh_months(messages: DataFrame, store: Store, batch: str | None = None) -> None:
    """Overwrite the affected month partitions with their existing totals plus the messages' deltas."""
    if store.snapshot().has_batch(batch):
        return
    with store.commit(batch) as commit:
        updates = drop_null_rows(contributions(messages), "admission_month")
        changelog = CONTRIBUTIONS.upsert(commit, updates)
        deltas = stage_to_parquet(
            changelog.groupBy(*_MONTHLY_KEYS).agg(*signed_sums(F.col("sign")))
        )
        affected_totals = commit.read("monthly_outcomes").join(
            deltas, "admission_month", "left_semi"
        )
        updated_totals = _aggregate_monthly(
            affected_totals.drop("avg_stay").unionByName(deltas)
        )
        commit.replace_partitions("monthly_outcomes", updated_totals, "admission_month")


def read_monthly_outcomes(store: Store) -> DataFrame:
    """Read admission, readmission and death counts and mean length of stay per month and condition."""
    return store.read("monthly_outcomes").select(
        *_MONTHLY_KEYS, "n", "n_readmitted", "n_died", "avg_stay"
    )


def _select_record_columns(raw: DataFrame) -> DataFrame:
    if "treatment" not in raw.columns:
        raw = raw.withColumn("treatment", F.lit(None).cast("string"))
    return raw.select(*RECORD_COLUMNS)


def _with_null_message_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "bigint(NULL) message_id", "cast(NULL AS timestamp_ntz) sent_at"
    )


def _as_contributions(df: DataFrame) -> DataFrame:
    return clean_values(df).select(
        *FINGERPRINT_COLUMNS,
        *MESSAGE_ORDER,
        F.trunc(ADMITTED, "month").alias("admission_month"),
        CONDITION,
        F.lit(1).alias("n"),
        F.col(STAY).isNotNull().cast("int").alias("n_stays"),
        F.coalesce(STAY, F.lit(0)).alias("total_stay"),
        *(outcome.flag().alias(name) for name, outcome in _OUTCOME_COUNTS.items()),
    )


def _aggregate_monthly(totals: DataFrame) -> DataFrame:
    monthly_totals = totals.groupBy(*_MONTHLY_KEYS).agg(*signed_sums())
    monthly_totals = monthly_totals.withColumn(
        "avg_stay", F.try_divide("total_stay", "n_stays")
    )
    n_partitions = totals.sparkSession.sparkContext.defaultParallelism
    return monthly_totals.repartition(n_partitions, "admission_month")


def upsert_corrections(
    spark: SparkSession, data_dir: str, batches: int = FEED_BATCHES
) -> DataFrame:
    """Upsert the entire feed into the admissions table and return the result."""
    store = Store.scratch(spark, "admissions")
    start_admissions(dataset.admissions(spark, data_dir), store)
    apply_new_files(dataset.feed_path(data_dir), store, upsert_messages, batches)
    return store.read(ADMISSIONS.name)


def admission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the version history of every admission in the feed."""
    history = build_version_history(dataset.feed(spark, data_dir))
    return Store.scratch(spark, "history").replace("history", history)


def refresh_monthly_outcomes(
    spark: SparkSession, data_dir: str, batches: int = FEED_BATCHES
) -> DataFrame:
    """Return the stored monthly outcomes after applying late-arriving admissions and corrections."""
    store = Store.scratch(spark, "monthly")
    start_monthly_outcomes(dataset.admissions(spark, data_dir), store)
    apply_new_files(dataset.feed_path(data_dir), store, refresh_months, batches)
    return read_monthly_outcomes(store)
