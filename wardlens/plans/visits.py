"""Link related admissions: return visits, care episodes and near-duplicate records.

Patients are identified by normalized name, gender and blood type, so different people who share
these values, including placeholder names, are treated as one patient.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import FINGERPRINT_COLUMNS, fingerprint
from wardlens.functions.measures import DIED, READMITTED, exact_sum
from wardlens.functions.names import normalise_name
from wardlens.functions.numbers import to_hundredths
from wardlens.operators.cleaning import clamp_min, parse_dates, round_amount
from wardlens.operators.grouping import drop_null_rows
from wardlens.operators.joins import look_up, split_oversized_groups
from wardlens.operators.near_duplicates import find_near_duplicate_groups
from wardlens.schema import ADMISSION_KEY, ADMITTED, BILL, DISCHARGED
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset

_PATIENT_KEY = ["patient_name", "gender", "blood_type"]
_VISIT_KEY = ["hospital", "came", "left"]


def flag_return_visits(raw_df: DataFrame, within_days: int = 30) -> DataFrame:
    """Return one row per visit, with ``hospital``, ``flagged`` (0 or 1) and ``followed``.

    ``followed`` is true if the patient is admitted to any hospital on a later day, at most
    ``within_days`` after discharge. This is a binned range join: admission days are collected into
    the bins of discharge days that they could follow. Each visit then joins to a single short array
    of days, and skewed keys such as placeholder names are spread over many tasks.
    """
    bin_size = within_days + 1
    visits_df = stage_to_parquet(
        _aggregate_visits(
            _normalize_patient_names(raw_df),
            fingerprint(_PATIENT_KEY),
            flagged=READMITTED.flag(),
        )
    )
    bins_expr = f"sequence(floor((came - {within_days}) / {bin_size}), floor(came / {bin_size}))"
    admission_days_df = (
        visits_df.selectExpr(
            *FINGERPRINT_COLUMNS, "came", f"explode({bins_expr}) AS block"
        )
        .groupBy(*FINGERPRINT_COLUMNS, "block")
        .agg(F.collect_set("came").alias("days"))
    )
    discharges_df = visits_df.withColumn("block", F.floor(F.col("left") / bin_size))
    has_return_visit = (
        f"exists(days, day -> day > came AND day - left BETWEEN 0 AND {within_days})"
    )
    joined_df = look_up(
        discharges_df,
        stage_to_parquet(admission_days_df),
        [*FINGERPRINT_COLUMNS, "block"],
        "left",
    )
    return joined_df.selectExpr(
        "hospital", "flagged", f"{has_return_visit} IS TRUE AS followed"
    )


def count_return_visits(raw_df: DataFrame, within_days: int = 30) -> DataFrame:
    """Count visits, flagged readmissions and visits followed by a return, per hospital."""
    return (
        flag_return_visits(raw_df, within_days)
        .groupBy("hospital")
        .agg(
            F.count("*").alias("n_visits"),
            F.sum("flagged").alias("n_flagged"),
            F.count_if("followed").alias("n_followed"),
            F.expr("count_if(followed AND flagged = 1)").alias("n_both"),
        )
        .withColumn("followed_rate", F.expr("n_followed / n_visits"))
    )


def build_care_episodes(raw_df: DataFrame, within_days: int = 30) -> DataFrame:
    """Sessionize each named patient's visits into episodes, with total length, cost and outcome.

    A visit starts a new episode if it begins more than ``within_days`` after all earlier ones have
    ended. Overlapping nights count once. A patient's rows are shuffled only once, unless the key is
    too skewed for one task, as can happen with placeholder names.
    """
    clamped_df = clamp_min(round_amount(raw_df))
    admissions_df = _normalize_patient_names(clamped_df).where(
        "patient_name NOT IN ('', 'unknown patient')"
    )
    admissions_df = admissions_df.withColumns(
        {"bill": F.col(BILL), "died": DIED.flag()}
    )
    regular_df, skewed_df = split_oversized_groups(admissions_df, _PATIENT_KEY)
    return _build_episodes_by_patient(regular_df, within_days).union(
        _build_episodes_by_day(skewed_df, within_days)
    )


def _build_episodes_by_patient(admissions_df: DataFrame, within_days: int) -> DataFrame:
    """Sessionize and aggregate each patient's rows within a single task.

    Totals use window functions over the sorted rows. A ``groupBy`` would hash them all again, since
    there can be nearly as many episodes as rows.
    """
    valid_df = _filter_valid_dates(admissions_df).select(
        *_PATIENT_KEY, *_VISIT_KEY, "bill", "died"
    )
    ordered_window = Window.partitionBy(*_PATIENT_KEY, "opened").orderBy(
        *_VISIT_KEY, F.desc_nulls_last("bill")
    )
    episode_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def has_changed(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.lag(name).over(ordered_window))

    flagged_df = _assign_episodes(valid_df, within_days).withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "new_hospital": has_changed("hospital") & F.col("hospital").isNotNull(),
            "new_visit": has_changed("hospital")
            | has_changed("came")
            | has_changed("left"),
        }
    )
    bill_cents = F.when(F.col("new_visit"), to_hundredths("bill"))
    totals_df = flagged_df.select(
        *_PATIENT_KEY,
        F.date_from_unix_date("opened").alias("first_admission"),
        F.date_from_unix_date(F.max("left").over(episode_window)).alias(
            "last_discharge"
        ),
        F.count_if("new_visit").over(episode_window).alias("n_visits"),
        F.count_if("new_hospital").over(episode_window).alias("n_hospitals"),
        F.sum("new_nights").over(episode_window).alias("nights"),
        (F.sum(bill_cents).over(episode_window) / 100).alias("total_billing"),
        (F.max("died").over(episode_window) == 1).alias("died"),
        "place",
    )
    return totals_df.where("place = 1").drop("place")


def _build_episodes_by_day(admissions_df: DataFrame, within_days: int) -> DataFrame:
    """Sessionize one row per patient and admission day, keeping skewed keys' visits distributed."""
    visits_df = stage_to_parquet(
        _aggregate_visits(
            admissions_df, _PATIENT_KEY, bill=F.col("bill"), died=F.col("died")
        )
    )
    daily_df = _assign_episodes(
        visits_df.groupBy(*_PATIENT_KEY, "came").agg(F.max("left").alias("left")),
        within_days,
    )
    nights = (
        F.sum("new_nights")
        .over(Window.partitionBy(*_PATIENT_KEY, "opened"))
        .alias("nights")
    )
    episode_lookup_df = stage_to_parquet(
        daily_df.select(*_PATIENT_KEY, "came", "opened", nights)
    )
    return (
        look_up(visits_df, episode_lookup_df, [*_PATIENT_KEY, "came"])
        .groupBy(
            *_PATIENT_KEY, F.date_from_unix_date("opened").alias("first_admission")
        )
        .agg(
            F.date_from_unix_date(F.max("left")).alias("last_discharge"),
            F.count("*").alias("n_visits"),
            F.count_distinct("hospital").alias("n_hospitals"),
            F.max("nights").alias("nights"),
            exact_sum("bill").alias("total_billing"),
            (F.max("died") == 1).alias("died"),
        )
    )


def _assign_episodes(stays_df: DataFrame, within_days: int) -> DataFrame:
    """Add ``opened`` (episode start day) and ``new_nights`` (nights not covered by earlier stays)."""
    patient_window = Window.partitionBy(*_PATIENT_KEY).orderBy("came")
    preceding_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        stays_df.withColumn("covered", F.max("left").over(preceding_window))
        .withColumn(
            "opened", F.expr(f"if(came - covered <= {within_days}, NULL, came)")
        )
        .withColumn("opened", F.max("opened").over(patient_window))
        .withColumn("new_nights", F.expr("greatest(left - greatest(came, covered), 0)"))
        .drop("covered")
    )


def _normalize_patient_names(raw_df: DataFrame) -> DataFrame:
    return drop_null_rows(raw_df, "name").withColumn(
        "patient_name", normalise_name(F.col("name"))
    )


def _filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose dates parse and are in order; add them as epoch days ``came`` and ``left``."""
    epoch_days = {"came": F.unix_date(ADMITTED), "left": F.unix_date(DISCHARGED)}
    return parse_dates(df).where(f"{DISCHARGED} >= {ADMITTED}").withColumns(epoch_days)


def _aggregate_visits(
    admissions_df: DataFrame, patient_key: list, **measures: Column
) -> DataFrame:
    """Return one row per patient, hospital, ``came`` and ``left``, with each measure's maximum."""
    aggregates = (F.max(measure).alias(name) for name, measure in measures.items())
    return (
        _filter_valid_dates(admissions_df)
        .groupBy(*patient_key, *_VISIT_KEY)
        .agg(*aggregates)
    )


def repeat_visit_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hospital-reported readmission flags with observed returns within 30 days."""
    return count_return_visits(dataset.admissions(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stays, transfers and returns within 30 days into episodes of care."""
    return build_care_episodes(dataset.admissions(spark, data_dir))


def link_reentered_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate admissions that differ in one column and so survive deduplication."""
    return find_near_duplicate_groups(
        dataset.admissions(spark, data_dir).select(*ADMISSION_KEY)
    )
