"""Data quality checks: which rows and values cleaning drops, nulls out or modifies."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    nulls_last_sort_key,
    quoted,
    stack,
)
from wardlens.functions.measures import READMITTED, exact_mean
from wardlens.functions.numbers import clip_lower, finite_or_null
from wardlens.operators.cleaning import (
    BASIC,
    FULL,
    RECENT,
    SIGNED,
    CleaningRules,
    clean,
    parse_dates,
)
from wardlens.operators.dedup import deduplicate_rows
from wardlens.operators.grouping import group_count
from wardlens.operators.joins import look_up
from wardlens.operators.sequences import Sequences
from wardlens.schema import (
    ADMISSION_KEY,
    ADMITTED,
    BILL,
    CATEGORIES,
    CONDITION,
    DATE_COLUMNS,
    DISCHARGED,
    STAY,
    get_version_columns,
)
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset
from wardlens.sources.store import Store

CLEANING_RULE_SETS = {"basic": BASIC, "signed": SIGNED, "recent": RECENT, "keyed": FULL}


def with_quality_issues(raw_df: DataFrame) -> DataFrame:
    """Add ``faults``, a comma-separated list of the quality checks that each row fails.

    The checks flag values that cleaning would null out, clamp or miscount.
    """
    date_columns = {"_admitted": F.col(ADMITTED), "_discharged": F.col(DISCHARGED)}
    checks = {
        "missing_age": F.isnull("age"),
        "missing_condition": F.isnull(CONDITION),
        "missing_hospital": F.isnull("hospital"),
        "bad_admission_date": F.isnull("_admitted"),
        "bad_discharge_date": F.isnull("_discharged"),
        "negative_stay": F.expr("_discharged < _admitted"),
        "missing_bill": finite_or_null(BILL).isNull(),
        "negative_bill": finite_or_null(BILL) < 0,
        "odd_readmission": F.expr("(readmission IN ('Yes', 'No')) IS NOT TRUE"),
        "odd_survived": F.expr("(survived IN ('Yes', 'No')) IS NOT TRUE"),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
    parsed_df = parse_dates(raw_df.withColumns(date_columns), list(date_columns))
    return parsed_df.withColumn("faults", failed_checks).drop(*date_columns)


def quarantine(raw_df: DataFrame, store: Store) -> DataFrame:
    """Split distinct rows into the ``quarantine`` and ``passed`` tables, and return ``quarantine``.

    Rows are validated and split before deduplication, so each is shuffled only once.
    """
    checked_df = with_quality_issues(raw_df)

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))

    invalid_df = deduplicate_with_counts(checked_df.where("faults <> ''"))
    invalid_df = invalid_df.select(*map(quoted, raw_df.columns), "copies", "faults")
    valid_df = deduplicate_with_counts(checked_df.where("faults = ''").drop("faults"))
    with store.commit() as commit:
        tables = commit.replace_all(
            {"quarantine": lambda: invalid_df, "passed": lambda: valid_df}
        )
    return tables["quarantine"]


def audit_duplicates(raw_df: DataFrame) -> DataFrame:
    """Count rows, distinct rows, admission keys and keys with conflicting versions per hospital."""
    version_fingerprint = fingerprint(
        get_version_columns(raw_df.columns), ("version_a", "version_b")
    )
    version_counts_df = raw_df.groupBy(
        "hospital", *fingerprint(ADMISSION_KEY), *version_fingerprint
    ).count()
    key_counts_df = version_counts_df.groupBy("hospital", *FINGERPRINT_COLUMNS).agg(
        F.sum("count").alias("n_raw"),
        F.count("*").alias("n_distinct"),
        F.max("count").alias("max_copies"),
    )
    return key_counts_df.groupBy("hospital").agg(
        F.sum("n_raw").alias("n_raw"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("n_distinct") > 1).alias("n_conflicting_keys"),
        F.max("max_copies").alias("max_copies"),
    )


def find_conflicting_versions(raw_df: DataFrame) -> DataFrame:
    """Return the distinct rows of each admission key that has multiple versions.

    Cleaning keeps the row with ``variant_no`` 1. A first pass over fingerprints finds the few
    conflicting keys, so only their rows need sorting.
    """
    version_columns = get_version_columns(raw_df.columns)
    fingerprints_df = raw_df.select(
        *fingerprint(ADMISSION_KEY), *fingerprint(version_columns, ("a", "b"))
    )
    has_conflict = F.expr("min(a) < max(a) OR min(b) < max(b)").alias("differ")
    conflict_keys_df = stage_to_parquet(
        fingerprints_df.groupBy(*FINGERPRINT_COLUMNS)
        .agg(has_conflict)
        .where("differ")
        .drop("differ")
    )
    versions_df = stage_to_parquet(
        look_up(
            raw_df.select("*", *fingerprint(ADMISSION_KEY)),
            conflict_keys_df,
            FINGERPRINT_COLUMNS,
            "left_semi",
        )
        .groupBy(*FINGERPRINT_COLUMNS, *map(quoted, raw_df.columns))
        .agg(F.count("*").alias("copies"))
    )
    ranked_df = (
        Sequences.of(
            versions_df.withColumn("_rank", nulls_last_sort_key(version_columns)),
            FINGERPRINT_COLUMNS,
            ["_rank"],
        )
        .with_totals(n_variants=F.lit(1))
        .with_position("variant_no")
        .rows.drop("_rank", *FINGERPRINT_COLUMNS)
    )
    return ranked_df.withColumn("variant_no", F.col("variant_no").cast("int"))


def reconcile(admissions_df: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Count admission keys per hospital: in only one export, in both, and with mismatched values."""
    compare_columns = ("age", "readmission", "survived")

    def select_versions(df: DataFrame, name: str) -> DataFrame:
        version = nulls_last_sort_key(compare_columns).alias(name)
        return df.select("hospital", *fingerprint(ADMISSION_KEY), version)

    paired_df = (
        select_versions(admissions_df, "main")
        .unionByName(select_versions(extract_df, "other"), allowMissingColumns=True)
        .groupBy(*FINGERPRINT_COLUMNS, "hospital")
        .agg(F.min("main").alias("main"), F.min("other").alias("other"))
    )
    in_both = "main IS NOT NULL AND other IS NOT NULL"
    predicates = {
        "only_admissions": "other IS NULL",
        "only_extract": "main IS NULL",
        "in_both": in_both,
    }
    for name in compare_columns:
        predicates[f"{name}_differs"] = (
            f"{in_both} AND main.{name} IS DISTINCT FROM other.{name}"
        )
    return paired_df.groupBy("hospital").agg(
        *(
            F.count_if(F.expr(predicate)).alias(name)
            for name, predicate in predicates.items()
        )
    )


def compare_rules(
    raw_df: DataFrame, rule_sets: Mapping[str, CleaningRules] = CLEANING_RULE_SETS
) -> DataFrame:
    """Compute summary metrics per medical condition under each named set of cleaning rules.

    Rule sets with the same deduplication strategy share one pass over the export.
    """
    columns = [CONDITION, ADMITTED, STAY, BILL, "readmission"]
    outcome_dfs = []
    for one_per_key in sorted({rules.one_per_key for rules in rule_sets.values()}):
        outcomes = {
            name: _cleaning_outcome(rules)
            for name, rules in rule_sets.items()
            if rules.one_per_key == one_per_key
        }
        clean_df = clean(raw_df, CleaningRules(one_per_key, floor_bills=False), columns)
        outcome_dfs.append(
            clean_df.select("*", stack(outcomes, "cleaning", "view")).where("view.kept")
        )
    return (
        reduce(DataFrame.unionByName, outcome_dfs)
        .groupBy("cleaning", CONDITION)
        .agg(
            F.count("*").alias("n"),
            F.avg(STAY).alias("avg_stay"),
            exact_mean(F.col("view.bill")).alias("avg_billing"),
            READMITTED.rate().alias("readmission_rate"),
        )
    )


def count_missing_values(
    raw_df: DataFrame, group_column: str = "hospital"
) -> DataFrame:
    """Count distinct rows with a missing or invalid value after cleaning, per group and column.

    Null flags are packed into bitmasks, so only one bit per column is shuffled, apart from dates.
    """
    value_columns = [
        name for name in raw_df.columns if name not in (group_column, *DATE_COLUMNS)
    ]
    null_masks: dict[str, Column] = {}
    count_exprs = {}
    for i, name in enumerate(value_columns):
        mask_name, bit = f"_gaps_{i // 63}", i % 63
        value = finite_or_null(name) if name == BILL else F.expr(quoted(name))
        null_flag = F.shiftleft(value.isNull().cast("long"), bit)
        null_masks[mask_name] = null_masks[mask_name] + null_flag if bit else null_flag
        count_exprs[name] = f"sum(getbit({mask_name}, {bit}))"
    count_exprs |= {name: f"count_if({name} IS NULL)" for name in DATE_COLUMNS}
    count_exprs[STAY] = f"count_if({ADMITTED} IS NULL OR {DISCHARGED} IS NULL)"

    deduplicated_df = parse_dates(
        deduplicate_rows(
            raw_df.withColumns(null_masks), [group_column, *DATE_COLUMNS, *null_masks]
        )
    )
    missing_counts = F.map_from_arrays(
        F.lit(list(count_exprs)), F.expr(f"array({', '.join(count_exprs.values())})")
    )
    return (
        deduplicated_df.groupBy(group_column)
        .agg(F.count("*").alias("n"), missing_counts.alias("gaps"))
        .selectExpr(group_column, "n", "explode(gaps) AS (column_name, n_missing)")
        .selectExpr(
            group_column,
            "column_name",
            "n",
            "n_missing",
            "n_missing / n AS missing_share",
        )
    )


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Find values that differ only in case or whitespace, paired with their most common spelling.

    Reports match strings exactly, so each variant forms its own group or fails to match an outcome.
    """
    unpivoted_df = df.select(
        stack({name: F.col(name) for name in columns}, "column_name", "spelling")
    )
    counts_df = stage_to_parquet(
        group_count(
            unpivoted_df, ["column_name", "spelling"], drop_null_keys=True
        ).withColumn("folded", F.regexp_replace(F.lower("spelling"), r"[\s\p{Z}]", ""))
    )
    join_keys = ["column_name", "folded"]
    most_common_df = counts_df.groupBy(*join_keys).agg(
        F.expr("min_by(spelling, struct(-n, spelling)) AS usual_spelling"),
        F.max("n").alias("n_usual"),
    )
    joined_df = look_up(counts_df, stage_to_parquet(most_common_df), join_keys)
    return joined_df.where("spelling <> usual_spelling").drop("folded")


def _cleaning_outcome(rules: CleaningRules) -> Column:
    in_date_range = (
        F.lit(True)
        if rules.since is None
        else F.expr(f"{ADMITTED} >= DATE '{rules.since}'")
    )
    bill = clip_lower(BILL) if rules.floor_bills else F.col(BILL)
    return F.struct(in_date_range.alias("kept"), bill.alias("bill"))


def quarantine_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the main export's valid and invalid rows; return the invalid ones with their reasons."""
    return quarantine(
        dataset.admissions(spark, data_dir), Store.scratch(spark, "quarantine")
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hospital's row counts before and after exact and key-based deduplication."""
    return audit_duplicates(dataset.admissions(spark, data_dir))


def admission_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions reported with conflicting age, outcome or treatment."""
    return find_conflicting_versions(dataset.admissions(spark, data_dir))


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the main export against the extract, per hospital."""
    return reconcile(
        dataset.admissions(spark, data_dir), dataset.extract(spark, data_dir)
    )


def compare_cleanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main export's metrics across the cleaning rule sets."""
    return compare_rules(dataset.admissions(spark, data_dir))


def missing_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unparseable values per hospital and column."""
    return count_missing_values(dataset.admissions(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants in the main export's categorical columns, with distinct row counts."""
    return find_spelling_variants(
        clean(dataset.admissions(spark, data_dir), BASIC, CATEGORIES)
    )
