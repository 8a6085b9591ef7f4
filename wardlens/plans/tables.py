"""Tables materialized from the exports for downstream queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import nulls_last_sort_key, quoted
from wardlens.functions.measures import exact_sum
from wardlens.operators.cleaning import FULL, CleaningRules, clean
from wardlens.schema import ADMISSION_KEY, ADMITTED, BILL, STAY, get_version_columns
from wardlens.sources import dataset
from wardlens.sources.store import Store

YEAR_COLUMN = "admission_year"


def materialize(
    raw_df: DataFrame, store: Store, rules: CleaningRules = FULL
) -> DataFrame:
    """Write the ``clean`` table, partitioned by ``admission_year``, and return the stored copy.

    Queries on it skip deduplication and benefit from column and partition pruning.
    """
    clean_df = clean(raw_df, rules).withColumn(YEAR_COLUMN, F.year(ADMITTED))
    return store.replace("clean", clean_df, partition_by=[YEAR_COLUMN])


def compute_yearly_totals(materialized_df: DataFrame) -> DataFrame:
    """Compute control totals for a materialized table, one row per admission year."""
    return materialized_df.groupBy(YEAR_COLUMN).agg(
        F.count("*").alias("n"),
        F.min(ADMITTED).alias("first_admission"),
        F.max(ADMITTED).alias("last_admission"),
        F.sum(STAY).alias("total_stay"),
        exact_sum(BILL).alias("total_billing"),
    )


def merge(
    admissions_df: DataFrame,
    extract_df: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Merge both exports into one raw row per admission key, preferring the main export's row.

    Columns are aligned by name. ``found_in`` is ``both``, ``admissions`` or ``extract``. Any
    ``aggregates`` are computed over all rows of a key and added as extra columns.

    ``repartition_fn`` may first repartition the unioned exports by new columns derived from the
    key. These are kept, so that the merge and the caller's next steps share a single shuffle.
    """
    union_df = admissions_df.withColumn("_side", F.lit("admissions")).unionByName(
        extract_df.withColumn("_side", F.lit("extract")), allowMissingColumns=True
    )
    columns = union_df.drop("_side").columns
    sort_key = nulls_last_sort_key(["_side", *get_version_columns(columns)])
    partitioned_df = union_df if repartition_fn is None else repartition_fn(union_df)
    partition_columns = [
        quoted(name) for name in partitioned_df.columns if name not in union_df.columns
    ]
    merged_df = partitioned_df.groupBy(*ADMISSION_KEY, *partition_columns).agg(
        F.min(sort_key).alias("first"),
        F.max("_side").alias("last_side"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return merged_df.selectExpr(
        *(
            name if name in ADMISSION_KEY else f"first.{quoted(name)}"
            for name in columns
        ),
        "if(first._side = last_side, last_side, 'both') AS found_in",
        *aggregates,
        *partition_columns,
    )


def materialize_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned main export, and return yearly totals read from the stored copy."""
    raw_df = dataset.admissions(spark, data_dir)
    return compute_yearly_totals(materialize(raw_df, Store.scratch(spark, "clean")))


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both exports into one stored table, deduplicated by admission key."""
    merged_df = merge(
        dataset.admissions(spark, data_dir), dataset.extract(spark, data_dir)
    )
    return Store.scratch(spark, "merged").replace("admissions", merged_df)
