"""Measure data drift between incoming records and the baseline used by reports and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import stack
from wardlens.operators.cleaning import DISPLAY, clean, clean_values, source_columns
from wardlens.operators.distributions import Frequencies
from wardlens.operators.joins import join_on, look_up
from wardlens.schema import CATEGORIES, MEASURES
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset

TEXT_COLUMNS = tuple(name for name in CATEGORIES if name != "blood_type")
MONITORED_COLUMNS = (*TEXT_COLUMNS, *MEASURES)


def monthly_drift(raw_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compute the population stability index (``psi``) per monitored column and feed month.

    Text columns get one bin per value, numeric columns are binned at the baseline deciles, and
    nulls get their own bin. Counts are smoothed by adding 0.5. An empty baseline returns no rows.

    For smoothed baseline and monthly counts a and b with totals A and B, the index is
    sum(a ln(a/b)) / A - sum(b ln(a/b)) / B. Both sums are precomputed over the baseline with
    b = 0.5, then adjusted for only the bins present in each month. This avoids a cross join of
    months with all baseline bins, such as every hospital.
    """
    baseline_df = stage_to_parquet(clean(raw_df, DISPLAY, MONITORED_COLUMNS))
    deciles = dict(Frequencies.of(baseline_df, MEASURES).cut_points(10).collect())
    deduped_df = feed_df.select(
        "message_id", "sent_at", *source_columns(MONITORED_COLUMNS)
    ).distinct()
    incoming_df = clean_values(deduped_df, DISPLAY).withColumn(
        "sent_month", F.trunc("sent_at", "month")
    )

    baseline_counts_df = stage_to_parquet(_bin_counts(baseline_df, deciles, "before"))
    baseline_totals_df = baseline_counts_df.groupBy("column_name").agg(
        F.sum("before").alias("n_history"),
        F.count("*").alias("old_bins"),
        F.expr("sum((before + 0.5D) * ln(2 * before + 1)) AS old_a"),
        F.expr("sum(0.5D * ln(2 * before + 1)) AS old_b"),
    )
    monthly_counts_df = _bin_counts(incoming_df, deciles, "now", "sent_month")
    joined_df = join_on(
        monthly_counts_df, baseline_counts_df, ["column_name", "bin"], "left"
    )
    monthly_totals_df = (
        joined_df.selectExpr("*", "ifnull(before, 0) + 0.5D AS a", "now + 0.5D AS b")
        .groupBy("sent_month", "column_name")
        .agg(
            F.sum("now").alias("n_messages"),
            F.expr("count_if(before IS NULL) AS new_bins"),
            F.expr("sum(-a * ln(2 * b)) AS more_a"),
            F.expr("sum(b * ln(a / b) - 0.5D * ln(2 * a)) AS more_b"),
        )
    )
    baseline_term = "(old_a + more_a) / (n_history + n_bins / 2)"
    monthly_term = "(old_b + more_b) / (n_messages + n_bins / 2)"
    output_columns = ("sent_month", "column_name", "n_history", "n_messages", "n_bins")
    return (
        look_up(
            monthly_totals_df, stage_to_parquet(baseline_totals_df), ["column_name"]
        )
        .withColumn("n_bins", F.expr("old_bins + new_bins"))
        .selectExpr(
            *output_columns, f"greatest({baseline_term} - {monthly_term}, 0) AS psi"
        )
    )


def _bin_counts(
    df: DataFrame, edges: dict[str, list[float]], count_col: str, *keys: str
) -> DataFrame:
    bins = {name: F.col(name) for name in TEXT_COLUMNS}
    for name in MEASURES:
        bin_index = sum(
            ((F.col(name) > edge).cast("int") for edge in edges[name]), F.lit(0)
        )
        bins[name] = F.when(F.col(name).isNotNull(), bin_index.cast("string"))
    binned_df = df.select(*keys, stack(bins, "column_name", "bin"))
    return binned_df.groupBy(*binned_df.columns).agg(F.count("*").alias(count_col))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift of each monitored feed column against the main export."""
    return monthly_drift(
        dataset.admissions(spark, data_dir), dataset.feed(spark, data_dir)
    )
