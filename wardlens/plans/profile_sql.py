"""DuckDB queries for the exact statistics and distributions.

The shared SQL fragments read from a ``clean`` relation whose ``filter_id`` identifies the cohort.
"""

from collections.abc import Sequence

from wardlens.plans.cleaning_sql import CLEAN_BASIC, MEAN_BILL, round_half_up
from wardlens.schema import MEASURES, NUMERIC_COLUMNS


def _unpivot_sql(columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT filter_id, '{name}' AS column_name, {name}::DOUBLE AS v FROM clean"
        for name in columns
    )


def missing(cohort_expr: str = "0") -> str:
    """Build a query for each column's null count, per cohort or over all rows by default."""
    return f"""
    SELECT filter_id, column_name, n - filled AS n_missing
    FROM (UNPIVOT (SELECT {cohort_expr} AS filter_id, count(*) AS n,
                          count(COLUMNS(* EXCLUDE (filter_id)))
                   FROM clean GROUP BY ALL)
          ON COLUMNS(* EXCLUDE (filter_id, n)) INTO NAME column_name VALUE filled)"""


def statistics(cohort_expr: str = "0") -> str:
    """Build a query for each numeric column's statistics, per cohort or over all rows by default."""
    return " UNION ALL ".join(
        f"""
        SELECT {cohort_expr} AS filter_id, '{name}' AS column_name, count(v) AS n, avg(v) AS mean,
               stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
               quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
        FROM (SELECT filter_id, {name}::DOUBLE AS v FROM clean) GROUP BY ALL"""
        for name in NUMERIC_COLUMNS
    )


SUMMARY = f"""
SELECT count(*) AS "count", {round_half_up("sum(age) / count(age)")} AS mean_age,
       {round_half_up("sum(length_of_stay) / count(length_of_stay)")} AS mean_length_of_stay,
       {round_half_up(MEAN_BILL)} AS mean_billing_amount, {round_half_up("stddev_samp(age)")} AS stddev_age,
       {round_half_up("stddev_samp(length_of_stay)")} AS stddev_length_of_stay,
       {round_half_up("stddev_samp(billing_amount)")} AS stddev_billing_amount
FROM clean"""

HISTOGRAMS = f"""
WITH cents AS (
    SELECT filter_id, column_name, round(v * 100)::BIGINT AS c
    FROM ({_unpivot_sql(MEASURES)}) WHERE v IS NOT NULL),
ranges AS (
    SELECT filter_id, column_name, min(c) - if(min(c) = max(c), 50, 0) AS low,
           max(c) + if(min(c) = max(c), 50, 0) AS high
    FROM cents GROUP BY ALL),
bins AS (
    SELECT *, 30 * low + bin * (high - low) AS lower_edge, lower_edge + high - low AS upper_edge
    FROM (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges))
SELECT filter_id, column_name, bin, lower_edge / 3000 AS lo, upper_edge / 3000 AS hi,
       count(*) FILTER (30 * c >= lower_edge AND (30 * c < upper_edge OR bin = 29)) AS n
FROM bins JOIN cents USING (filter_id, column_name) GROUP BY ALL"""

DENSITIES = f"""
WITH observed AS (FROM ({_unpivot_sql(MEASURES)}) WHERE v IS NOT NULL),
curves AS (
    SELECT filter_id, column_name, count(*) AS n, min(v) AS low, max(v) AS high,
           stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM observed GROUP BY ALL HAVING min(v) < max(v)),
grid AS (
    SELECT *, low + (high - low) * i / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS i FROM curves)),
heights AS (
    SELECT filter_id, column_name, i, x, n * (high - low) / 30 AS to_counts,
           avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN observed USING (filter_id, column_name) GROUP BY ALL)
SELECT filter_id, column_name, i, x, if(height < 1e-30, 0, height) AS density,
       density * to_counts AS scaled
FROM heights"""

STAYS_WITH_FENCES = """
SELECT *, length_of_stay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
FROM (SELECT *, quantile_cont(length_of_stay::DOUBLE, 0.25) OVER box AS q1,
             quantile_cont(length_of_stay::DOUBLE, 0.5) OVER box AS median,
             quantile_cont(length_of_stay::DOUBLE, 0.75) OVER box AS q3
      FROM clean WHERE length_of_stay IS NOT NULL AND medical_condition IS NOT NULL
      WINDOW box AS (PARTITION BY filter_id, medical_condition))"""

BOX_STATS = f"""
SELECT filter_id, medical_condition, count(*) AS n, q1, median, q3,
       least(q1, min(length_of_stay) FILTER (inside)) AS whisker_lo,
       greatest(q3, max(length_of_stay) FILTER (inside)) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM ({STAYS_WITH_FENCES}) GROUP BY filter_id, medical_condition, q1, median, q3"""

_FULL_EXPORT_CTE = f"WITH clean AS (SELECT *, 0 AS filter_id FROM ({CLEAN_BASIC}))"


def _full_export_query(query: str) -> str:
    return f"{_FULL_EXPORT_CTE} SELECT * EXCLUDE (filter_id) FROM ({query})"


SUMMARY_STATS = f"{_FULL_EXPORT_CTE} {SUMMARY}"
NULL_COUNTS = _full_export_query(missing())
DESCRIBE_NUMERIC = _full_export_query(statistics())
HISTOGRAM = _full_export_query(HISTOGRAMS)
KDE_CURVE = _full_export_query(DENSITIES)
STAY_BOX_STATS = _full_export_query(BOX_STATS)
STAY_OUTLIERS = _full_export_query(
    f"SELECT * EXCLUDE (q1, median, q3, inside) FROM ({STAYS_WITH_FENCES}) WHERE NOT inside"
)

MEASURE_CORRELATIONS = f"""{_FULL_EXPORT_CTE},
points AS (
    SELECT 'age' AS column_a, 'billing_amount' AS column_b, age::DOUBLE AS a, billing_amount AS b
    FROM clean
    UNION ALL SELECT 'age', 'length_of_stay', age, length_of_stay FROM clean
    UNION ALL SELECT 'billing_amount', 'length_of_stay', billing_amount, length_of_stay FROM clean),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY column_a, column_b ORDER BY a)
            + (count(*) OVER (PARTITION BY column_a, column_b, a) - 1) / 2 AS rank_a,
        rank() OVER (PARTITION BY column_a, column_b ORDER BY b)
            + (count(*) OVER (PARTITION BY column_a, column_b, b) - 1) / 2 AS rank_b
    FROM points WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT column_a, column_b, count(a) AS n,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS pearson,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(rank_a, rank_b) END AS spearman
FROM (VALUES ('age', 'billing_amount'), ('age', 'length_of_stay'),
             ('billing_amount', 'length_of_stay')) AS pairs (column_a, column_b)
LEFT JOIN ranked USING (column_a, column_b)
GROUP BY ALL"""
