"""DuckDB queries for patient outcomes by condition and treatment."""

from wardlens.plans.cleaning_sql import (
    CLEAN_DISPLAY,
    DEDUP_ADMISSION_KEY,
    RATES,
    SURVIVORS,
)


def scorecard(cleaned_sql: str) -> str:
    """Build the condition scorecard query over the ``cleaned_sql`` subquery."""
    return f"""
    SELECT medical_condition, count(*) AS n, avg(length_of_stay) AS avg_stay, {RATES},
           {SURVIVORS} AS survivors
    FROM ({cleaned_sql}) GROUP BY medical_condition"""


CONDITION_SCORECARD = scorecard(CLEAN_DISPLAY)

TREATMENT_OUTCOMES = f"""
WITH cells AS (
    SELECT medical_condition, treatment, count(*) AS n,
           count(*) FILTER (test_results = 'Normal') AS k
    FROM ({DEDUP_ADMISSION_KEY})
    WHERE medical_condition IS NOT NULL AND treatment IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT medical_condition, treatment, n, k / n AS success_rate,
           coalesce(sum(n) OVER rest, 0)::BIGINT AS n_other,
           sum(k) OVER rest / sum(n) OVER rest AS other_success_rate,
           (k + sum(k) OVER rest) / (n + sum(n) OVER rest) AS p
    FROM cells
    WINDOW rest AS (PARTITION BY medical_condition
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT * EXCLUDE (p), CASE WHEN p > 0 AND p < 1
    THEN (success_rate - other_success_rate) / sqrt(p * (1 - p) * (1 / n + 1 / n_other))
    END AS z_score
FROM compared"""

SURVIVAL_CURVES = f"""
WITH days AS (
    SELECT medical_condition, length_of_stay AS stay_day, count(*) AS n,
           count(*) FILTER (survived = 'No') AS n_died
    FROM ({CLEAN_DISPLAY})
    WHERE medical_condition IS NOT NULL AND length_of_stay >= 0 AND survived IN ('Yes', 'No')
    GROUP BY ALL),
risks AS (
    SELECT *, (SELECT sum(later.n)::BIGINT FROM days later
               WHERE later.medical_condition = days.medical_condition
                 AND later.stay_day >= days.stay_day) AS n_at_risk
    FROM days)
SELECT medical_condition, stay_day, n_at_risk, n_died, n - n_died AS n_left_alive, survival,
       nullif(survival, 0) * sqrt(spread) AS std_error
FROM (SELECT *, product(1 - n_died / n_at_risk) OVER so_far AS survival,
             sum(n_died / nullif(n_at_risk * (n_at_risk - n_died), 0)) OVER so_far AS spread
      FROM risks WINDOW so_far AS (PARTITION BY medical_condition ORDER BY stay_day))"""
