"""DuckDB SQL for the tables materialized from the exports."""

from wardlens.plans.cleaning_sql import (
    CENTS,
    CLEAN_DISPLAY,
    KEY_COLUMNS_SQL,
    RECORD_COLUMNS_SQL,
    first_per_key,
)

MATERIALIZE_CLEAN = f"""
SELECT year(date_of_admission)::INTEGER AS admission_year, count(*) AS n,
       min(date_of_admission) AS first_admission, max(date_of_admission) AS last_admission,
       sum(length_of_stay)::BIGINT AS total_stay, sum({CENTS}) / 100 AS total_billing
FROM ({CLEAN_DISPLAY}) GROUP BY 1"""

MERGE_EXPORTS = f"""
WITH exports AS (SELECT *, 1 AS side FROM admissions
                 UNION ALL BY NAME SELECT *, 2 AS side FROM admissions_extract)
SELECT {RECORD_COLUMNS_SQL},
       ['admissions', 'extract', 'both'][bit_or(side) OVER (PARTITION BY {KEY_COLUMNS_SQL})] AS found_in
{first_per_key("exports", "side, age, readmission, survived, treatment")}"""
