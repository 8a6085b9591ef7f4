"""DuckDB SQL for the data quality queries."""

from wardlens.plans.cleaning_sql import (
    ADMITTED,
    CLEAN_BASIC,
    CLEAN_DISPLAY,
    DEDUP_EXACT,
    DISCHARGED,
    KEY_COLUMNS_SQL,
    MEAN_BILL,
    READMISSION_RATE,
    clean_rows_sql,
    first_per_key,
)
from wardlens.schema import CATEGORIES

_DUPLICATE_COUNTS = "SELECT *, count(*) AS copies FROM admissions GROUP BY ALL"

QUARANTINE_ADMISSIONS = f"""
SELECT *, concat_ws(',',
    CASE WHEN age IS NULL THEN 'missing_age' END,
    CASE WHEN medical_condition IS NULL THEN 'missing_condition' END,
    CASE WHEN hospital IS NULL THEN 'missing_hospital' END,
    CASE WHEN {ADMITTED} IS NULL THEN 'bad_admission_date' END,
    CASE WHEN {DISCHARGED} IS NULL THEN 'bad_discharge_date' END,
    CASE WHEN {DISCHARGED} < {ADMITTED} THEN 'negative_stay' END,
    CASE WHEN billing_amount IS NULL OR NOT isfinite(billing_amount) THEN 'missing_bill' END,
    CASE WHEN isfinite(billing_amount) AND billing_amount < 0 THEN 'negative_bill' END,
    CASE WHEN coalesce(readmission, '') NOT IN ('Yes', 'No') THEN 'odd_readmission' END,
    CASE WHEN coalesce(survived, '') NOT IN ('Yes', 'No') THEN 'odd_survived' END) AS faults
FROM ({_DUPLICATE_COUNTS}) WHERE faults <> ''"""

DUPLICATE_AUDIT = f"""
SELECT hospital, sum(n_rows)::BIGINT AS n_raw, sum(versions)::BIGINT AS n_distinct,
       count(*) AS n_keys, count(*) FILTER (versions > 1) AS n_conflicting_keys,
       max(most) AS max_copies
FROM (SELECT hospital, sum(copies) AS n_rows, count(*) AS versions, max(copies) AS most
      FROM ({_DUPLICATE_COUNTS}) GROUP BY {KEY_COLUMNS_SQL})
GROUP BY hospital"""

ADMISSION_KEY_CONFLICTS = f"""
SELECT *, count(*) OVER (PARTITION BY {KEY_COLUMNS_SQL}) AS n_variants,
       (row_number() OVER (PARTITION BY {KEY_COLUMNS_SQL} ORDER BY age, readmission, survived, treatment)
       )::INTEGER AS variant_no
FROM ({_DUPLICATE_COUNTS}) QUALIFY n_variants > 1"""

RECONCILE_EXPORTS = f"""
WITH a AS (SELECT *, row({KEY_COLUMNS_SQL}) AS id, true AS here {first_per_key("admissions")}),
     e AS (SELECT *, row({KEY_COLUMNS_SQL}) AS id, true AS here
           {first_per_key("admissions_extract", "age, readmission, survived")})
SELECT coalesce(a.hospital, e.hospital) AS hospital,
       count(*) FILTER (e.here IS NULL) AS only_admissions,
       count(*) FILTER (a.here IS NULL) AS only_extract,
       count(*) FILTER (a.here AND e.here) AS in_both,
       count(*) FILTER (a.here AND e.here AND a.age IS DISTINCT FROM e.age) AS age_differs,
       count(*) FILTER (a.here AND e.here AND a.readmission IS DISTINCT FROM e.readmission)
           AS readmission_differs,
       count(*) FILTER (a.here AND e.here AND a.survived IS DISTINCT FROM e.survived)
           AS survived_differs
FROM a FULL JOIN e ON a.id IS NOT DISTINCT FROM e.id
GROUP BY 1"""

COMPARE_CLEANINGS = f"""
WITH signed AS ({clean_rows_sql(DEDUP_EXACT, floor=False)})
SELECT cleaning, medical_condition, count(*) AS n, avg(length_of_stay) AS avg_stay,
       {MEAN_BILL} AS avg_billing, {READMISSION_RATE} AS readmission_rate
FROM (SELECT 'basic' AS cleaning, * FROM ({CLEAN_BASIC})
      UNION ALL SELECT 'signed', * FROM signed
      UNION ALL SELECT 'recent', * FROM signed WHERE date_of_admission >= DATE '2022-01-01'
      UNION ALL SELECT 'keyed', * FROM ({CLEAN_DISPLAY}))
GROUP BY cleaning, medical_condition"""

MISSING_BY_HOSPITAL = f"""
WITH present AS (
    SELECT hospital, count(*) AS n, count(COLUMNS(* EXCLUDE (hospital)))
    FROM ({CLEAN_BASIC}) GROUP BY hospital)
SELECT hospital, column_name, n, n - filled AS n_missing, (n - filled) / n AS missing_share
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (hospital, n)) INTO NAME column_name VALUE filled)"""

SPELLING_VARIANTS = rf"""
SELECT column_name, spelling, count(*) AS n, first(spelling) OVER alike AS usual_spelling,
       max(count(*)) OVER alike AS n_usual
FROM (UNPIVOT ({DEDUP_EXACT}) ON {", ".join(CATEGORIES)} INTO NAME column_name VALUE spelling)
GROUP BY column_name, spelling
WINDOW alike AS (PARTITION BY column_name, regexp_replace(lower(spelling), '[\s\v\pZ]', '', 'g')
                 ORDER BY count(*) DESC, spelling)
QUALIFY spelling <> usual_spelling"""
