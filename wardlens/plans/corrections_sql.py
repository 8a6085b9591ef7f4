"""DuckDB SQL for the corrected tables, each fully recomputed from its input."""

from wardlens.plans.cleaning_sql import (
    KEY_COLUMNS_SQL,
    RECORD_COLUMNS_SQL,
    clean_rows_sql,
    first_per_key,
)

MESSAGES = "SELECT DISTINCT * FROM admission_feed"
NEWEST_FIRST = "sent_at DESC NULLS LAST, message_id DESC"

UPSERT_CORRECTIONS = f"""
WITH versions AS (SELECT * FROM admissions UNION ALL BY NAME SELECT * FROM admission_feed)
SELECT {RECORD_COLUMNS_SQL}, message_id, sent_at
{first_per_key("versions", f"{NEWEST_FIRST}, age, readmission, survived, treatment")}"""

ADMISSION_HISTORY = f"""
WITH openings AS (
    FROM ({MESSAGES})
    QUALIFY row(age, readmission, survived, treatment) IS DISTINCT FROM
        lag(row(age, readmission, survived, treatment))
        OVER (PARTITION BY {KEY_COLUMNS_SQL} ORDER BY sent_at, message_id))
SELECT message_id, {RECORD_COLUMNS_SQL}, (row_number() OVER in_order)::INTEGER AS version_no,
       sent_at AS valid_from, lead(sent_at) OVER in_order AS valid_to
FROM openings WINDOW in_order AS (PARTITION BY {KEY_COLUMNS_SQL} ORDER BY sent_at, message_id)"""

REFRESH_MONTHLY_OUTCOMES = f"""
SELECT date_trunc('month', date_of_admission)::DATE AS admission_month, medical_condition,
       count(*) AS n, count(*) FILTER (readmission = 'Yes') AS n_readmitted,
       count(*) FILTER (survived = 'No') AS n_died, avg(length_of_stay) AS avg_stay
FROM ({clean_rows_sql(UPSERT_CORRECTIONS)}) WHERE date_of_admission IS NOT NULL GROUP BY 1, 2"""
