"""DuckDB queries for the expected record stream outputs after the entire feed is processed."""

from wardlens.plans.cleaning_sql import (
    KEY_COLUMNS_SQL,
    RECORD_COLUMNS_SQL,
    clean_rows_sql,
    first_per_key,
)
from wardlens.plans.corrections_sql import MESSAGES, NEWEST_FIRST
from wardlens.plans.profile_sql import STAY_BOX_STATS

STREAM_CLEAN_INGEST = (
    f"SELECT * EXCLUDE (received_at) FROM ({clean_rows_sql(MESSAGES)})"
)

STREAM_CURRENT_ADMISSIONS = f"""
SELECT message_id, sent_at, {RECORD_COLUMNS_SQL}, count(*) OVER (PARTITION BY {KEY_COLUMNS_SQL}) AS n_messages,
       min(sent_at) OVER (PARTITION BY {KEY_COLUMNS_SQL}) AS first_sent_at
{first_per_key(f"({MESSAGES})", NEWEST_FIRST)}"""

STREAM_STAY_ALERTS = f"""
SELECT message_id, hospital, medical_condition, length_of_stay,
       q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi
FROM ({STREAM_CLEAN_INGEST}) JOIN ({STAY_BOX_STATS}) USING (medical_condition)
WHERE length_of_stay < fence_lo OR length_of_stay > fence_hi"""
