"""DuckDB queries for the expected monitor outputs after the entire feed is processed."""

from wardlens.plans.cleaning_sql import (
    ADMITTED,
    DISCHARGED,
    MORTALITY_RATE,
    READMISSION_RATE,
    clean_rows_sql,
)
from wardlens.plans.corrections_sql import MESSAGES
from wardlens.plans.dashboards_sql import IN_FACILITY_COHORT, IN_OUTCOME_COHORT
from wardlens.plans.outcomes_sql import scorecard
from wardlens.streaming.records_sql import (
    STREAM_CLEAN_INGEST,
    STREAM_CURRENT_ADMISSIONS,
)

STREAM_CONDITION_SCORECARD = scorecard(clean_rows_sql(STREAM_CURRENT_ADMISSIONS))

STREAM_DAILY_TREND = f"""
SELECT date_of_admission AS admission_date, medical_condition, count(*) AS n,
       avg(length_of_stay) AS avg_stay
FROM ({clean_rows_sql(STREAM_CURRENT_ADMISSIONS)})
WHERE date_of_admission IS NOT NULL AND medical_condition IS NOT NULL GROUP BY 1, 2"""

STREAM_READMISSION_WINDOWS = f"""
SELECT time_bucket(INTERVAL 7 DAYS, sent_at, TIMESTAMP '1970-01-01') - to_weeks(weeks_back)
           AS window_start,
       window_start + INTERVAL 28 DAYS AS window_end, hospital, count(*) AS n,
       {READMISSION_RATE} AS readmission_rate, {MORTALITY_RATE} AS mortality_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM ({MESSAGES}))
GROUP BY window_start, hospital"""

STREAM_FEED_QUALITY = f"""
SELECT received_at::DATE AS received_date, count(*) AS n_deliveries,
       count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (received_at > sent_at + INTERVAL 24 HOURS) AS n_late,
       count(DISTINCT message_id) FILTER (stay IS NULL) AS n_missing_stay,
       count(DISTINCT message_id) FILTER (stay < 0) AS n_negative_stay,
       count(DISTINCT message_id) FILTER (billing_amount IS NULL OR NOT isfinite(billing_amount))
           AS n_missing_bill,
       count(DISTINCT message_id) FILTER (isfinite(billing_amount) AND billing_amount < 0)
           AS n_negative_bill
FROM (SELECT *, {DISCHARGED} - {ADMITTED} AS stay FROM admission_feed) GROUP BY 1"""

STREAM_FILTER_COUNTS = f"""
SELECT filter_id, count(message_id) AS n, avg(length_of_stay) AS avg_stay,
       max(sent_at) AS last_sent_at
FROM saved_filters LEFT JOIN ({STREAM_CLEAN_INGEST})
  ON ({IN_FACILITY_COHORT}) OR ({IN_OUTCOME_COHORT})
WHERE dashboard IN ('facility', 'outcome') GROUP BY filter_id"""
