"""DuckDB SQL for the return visit and care episode queries."""

from wardlens.plans.cleaning_sql import PARSE_DATES, clean_rows_sql

REPEAT_VISIT_READMISSIONS = f"""
WITH visits AS (
    SELECT trim(regexp_replace(lower(name), '[_ ]+', ' ', 'g'), ' ') AS patient, gender, blood_type,
           hospital, date_of_admission, discharge_date,
           count(*) FILTER (readmission = 'Yes') > 0 AS flagged
    FROM ({PARSE_DATES})
    WHERE name IS NOT NULL AND discharge_date >= date_of_admission GROUP BY ALL),
traced AS (
    SELECT hospital, flagged, EXISTS (
        FROM visits later
        WHERE later.patient = visit.patient AND later.gender IS NOT DISTINCT FROM visit.gender
          AND later.blood_type IS NOT DISTINCT FROM visit.blood_type
          AND later.date_of_admission > visit.date_of_admission
          AND later.date_of_admission - visit.discharge_date BETWEEN 0 AND 30) AS followed
    FROM visits visit)
SELECT hospital, count(*) AS n_visits, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (followed) AS n_followed, count(*) FILTER (flagged AND followed) AS n_both,
       n_followed / n_visits AS followed_rate
FROM traced GROUP BY hospital"""

CARE_EPISODES = f"""
WITH visits AS (
    SELECT trim(regexp_replace(lower(name), '[_ ]+', ' ', 'g'), ' ') AS patient_name, gender,
           blood_type, hospital, date_of_admission AS came, discharge_date AS went,
           max(billing_amount) AS bill, count(*) FILTER (survived = 'No') > 0 AS died
    FROM ({clean_rows_sql("FROM admissions", "name")}) WHERE length_of_stay >= 0 GROUP BY ALL),
marked AS (
    SELECT *, came - max(went) OVER (
        PARTITION BY patient_name, gender, blood_type ORDER BY came
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS gap
    FROM visits WHERE patient_name NOT IN ('', 'unknown patient')),
chained AS (
    SELECT *, max(if(gap <= 30, NULL, came))
        OVER (PARTITION BY patient_name, gender, blood_type ORDER BY came) AS first_admission
    FROM marked)
SELECT patient_name, gender, blood_type, first_admission, max(went) AS last_discharge,
       count(*) AS n_visits, count(DISTINCT hospital) AS n_hospitals,
       len(list_distinct(flatten(list(range(came - first_admission, went - first_admission)))))
           AS nights,
       sum(round(bill * 100)) / 100 AS total_billing, bool_or(died) AS died
FROM chained GROUP BY ALL"""
