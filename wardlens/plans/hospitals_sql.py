"""DuckDB queries for the hospital comparisons."""

from wardlens.plans.cleaning_sql import (
    CLEAN_DISPLAY,
    DEDUP_ADMISSION_KEY,
    MEAN_BILL,
    RATES,
)

HOSPITAL_SCORECARD = f"""
SELECT CASE grouping(hospital, doctor) WHEN 0 THEN 'doctor' WHEN 1 THEN 'hospital' ELSE 'all' END
           AS grain,
       hospital, doctor, count(*) AS n, avg(length_of_stay) AS avg_stay,
       median(length_of_stay::DOUBLE) AS median_stay, {MEAN_BILL} AS avg_billing, {RATES}
FROM ({CLEAN_DISPLAY}) GROUP BY ROLLUP (hospital, doctor)"""

HOSPITAL_READMISSION_RANKING = f"""
WITH cells AS (
    SELECT medical_condition, hospital, count(*) AS n, count(*) FILTER (readmission = 'Yes') AS k,
           sum(k) OVER (PARTITION BY medical_condition)
               / sum(n) OVER (PARTITION BY medical_condition) AS condition_rate
    FROM ({DEDUP_ADMISSION_KEY})
    WHERE hospital IS NOT NULL AND medical_condition IS NOT NULL GROUP BY 1, 2)
SELECT medical_condition,
       (row_number() OVER (PARTITION BY medical_condition ORDER BY k / n DESC, n DESC, hospital)
       )::INTEGER AS position,
       hospital, n, k / n AS readmission_rate, condition_rate
FROM cells WHERE n >= 10 QUALIFY position <= 10"""

RISK_ADJUSTED_OUTCOMES = f"""
WITH rated AS (
    SELECT hospital, if(survived = 'No', 1, 0) AS died, if(readmission = 'Yes', 1, 0) AS came_back,
           avg(died) OVER stratum AS death_rate, avg(came_back) OVER stratum AS return_rate
    FROM ({DEDUP_ADMISSION_KEY})
    WINDOW stratum AS (PARTITION BY medical_condition, gender, floor(age / 10)))
SELECT hospital, count(*) AS n, sum(died)::BIGINT AS deaths, sum(death_rate) AS expected_deaths,
       deaths / nullif(expected_deaths, 0) AS mortality_ratio,
       sum(came_back)::BIGINT AS readmissions, sum(return_rate) AS expected_readmissions,
       readmissions / nullif(expected_readmissions, 0) AS readmission_ratio
FROM rated GROUP BY hospital"""

HOSPITAL_PEAK_CENSUS = f"""
WITH beds AS (
    SELECT hospital, date_of_admission, unnest(range(length_of_stay))::INTEGER AS nights_in
    FROM ({CLEAN_DISPLAY}) WHERE hospital IS NOT NULL AND length_of_stay > 0),
nights AS (
    SELECT hospital, date_of_admission + nights_in AS night, count(*) AS census,
           count(*) FILTER (nights_in = 0) AS arrivals
    FROM beds GROUP BY ALL)
SELECT hospital, sum(arrivals)::BIGINT AS n_stays, sum(census)::BIGINT AS bed_nights,
       count(*) AS occupied_nights, max(census) AS peak_census,
       first(night ORDER BY census DESC, night) AS peak_date
FROM nights GROUP BY hospital"""
