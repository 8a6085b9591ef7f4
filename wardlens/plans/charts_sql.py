"""DuckDB SQL for the chart queries."""

from wardlens.plans.cleaning_sql import (
    CLEAN_BASIC,
    CLEAN_SIGNED,
    DEDUP_EXACT,
    MEAN_BILL,
    MORTALITY_RATE,
    READMISSION_RATE,
    SUCCESS_RATE,
    SURVIVORS,
    round_half_up,
)


def _bar_chart_sql(agg_expr: str, key: str = "medical_condition") -> str:
    return f"SELECT {key}, {agg_expr} FROM ({CLEAN_BASIC}) WHERE {key} IS NOT NULL GROUP BY {key}"


CHART_STAY_BY_CONDITION = _bar_chart_sql("avg(length_of_stay) AS avg_stay")
CHART_STAY_BY_GENDER = _bar_chart_sql("avg(length_of_stay) AS avg_stay", "gender")
CHART_BILLING_BY_INSURER = _bar_chart_sql(
    f"{MEAN_BILL} AS avg_billing", "insurance_provider"
)
CHART_TREATMENT_SUCCESS = _bar_chart_sql(f"{SUCCESS_RATE} AS success_rate")
CHART_READMISSION = _bar_chart_sql(f"{READMISSION_RATE} AS readmission_rate")
CHART_MORTALITY = _bar_chart_sql(f"{MORTALITY_RATE} AS mortality_rate")
CHART_SURVIVOR_COUNT = _bar_chart_sql(f"{SURVIVORS} AS survivors")

CONDITION_FREQUENCY = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, medical_condition))::INTEGER AS position,
       medical_condition, count(*) AS n
FROM ({DEDUP_EXACT}) WHERE medical_condition IS NOT NULL GROUP BY medical_condition"""

CONDITION_SHARE = f"""
SELECT *, {round_half_up("100 * n / sum(n) OVER ()", 1)} AS pct FROM ({CONDITION_FREQUENCY})"""

STAY_DAILY_TREND = f"""
SELECT date_of_admission::TIMESTAMP AS admission_day, medical_condition,
       avg(length_of_stay) AS avg_stay
FROM ({CLEAN_BASIC})
WHERE date_of_admission IS NOT NULL AND medical_condition IS NOT NULL GROUP BY 1, 2"""

STAY_TREND_STEPS = f"""
SELECT medical_condition, date_of_admission AS valid_from,
       lead(date_of_admission) OVER (PARTITION BY medical_condition ORDER BY date_of_admission)
           AS valid_to,
       avg(length_of_stay) AS avg_stay
FROM ({CLEAN_SIGNED})
WHERE length_of_stay IS NOT NULL AND medical_condition IS NOT NULL GROUP BY 1, 2"""

STAY_ROLLING_TREND = f"""
SELECT DISTINCT medical_condition, date_of_admission AS admission_date,
       count(*) OVER (PARTITION BY medical_condition, date_of_admission) AS n,
       count(*) OVER month AS n_30d,
       sum(length_of_stay) OVER month / count(*) OVER month AS avg_stay_30d
FROM ({CLEAN_BASIC}) WHERE length_of_stay IS NOT NULL AND medical_condition IS NOT NULL
WINDOW month AS (PARTITION BY medical_condition ORDER BY date_of_admission
                 RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""
