"""DuckDB SQL for the grouped report tables."""

from wardlens.plans.cleaning_sql import (
    CLEAN_BASIC,
    CLEAN_DISPLAY,
    MEAN_BILL,
    MORTALITY_RATE,
    READMISSION_RATE,
    SURVIVAL_RATE,
    round_half_up,
)

_MEAN_STAY = "sum(length_of_stay) / count(length_of_stay)"
_TABLES = {
    "stay_by_age_gender": ("age, gender", round_half_up(_MEAN_STAY)),
    "stay_by_condition": ("medical_condition", round_half_up(_MEAN_STAY)),
    "stay_by_condition_days": ("medical_condition", round_half_up(_MEAN_STAY, 0)),
    "billing_by_insurer": ("insurance_provider", round_half_up(MEAN_BILL)),
    "readmission_by_hospital": ("hospital", round_half_up(READMISSION_RATE)),
    "readmission_by_condition": ("medical_condition", round_half_up(READMISSION_RATE)),
    "mortality_by_condition": ("medical_condition", round_half_up(MORTALITY_RATE)),
    "survival_by_condition": ("medical_condition", round_half_up(SURVIVAL_RATE)),
    "count_by_blood_type": ("blood_type", "count(*)"),
}


def union_tables_sql(*names: str) -> str:
    """Build a UNION ALL of the named reports over ``clean``, as report, key1, key2 and value."""
    queries = []
    for name in names:
        keys, metric_sql = _TABLES[name]
        key1, key2, *_ = *keys.split(", "), "NULL"
        queries.append(
            f"""SELECT '{name}' AS report, {key1}::VARCHAR AS key1, {key2}::VARCHAR AS key2,
                       ({metric_sql})::DOUBLE AS value FROM clean GROUP BY {keys}"""
        )
    return " UNION ALL ".join(queries)


def _single_table_sql(name: str, alias: str) -> str:
    keys, metric_sql = _TABLES[name]
    return (
        f'SELECT {keys}, {metric_sql} AS "{alias}" FROM ({CLEAN_BASIC}) GROUP BY {keys}'
    )


GROUPED_REPORT = f"WITH clean AS ({CLEAN_DISPLAY}) {union_tables_sql(*_TABLES)}"

STAY_BY_AGE_GENDER = _single_table_sql("stay_by_age_gender", "Average_Length_of_Stay")
STAY_BY_CONDITION = _single_table_sql("stay_by_condition", "Average_Length_of_Stay")
STAY_BY_CONDITION_DAYS = _single_table_sql(
    "stay_by_condition_days", "Average_Length_of_Stay"
)
BILLING_BY_INSURER = _single_table_sql("billing_by_insurer", "Average_Billing_Amount")
READMISSION_BY_HOSPITAL = _single_table_sql(
    "readmission_by_hospital", "Readmission_Rate"
)
READMISSION_BY_CONDITION = _single_table_sql(
    "readmission_by_condition", "Readmission_Rate"
)
MORTALITY_BY_CONDITION = _single_table_sql("mortality_by_condition", "Mortality_Rate")
SURVIVAL_BY_CONDITION = _single_table_sql("survival_by_condition", "Survival_Rate")
COUNT_BY_BLOOD_TYPE = _single_table_sql("count_by_blood_type", "count")

RESULT_HEAD = f"""
SELECT (row_number() OVER (ORDER BY hospital NULLS FIRST))::INTEGER AS position, *
FROM ({_single_table_sql("readmission_by_hospital", "readmission_rate")}) QUALIFY position <= 20"""
