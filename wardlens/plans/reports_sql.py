"""DuckDB SQL for the batch reports' main table and outlier points."""

from wardlens.plans.cleaning_sql import CLEAN_BASIC, CLEAN_RECENT, CLEAN_SIGNED
from wardlens.plans.grouped_tables_sql import union_tables_sql
from wardlens.plans.profile_sql import STAYS_WITH_FENCES, SUMMARY, missing


def _build_report_sql(clean_sql: str, *condition_tables: str) -> str:
    common_tables = (
        "stay_by_age_gender",
        "readmission_by_hospital",
        "count_by_blood_type",
    )
    return f"""
    WITH clean AS (SELECT *, 0 AS filter_id FROM ({clean_sql}))
    {union_tables_sql(*common_tables, "billing_by_insurer", *condition_tables)}
    UNION ALL SELECT 'missing', column_name, NULL, n_missing FROM ({missing()})
    UNION ALL SELECT 'summary', split_part(figure, '_', 1),
                     nullif(regexp_extract(figure, '_(.*)', 1), ''), value
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ({SUMMARY}))
         UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(*)))"""


_MAIN_TABLES = (
    "stay_by_condition_days",
    "readmission_by_condition",
    "mortality_by_condition",
)

ADMISSIONS_REPORT = _build_report_sql(CLEAN_BASIC, *_MAIN_TABLES)
SIGNED_BILLING_REPORT = _build_report_sql(CLEAN_SIGNED, *_MAIN_TABLES)
RECENT_ADMISSIONS_REPORT = _build_report_sql(
    CLEAN_RECENT, "stay_by_condition", "survival_by_condition"
)


def _build_outlier_points_sql(report_name: str, clean_sql: str) -> str:
    return f"""(
    WITH clean AS (SELECT *, 0 AS filter_id FROM ({clean_sql}))
    SELECT '{report_name}' AS report, medical_condition, length_of_stay,
           if(length_of_stay < q1, 'low', 'high') AS side, count(*) AS n
    FROM ({STAYS_WITH_FENCES}) WHERE NOT inside GROUP BY ALL)"""


REPORT_OUTLIER_POINTS = f"""{_build_outlier_points_sql("admissions_report", CLEAN_BASIC)}
UNION ALL {_build_outlier_points_sql("signed_billing_report", CLEAN_SIGNED)}
UNION ALL {_build_outlier_points_sql("recent_admissions_report", CLEAN_RECENT)}"""
