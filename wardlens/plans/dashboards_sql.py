"""DuckDB SQL for the dashboard queries."""

from wardlens.plans.cleaning_sql import (
    CENTS,
    CLEAN_DISPLAY,
    CLEAN_FULL,
    MEAN_BILL,
    MORTALITY_RATE,
    READMISSION_RATE,
    SUCCESS_RATE,
    SURVIVORS,
    round_half_up,
)
from wardlens.plans.profile_sql import (
    BOX_STATS,
    DENSITIES,
    HISTOGRAMS,
    missing,
    statistics,
)


def _selection_predicate(column: str, values_column: str) -> str:
    matches = f"list_filter({values_column}, lambda v: v IS NOT DISTINCT FROM {column})"
    return f"({values_column} IS NULL OR len({matches}) > 0)"


IN_FACILITY_COHORT = f"""dashboard = 'facility'
    AND {_selection_predicate("hospital", "hospitals")} AND {_selection_predicate("treatment", "treatments")}"""
IN_OUTCOME_COHORT = f"""dashboard = 'outcome' AND {_selection_predicate("medical_condition", "conditions")}
    AND {_selection_predicate("readmission", "readmissions")} AND {_selection_predicate("survived", "survivals")}"""

_SAVED_FACILITY = f"""
SELECT r.*, filter_id FROM ({CLEAN_DISPLAY}) r JOIN saved_filters ON {IN_FACILITY_COHORT}"""
_SAVED_OUTCOME = f"""
SELECT r.*, filter_id FROM ({CLEAN_FULL}) r JOIN saved_filters ON {IN_OUTCOME_COHORT}"""

COHORT_FACILITY = f"""
SELECT * FROM ({CLEAN_DISPLAY})
WHERE (hospital IN ('Ambrumhollow General Hospital', 'Arvarwick Clinic') OR hospital IS NULL)
  AND treatment IN ('Surgery', 'Therapy')"""

_CHRONIC = f"""
SELECT * FROM ({CLEAN_FULL})
WHERE (medical_condition IN ('Cancer', 'Diabetes', 'Heart Failure') OR medical_condition IS NULL)
  AND (readmission = 'Yes' OR readmission IS NULL) AND survived = 'Yes'"""

COHORT_OUTCOME = f"""
SELECT * REPLACE (date_of_admission::TIMESTAMP AS date_of_admission) FROM ({_CHRONIC})"""


def _panel_sql(name: str, query: str, key1: str, key2: str = "") -> str:
    key_columns = ", ".join(filter(None, ("filter_id", key1, key2)))
    return f"""
    SELECT filter_id, '{name}' AS panel, key1, key2, metric, value
    FROM (SELECT filter_id, {key1}::VARCHAR AS key1, {key2 or "NULL"}::VARCHAR AS key2,
                 COLUMNS(* EXCLUDE ({key_columns}))::DOUBLE FROM ({query}))
         UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (filter_id, key1, key2))))"""


def _grouped_panel_sql(name: str, key: str, metrics_sql: str) -> str:
    grouping_sql = f"FROM clean WHERE {key} IS NOT NULL GROUP BY filter_id, {key}"
    return _panel_sql(
        name, f"SELECT filter_id, {key}, {metrics_sql} {grouping_sql}", key
    )


def _union_panels(clean_sql: str, columns: str, *queries: str) -> str:
    return f"WITH clean AS ({clean_sql}) SELECT {columns} FROM ({' UNION ALL '.join(queries)})"


_AVG_STAY = "avg(length_of_stay) AS avg_stay"
_OUTCOME_METRICS = (
    f"{_AVG_STAY}, {SUCCESS_RATE} AS success_rate, {SURVIVORS} AS survivors"
)
_RISK_METRICS = (
    f"{READMISSION_RATE} AS readmission_rate, {MORTALITY_RATE} AS mortality_rate"
)
_SHARE_METRICS = f"""count(*) AS n,
    {round_half_up("100 * count(*) / sum(count(*)) OVER (PARTITION BY filter_id)", 1)} AS pct"""
_STAY_STEPS = f"""
SELECT filter_id, medical_condition, date_of_admission, {_AVG_STAY}
FROM clean WHERE medical_condition IS NOT NULL AND length_of_stay IS NOT NULL GROUP BY ALL"""

_STAY_BOX_PANEL = _panel_sql(
    "stay_boxes", f"SELECT * EXCLUDE (n) FROM ({BOX_STATS})", "medical_condition"
)
_FACILITY_PANEL_QUERIES = (
    _grouped_panel_sql("condition_outcomes", "medical_condition", _OUTCOME_METRICS),
    _grouped_panel_sql(
        "billing_by_insurer", "insurance_provider", f"{MEAN_BILL} AS avg_billing"
    ),
    _STAY_BOX_PANEL,
)

FACILITY_DASHBOARD = _union_panels(
    _SAVED_FACILITY, "filter_id, metric, key1 AS label, value", *_FACILITY_PANEL_QUERIES
)

FACILITY_PANELS = _union_panels(
    f"SELECT *, 0 AS filter_id FROM ({COHORT_FACILITY})",
    "* EXCLUDE (filter_id)",
    *_FACILITY_PANEL_QUERIES,
)

_OUTCOME_PANEL_QUERIES = (
    _grouped_panel_sql(
        "condition",
        "medical_condition",
        f"{_SHARE_METRICS}, {_OUTCOME_METRICS}, {_RISK_METRICS}",
    ),
    _grouped_panel_sql("gender", "gender", _AVG_STAY),
    _panel_sql("missing", missing("filter_id"), "column_name"),
    _panel_sql("describe", statistics("filter_id"), "column_name"),
)

OUTCOME_DASHBOARD = _union_panels(
    _SAVED_OUTCOME,
    "filter_id, panel, key1 AS label, metric, value",
    *_OUTCOME_PANEL_QUERIES,
)

_FACILITY_CHOICES = f"""
FROM ({CLEAN_DISPLAY}), (VALUES (1), (2)) choices (filter_id)
WHERE filter_id = 1 OR (hospital = 'Ambrumhollow General Hospital' OR hospital IS NULL)
  AND treatment IN ('Surgery', 'Intensive Care')"""
_OUTCOME_CHOICES = f"""
FROM ({CLEAN_FULL}), (VALUES (3), (4)) choices (filter_id)
WHERE filter_id = 3 OR (medical_condition IN ('Cancer', 'Stroke') OR medical_condition IS NULL)
  AND readmission = 'Yes'"""
_SESSION_COLUMNS_TEMPLATE = (
    "filter_id AS choice, {} AS panel, key1 AS label, metric, value"
)
_FACILITY_SECTION = "if(metric = 'avg_billing', 'insurer', 'condition')"

DASHBOARD_SESSION = f"""
({_union_panels(_FACILITY_CHOICES, _SESSION_COLUMNS_TEMPLATE.format(_FACILITY_SECTION), *_FACILITY_PANEL_QUERIES)})
UNION ALL ({_union_panels(_OUTCOME_CHOICES, _SESSION_COLUMNS_TEMPLATE.format("panel"), *_OUTCOME_PANEL_QUERIES)})"""

OUTCOME_PANELS = _union_panels(
    f"SELECT *, 0 AS filter_id FROM ({_CHRONIC})",
    "* EXCLUDE (filter_id)",
    _grouped_panel_sql("condition_shares", "medical_condition", _SHARE_METRICS),
    _grouped_panel_sql(
        "condition_outcomes",
        "medical_condition",
        f"{_OUTCOME_METRICS}, {_RISK_METRICS}",
    ),
    _grouped_panel_sql("stay_by_gender", "gender", _AVG_STAY),
    _panel_sql("missing", missing(), "column_name"),
    _panel_sql("statistics", statistics(), "column_name"),
    _panel_sql("histograms", HISTOGRAMS, "column_name", "bin"),
    _panel_sql("densities", DENSITIES, "column_name", "i"),
    _panel_sql("stay_steps", _STAY_STEPS, "medical_condition", "date_of_admission"),
    _STAY_BOX_PANEL,
)

OUTCOME_CHARTS = {
    name: f"WITH clean AS ({_SAVED_OUTCOME}) SELECT * FROM ({query})"
    for name, query in [
        ("histograms", HISTOGRAMS),
        ("densities", DENSITIES),
        ("stay_boxes", BOX_STATS),
    ]
}
COHORT_HISTOGRAMS = OUTCOME_CHARTS["histograms"]

FACET_VALUES = f"""
WITH facility AS ({CLEAN_DISPLAY}), outcome AS ({CLEAN_FULL})
SELECT 'hospital' AS facet, hospital AS facet_value FROM facility
UNION SELECT 'treatment', treatment FROM facility
UNION SELECT 'medical_condition', medical_condition FROM outcome
UNION SELECT 'readmission', readmission FROM outcome
UNION SELECT 'survived', survived FROM outcome"""

OUTCOME_FILTER_CUBE = f"""
SELECT grouping(medical_condition) = 1 AS all_conditions,
       grouping(readmission) = 1 AS all_readmissions, grouping(survived) = 1 AS all_survivals,
       medical_condition, readmission, survived, count(*) AS n,
       count(*) FILTER (test_results = 'Normal') AS n_normal, count(length_of_stay) AS n_stays,
       sum(length_of_stay)::BIGINT AS total_stay, count(billing_amount) AS n_bills,
       sum({CENTS}) / 100 AS total_billing
FROM ({CLEAN_DISPLAY}) GROUP BY CUBE (medical_condition, readmission, survived) HAVING n > 0"""

SAVED_FILTER_TOTALS = f"""
SELECT filter_id, count(*) AS n, {SUCCESS_RATE} AS success_rate, {_AVG_STAY}, {MEAN_BILL} AS avg_billing
FROM ({CLEAN_DISPLAY}) JOIN saved_filters ON {IN_OUTCOME_COHORT} GROUP BY filter_id"""
