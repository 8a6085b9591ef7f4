"""DuckDB SQL for the cleaning queries, plus fragments shared with the other SQL modules."""

from wardlens.schema import ADMISSION_KEY, RECORD_COLUMNS

KEY_COLUMNS_SQL = ", ".join(ADMISSION_KEY)
RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a month/day/year string as a date."""
    date_text = rf"regexp_extract({expr}, '^[\s\v]*(\d\d?/\d\d?/\d{{4}})(\D|$)', 1)"
    return f"if({date_text} LIKE '%/0000', NULL, try_strptime({date_text}, '%m/%d/%Y')::DATE)"


def round_half_up(expr: str, scale: int = 2) -> str:
    """Return SQL that rounds a double's decimal representation, with ties away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})::VARCHAR::DOUBLE"


def share(predicate: str) -> str:
    """Return SQL for the fraction of all rows in a group that satisfy the predicate."""
    return f"count(*) FILTER ({predicate}) / nullif(count(*), 0)"


def display_name(separator_pattern: str) -> str:
    """Return SQL that replaces each pattern match in ``name`` with a space and capitalizes each word."""
    words = f"string_split(regexp_replace(name, '{separator_pattern}', ' ', 'g'), ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"


def first_per_key(
    table: str, order_by: str = "age, readmission, survived, treatment"
) -> str:
    """Return SQL that selects the first row per admission key. DuckDB sorts nulls last."""
    return f"FROM {table} QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS_SQL} ORDER BY {order_by}) = 1"


ADMITTED = parse_date_sql("date_of_admission")
DISCHARGED = parse_date_sql("discharge_date")
ROUNDED_BILL = (
    f"CASE WHEN isfinite(billing_amount) THEN {round_half_up('billing_amount')} END"
)
CENTS = "round(billing_amount * 100)::BIGINT"
MEAN_BILL = f"sum({CENTS}) / (100 * count(billing_amount))"

READMISSION_RATE = share("readmission = 'Yes'")
MORTALITY_RATE = share("survived = 'No'")
SURVIVAL_RATE = share("survived = 'Yes'")
SUCCESS_RATE = share("test_results = 'Normal'")
SURVIVORS = "count(*) FILTER (survived = 'Yes')"
RATES = f"""{READMISSION_RATE} AS readmission_rate, {MORTALITY_RATE} AS mortality_rate,
    {SURVIVAL_RATE} AS survival_rate, {SUCCESS_RATE} AS success_rate"""


def clean_rows_sql(
    source_query: str, name_expr: str = display_name("_+"), floor: bool = True
) -> str:
    """Return SQL that cleans the source query's values and adds the length of stay."""
    billing_expr = (
        "if(billing_amount < 0, 0, billing_amount)" if floor else "billing_amount"
    )
    return f"""
    SELECT * REPLACE ({billing_expr} AS billing_amount),
           (discharge_date - date_of_admission)::INTEGER AS length_of_stay
    FROM (SELECT * REPLACE ({name_expr} AS name, {ROUNDED_BILL} AS billing_amount,
                            {ADMITTED} AS date_of_admission, {DISCHARGED} AS discharge_date)
          FROM ({source_query}))"""


DEDUP_EXACT = "SELECT DISTINCT * FROM admissions"
DEDUP_ADMISSION_KEY = f"SELECT * {first_per_key('admissions')}"

CLEAN_BASIC = clean_rows_sql(DEDUP_EXACT)
CLEAN_SIGNED = clean_rows_sql("SELECT DISTINCT * FROM admissions_extract", floor=False)
CLEAN_RECENT = f"""
SELECT * FROM ({clean_rows_sql("SELECT DISTINCT * FROM admissions_extract", display_name("_"), False)})
WHERE date_of_admission >= DATE '2022-01-01'"""
CLEAN_DISPLAY = clean_rows_sql(DEDUP_ADMISSION_KEY, "name")
CLEAN_FULL = clean_rows_sql(
    first_per_key("admissions_extract", "age, readmission, survived")
)

HEADERS_TITLE = f"""
SELECT * FROM ({CLEAN_DISPLAY}) AS display (
    "Name", "Age", "Gender", "Blood Type", "Medical Condition", "Date Of Admission", "Doctor",
    "Hospital", "Insurance Provider", "Billing Amount", "Room Number", "Admission Type",
    "Discharge Date", "Test Results", "Readmission", "Survived", "Treatment", "Length Of Stay")"""

NAME_NORMALIZE = f"SELECT * REPLACE ({display_name('_+')} AS name) FROM admissions"
NAME_NORMALIZE_EACH = f"SELECT * REPLACE ({display_name('_')} AS name) FROM admissions"
PARSE_DATES = f"""
SELECT * REPLACE ({ADMITTED} AS date_of_admission, {DISCHARGED} AS discharge_date)
FROM admissions"""
BILLING_ROUND = f"SELECT * REPLACE ({ROUNDED_BILL} AS billing_amount) FROM admissions"
BILLING_CLAMP = """
SELECT * REPLACE (CASE WHEN billing_amount < 0 THEN 0 ELSE billing_amount END AS billing_amount)
FROM admissions"""
LENGTH_OF_STAY = f"""
SELECT *, (discharge_date - date_of_admission)::INTEGER AS length_of_stay FROM ({PARSE_DATES})"""
ADMISSION_TIMESTAMP = f"""
SELECT * REPLACE (({ADMITTED})::TIMESTAMP AS date_of_admission) FROM admissions"""
OUTCOME_FLAGS = """
SELECT *, if(readmission = 'Yes', 1, 0) AS readmitted, if(survived = 'No', 1, 0) AS died,
       if(survived = 'Yes', 1, 0) AS lived, if(test_results = 'Normal', 1, 0) AS succeeded
FROM admissions"""
ADMITTED_SINCE = f"SELECT * FROM admissions WHERE {ADMITTED} >= DATE '2022-01-01'"
