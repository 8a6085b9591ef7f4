"""Helpers for building test inputs and comparing results. All patient data is synthetic."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.schema import FEED_SCHEMA, RECORD_SCHEMA

HEADER = (
    "Name,Age,Gender,Blood Type,Medical Condition,Date of Admission,Doctor,Hospital,"
    "Insurance Provider,Billing Amount,Room Number,Admission Type,Discharge Date,Test Results,"
    "Readmission,Survived,Treatment"
)

_RECORD_ARROW_SCHEMA = to_arrow_schema(RECORD_SCHEMA)
_FILTER_COLUMNS = ("hospitals", "treatments", "conditions", "readmissions", "survivals")
ARROW_SCHEMAS = {
    "admissions": _RECORD_ARROW_SCHEMA,
    "admissions_extract": _RECORD_ARROW_SCHEMA.remove(
        _RECORD_ARROW_SCHEMA.get_field_index("treatment")
    ),
    "admission_feed": to_arrow_schema(FEED_SCHEMA),
    "export_lines": pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "saved_filters": pa.schema(
        {"filter_id": pa.int64(), "dashboard": pa.string()}
        | dict.fromkeys(_FILTER_COLUMNS, pa.list_(pa.string()))
    ),
}


def record(**changes):
    """Return a valid raw admission record with the given field overrides applied."""
    return {
        "name": "Ann Lee",
        "age": 40,
        "gender": "Female",
        "blood_type": "O+",
        "medical_condition": "Asthma",
        "date_of_admission": "01/05/2022",
        "doctor": "Bo Ray",
        "hospital": "North",
        "insurance_provider": "Mutual",
        "billing_amount": 100.0,
        "room_number": 12,
        "admission_type": "Urgent",
        "discharge_date": "01/08/2022",
        "test_results": "Normal",
        "readmission": "No",
        "survived": "Yes",
        "treatment": "Therapy",
    } | changes


def make_message(message_id, hour=0, **changes):
    """Build a feed message sent ``hour`` hours after 2025-01-01 00:00 and received with no delay."""
    sent_at = datetime(2025, 1, 1) + timedelta(hours=hour)
    return (
        {"message_id": message_id, "sent_at": sent_at, "received_at": sent_at}
        | record()
        | changes
    )


def make_csv_line(**changes):
    """Format a record as a CSV line in ``HEADER`` order, without quoting or escaping values."""
    return ",".join(
        "" if value is None else str(value) for value in record(**changes).values()
    )


def create_df(spark, rows, table_name="admissions"):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table_name])
    )


def write_table(path, rows, table_name):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table_name]), path)


def write_dataset(folder, **tables):
    """Write each table as Parquet and return the dataset path. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        write_table(
            f"{folder}/{table_name}.parquet", tables.get(table_name, []), table_name
        )
    return str(folder)


def run_sql(query, data_dir):
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in ARROW_SCHEMAS:
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(query))


def to_sorted_tuples(table):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with nulls last."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def values(df, column):
    """Collect a column's values into a list, preserving row order."""
    return df.toArrow()[column].to_pylist()


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = to_sorted_tuples(actual)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual, query, data_dir):
    """Assert that a DataFrame's column names, types and rows match the DuckDB query result."""
    actual = actual.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_sorted_tuples(expected))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, job):
    """Run ``job`` and return the number of shuffle bytes written."""
    return _measure_counter_delta(spark, "shuffleBytesWritten", job)


def measure_rows_read(spark, job):
    """Run ``job`` and return the number of input rows read."""
    return _measure_counter_delta(spark, "recordsRead", job)


def _measure_counter_delta(spark, counter_name, job):
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    executor_source = metrics.getSourcesByName("executor").head()
    counter = executor_source.metricRegistry().counter(counter_name)
    initial_count = counter.getCount()
    job()
    return counter.getCount() - initial_count


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(row):
    def get_value_key(value):
        if value is None or value != value:
            return (2 if value is None else 1, 0)
        return (0, float(f"{value:.10g}") if isinstance(value, float) else value)

    return [get_value_key(value) for value in row]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        abs_tol = 1e-11 if 0 in (got, wanted) else 0
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=abs_tol)
    return got == wanted
