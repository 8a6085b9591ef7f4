"""DuckDB query for the readmission rates after all CSV exports have been ingested."""

from wardlens.plans.cleaning_sql import READMISSION_RATE, round_half_up
from wardlens.plans.csv_exports_sql import CSV_SCAN

STREAM_CSV_FOLDER = f"""
SELECT hospital, count(*) AS n, count(*) FILTER (readmission = 'Yes') AS n_readmitted,
       {round_half_up(READMISSION_RATE)} AS readmission_rate
FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM ({CSV_SCAN})) GROUP BY hospital"""
