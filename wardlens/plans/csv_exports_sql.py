"""DuckDB SQL for the CSV queries.

Each line is split on commas that are preceded by an even number of quotes.
"""

from wardlens.plans.cleaning_sql import RECORD_COLUMNS_SQL, clean_rows_sql
from wardlens.schema import NUMERIC_COLUMNS, RECORD_COLUMNS, REQUIRED_COLUMNS

_IS_INTEGER = r"regexp_full_match(field, ' *[+-]?\d+ *')"
_IS_DECIMAL = r"regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
_INTEGER_CAST = f"CASE WHEN {_IS_INTEGER} THEN try_cast(field AS INTEGER) END"
_AMOUNT_CAST = f"""CASE WHEN {_IS_DECIMAL} AND isfinite(try_cast(field AS DOUBLE))
    THEN try_cast(field AS DOUBLE) END"""
_CAST_BY_COLUMN = {
    "age": _INTEGER_CAST,
    "room_number": _INTEGER_CAST,
    "billing_amount": _AMOUNT_CAST,
}
_TYPED_COLUMNS = ", ".join(
    f"max({_CAST_BY_COLUMN.get(name, 'field')}) FILTER (gives = '{name}') AS {name}"
    for name in RECORD_COLUMNS
)

_FIELDS_CTE = """
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM export_lines WHERE trim(line_text, ' ') <> ''),
pieces AS (
    SELECT file_id, line_no, is_header, unnest(string_split(line_text, ',')) AS piece,
           generate_subscripts(string_split(line_text, ','), 1) AS i
    FROM lines),
opened AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
        PARTITION BY file_id, line_no ORDER BY i
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS opens
    FROM pieces),
joined AS (
    SELECT file_id, line_no, is_header, position, string_agg(piece, ',' ORDER BY i) AS written
    FROM (SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY file_id, line_no ORDER BY i)
                    )::INTEGER AS position FROM opened)
    GROUP BY ALL),
fields AS (
    SELECT *, if(written LIKE '"%"', replace(written[2:-2], '""', '"'), written) AS unquoted
    FROM joined),
headers AS (
    SELECT file_id, position, unquoted AS header, lower(replace(unquoted, ' ', '_')) AS plain,
           if(position = min(position) OVER (PARTITION BY file_id, plain), plain, NULL) AS gives
    FROM fields WHERE is_header),
body AS (
    SELECT file_id, line_no, position, gives, nullif(unquoted, '') AS field
    FROM fields LEFT JOIN headers USING (file_id, position) WHERE NOT is_header)"""

CSV_SCAN = f"{_FIELDS_CTE} SELECT file_id, {_TYPED_COLUMNS} FROM body GROUP BY file_id, line_no"

CSV_INFER_SCHEMA = rf"""{_FIELDS_CTE}
SELECT file_id, position, header, replace(header, ' ', '_') AS underscore_name,
       coalesce(array_to_string(list_transform(range(1, length(header) + 1), lambda i: CASE
           WHEN header[i] = '_' THEN ' '
           WHEN i > 1 AND regexp_matches(header[i - 1], '\pL') THEN lower(header[i])
           ELSE upper(header[i]) END), ''), '') AS title_name,
       count(field) AS n_values,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count({_INTEGER_CAST}) = count(field) THEN 'int'
            WHEN count(try_cast(field AS BIGINT)) FILTER ({_IS_INTEGER}) = count(field)
                THEN 'bigint'
            WHEN bool_and({_IS_DECIMAL} OR trim(field, ' ') = 'NaN') THEN 'double'
            ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN body USING (file_id, position)
GROUP BY file_id, position, header"""

CSV_VALIDATE = f"""{_FIELDS_CTE},
layouts AS (
    SELECT file_id, count(*) AS width, count(DISTINCT plain) < count(*) AS header_clash,
           list(plain) AS given
    FROM headers GROUP BY file_id),
checked AS (
    SELECT file_id, line_no, count(*) AS n_fields,
           bool_or(field IS NOT NULL AND CASE
               WHEN gives IN ('age', 'room_number') THEN {_INTEGER_CAST} IS NULL
               WHEN gives = 'billing_amount' THEN {_AMOUNT_CAST} IS NULL ELSE false END) AS bad_number
    FROM body GROUP BY ALL),
judged AS (
    SELECT file_id, line_no, bad_number, n_fields <> width OR NOT regexp_full_match(
        line_text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*') AS malformed
    FROM checked JOIN layouts USING (file_id) JOIN lines USING (file_id, line_no))
SELECT file_id, missing_columns, header_clash,
       missing_columns = '' AND NOT header_clash AS accepted, count(line_no) AS n_records,
       count(*) FILTER (malformed) AS n_malformed,
       count(*) FILTER (NOT malformed AND bad_number) AS n_bad_number,
       count(*) FILTER (NOT malformed AND NOT bad_number) AS n_good
FROM (SELECT *, coalesce(array_to_string(list_filter({list(REQUIRED_COLUMNS)},
          lambda name: NOT list_contains(given, name)), ','), '') AS missing_columns FROM layouts)
LEFT JOIN judged USING (file_id)
GROUP BY file_id, missing_columns, header_clash"""

CSV_INCREMENTAL_LOAD = f"""
WITH records AS (
    SELECT file_id, row_number() OVER (PARTITION BY {RECORD_COLUMNS_SQL} ORDER BY file_id) AS sighting
    FROM ({CSV_SCAN}))
SELECT file_id, count(sighting) AS n_records, count(*) FILTER (sighting = 1) AS n_added,
       count(*) FILTER (sighting > 1) AS n_repeated
FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN records USING (file_id)
GROUP BY file_id"""

_KNOWN_VALUES = " UNION ALL ".join(
    f"SELECT '{c}', {c} FROM clean" for c in NUMERIC_COLUMNS
)

CSV_FOLDER_STATISTICS = f"""{_FIELDS_CTE},
extras AS (
    SELECT gives, bool_and({_IS_DECIMAL} OR trim(field, ' ') = 'NaN') AS is_numeric
    FROM body WHERE field IS NOT NULL AND gives NOT IN {RECORD_COLUMNS} GROUP BY gives),
records AS (
    SELECT DISTINCT {_TYPED_COLUMNS}, list((gives, text, amount) ORDER BY gives)
               FILTER (text IS NOT NULL OR amount IS NOT NULL) AS others
    FROM (SELECT *, if(NOT is_numeric, field, NULL) AS text,
                 if(is_numeric, {_AMOUNT_CAST}, NULL) AS amount
          FROM body LEFT JOIN extras USING (gives))
    GROUP BY file_id, line_no),
clean AS ({clean_rows_sql("FROM records")}),
observed (column_name, v) AS (
    SELECT gives, other[3]
    FROM extras LEFT JOIN (SELECT unnest(others) AS other FROM clean) ON other[1] = gives
    WHERE is_numeric AND gives <> 'length_of_stay'
    UNION ALL {_KNOWN_VALUES}
    UNION ALL SELECT unnest({list(NUMERIC_COLUMNS)}), NULL)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM observed GROUP BY column_name"""
