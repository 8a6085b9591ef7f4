"""DuckDB SQL for feed drift, summing PSI directly over all bins for each month."""

from wardlens.plans.cleaning_sql import CLEAN_DISPLAY, clean_rows_sql
from wardlens.plans.drift import TEXT_COLUMNS
from wardlens.schema import MEASURES

_TEXT_BIN_QUERIES = [
    f"SELECT sent_month, '{name}' AS column_name, {name} AS bin FROM sides"
    for name in TEXT_COLUMNS
]
_NUMERIC_BIN_QUERIES = [f"""
    SELECT sent_month, '{name}', if({name} IS NULL, NULL,
        len(list_filter(cuts, lambda cut: cut < {name}))::VARCHAR)
    FROM sides, (
        SELECT list_transform(range(1, 10), lambda k: ordered[(k * len(ordered) + 9) // 10]) AS cuts
        FROM (SELECT list({name} ORDER BY {name}) AS ordered
              FROM history WHERE {name} IS NOT NULL))""" for name in MEASURES]

FEED_DRIFT = f"""
WITH history AS ({CLEAN_DISPLAY}),
sides AS (
    SELECT *, date_trunc('month', sent_at)::DATE AS sent_month
    FROM ({clean_rows_sql("SELECT DISTINCT ON (message_id) * FROM admission_feed", "name")})
    UNION ALL BY NAME FROM history),
binned AS (SELECT *, count(*) AS n FROM ({" UNION ALL ".join(_TEXT_BIN_QUERIES + _NUMERIC_BIN_QUERIES)}) GROUP BY ALL),
counts AS (
    SELECT months.sent_month, column_name, bin,
           sum(if(binned.sent_month IS NULL, n, 0))::BIGINT AS h,
           sum(if(binned.sent_month IS NULL, 0, n))::BIGINT AS m
    FROM (SELECT DISTINCT sent_month FROM sides WHERE sent_month IS NOT NULL) months
    JOIN binned ON binned.sent_month IS NULL OR binned.sent_month = months.sent_month
    GROUP BY ALL),
shares AS (
    SELECT *, (2 * h + 1) / sum(2 * h + 1) OVER one AS p, (2 * m + 1) / sum(2 * m + 1) OVER one AS q
    FROM counts WINDOW one AS (PARTITION BY sent_month, column_name))
SELECT sent_month, column_name, sum(h)::BIGINT AS n_history, sum(m)::BIGINT AS n_messages,
       count(*) AS n_bins, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL HAVING sum(h) > 0"""
