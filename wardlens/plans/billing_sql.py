"""DuckDB SQL for the billing queries."""

from wardlens.plans.cleaning_sql import CENTS, CLEAN_BASIC, DEDUP_EXACT, clean_rows_sql

INSURER_BILLING_BY_YEAR = f"""
WITH years AS (
    SELECT insurance_provider, year(date_of_admission)::INTEGER AS admission_year, count(*) AS n,
           sum(greatest({CENTS}, 0)) / 100 AS total_billing,
           avg(greatest(billing_amount, 0)) AS avg_billing,
           sum(least({CENTS}, 0)) / 100 AS total_credits
    FROM ({clean_rows_sql(DEDUP_EXACT, floor=False)})
    WHERE date_of_admission IS NOT NULL AND billing_amount IS NOT NULL GROUP BY 1, 2)
SELECT now.*,
       now.total_billing / nullif(sum(now.total_billing) OVER (PARTITION BY now.admission_year), 0)
           AS year_share,
       now.total_billing / nullif(prior.total_billing, 0) AS growth
FROM years now LEFT JOIN years prior
  ON now.insurance_provider IS NOT DISTINCT FROM prior.insurance_provider
 AND now.admission_year = prior.admission_year + 1"""

BILLING_OUTLIERS = f"""
WITH boxed AS (
    SELECT *, {CENTS} AS c, quantile_cont({CENTS}::DOUBLE, 0.25) OVER peers AS q1,
           quantile_cont({CENTS}::DOUBLE, 0.75) OVER peers AS q3
    FROM ({CLEAN_BASIC})
    WHERE billing_amount IS NOT NULL AND medical_condition IS NOT NULL AND treatment IS NOT NULL
    WINDOW peers AS (PARTITION BY medical_condition, treatment))
SELECT * EXCLUDE (c, q1, q3), (q1 - 1.5 * (q3 - q1)) / 100 AS fence_lo,
       (q3 + 1.5 * (q3 - q1)) / 100 AS fence_hi
FROM boxed WHERE c NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""
