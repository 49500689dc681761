"""DuckDB SQL equivalents of the queries in `warehouse`."""

from lakeferry.queries.lake_sql import LAKE_RECORDS, partition_value_sql

ALL_REPORTS = "SELECT * REPLACE (if(feeds IS NULL, NULL, to_json(feeds)::VARCHAR) AS feeds) FROM outbreak_daily"

REPORT_COUNT = "SELECT count(*) AS record_count FROM outbreak_daily"

CUSTOMERS_BY_STATUS = (
    "SELECT * REPLACE (nullif(marital_status, '') AS marital_status) FROM mdm_customers"
)

REPORTS_BY_COUNTRY = """
SELECT nullif(country_code, '') AS country_code,
       location_key, report_date, place_name, new_confirmed, new_deceased, note
FROM outbreak_daily"""

TOP_REPORTS = """
SELECT row_number() OVER (ORDER BY new_confirmed DESC NULLS LAST, location_key, report_date, loaded_at)::INT AS row_no,
       location_key, report_date, new_confirmed, loaded_at
FROM outbreak_daily QUALIFY row_no <= 10"""

ROLLING_AVERAGE = """
SELECT location_key, report_date, new_confirmed,
       count(new_confirmed) OVER week AS days_in_window, avg(new_confirmed) OVER week AS avg_7d,
       (sum(new_confirmed) OVER (PARTITION BY location_key ORDER BY report_date))::BIGINT AS running_confirmed
FROM (FROM outbreak_daily WHERE location_key IS NOT NULL AND report_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY location_key, report_date
                                 ORDER BY loaded_at DESC, new_confirmed DESC NULLS LAST) = 1)
WINDOW week AS (PARTITION BY location_key ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)"""

COUNTRY_TOTALS = """
SELECT nullif(country_code, '') AS country_code, count(*) AS row_count, sum(new_confirmed)::BIGINT AS confirmed,
       min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS source_row_count
FROM outbreak_daily GROUP BY 1"""

REGION_TOTALS = """
SELECT world_region, strftime(report_date, '%Y-%m') AS report_month, count(*) AS row_count,
       count(DISTINCT location_key) AS location_count,
       sum(new_confirmed)::BIGINT AS confirmed, sum(new_deceased)::BIGINT AS deceased
FROM outbreak_daily LEFT JOIN countries USING (country_code) GROUP BY ALL"""

COUNTRY_OVERVIEW = f"""{LAKE_RECORDS},
addresses AS (SELECT {partition_value_sql("country")} AS code FROM records WHERE table_name = 'address')
SELECT country_code, country_name,
       (SELECT count(*) FROM mdm_customers WHERE citizenship = country.country_code) AS customer_count,
       (SELECT count(*) FROM addresses WHERE code = country.country_code) AS address_count,
       (SELECT count(*) FROM outbreak_daily WHERE country_code = country.country_code) AS report_count,
       (SELECT max(report_date) FROM outbreak_daily WHERE country_code = country.country_code) AS last_report_date
FROM countries country"""
