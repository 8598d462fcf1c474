"""The library's column rules as SQL functions, for users who write Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Monday-to-Friday dates between two dates (earlier inclusive, later exclusive),
# from the count of weekdays since Monday 1970-01-05.
BUSINESS_DAYS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION business_days_between(a DATE, b DATE)
RETURNS INT
RETURN abs(
    (5 * div(datediff(b, DATE'1970-01-05') - pmod(datediff(b, DATE'1970-01-05'), 7), 7)
        + least(pmod(datediff(b, DATE'1970-01-05'), 7), 5))
  - (5 * div(datediff(a, DATE'1970-01-05') - pmod(datediff(a, DATE'1970-01-05'), 7), 7)
        + least(pmod(datediff(a, DATE'1970-01-05'), 7), 5)))
"""

# The Sunday nearest to 1 February that starts a date's fiscal year.
FISCAL_YEAR_START_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION fiscal_year_start(day DATE)
RETURNS DATE
RETURN CASE WHEN day >= date_sub(make_date(year(day), 2, 4), dayofweek(make_date(year(day), 2, 4)) - 1)
            THEN date_sub(make_date(year(day), 2, 4), dayofweek(make_date(year(day), 2, 4)) - 1)
            ELSE date_sub(make_date(year(day) - 1, 2, 4), dayofweek(make_date(year(day) - 1, 2, 4)) - 1) END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Create the library's SQL functions in the session."""
    spark.sql(BUSINESS_DAYS_SQL)
    spark.sql(FISCAL_YEAR_START_SQL)
