"""Date expressions, including parsing of the bank's ``yymmdd`` format."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400
DAYS_PER_PERIOD = 30
# Two-digit years at or above the pivot map to the 1900s, and the rest to the 2000s.
CENTURY_PIVOT = 69


def parse_yymmdd(column: str) -> Column:
    """Parse an integer such as 970315 or 101 as a date, returning null if it is invalid.

    Spark's ``yy`` pattern would parse 97 as 2097, and ``make_date`` raises on an invalid date,
    so the components are validated first. Every fourth year in 1969-2068 is a leap year.
    """
    year = f"({column} div 10000)"
    month = f"({column} div 100 % 100)"
    day = f"({column} % 100)"
    days_in_month = f"IF({month} = 2, IF({year} % 4 = 0, 29, 28), IF({month} IN (4, 6, 9, 11), 30, 31))"
    is_valid = f"{column} <= 999999 AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {days_in_month}"
    century = f"IF({year} >= {CENTURY_PIVOT}, 1900, 2000)"
    return expr(
        f"CASE WHEN {is_valid} THEN make_date({century} + {year}, {month}, {day}) END"
    )


def epoch_seconds(date_col: str) -> Column:
    """Return the Unix timestamp of the date at midnight UTC, regardless of the session time zone."""
    return expr(f"unix_date({date_col}) * {SECONDS_PER_DAY}L")


def count_whole_periods(start_date: str, end_date: str) -> Column:
    """Count the complete 30-day periods between two dates, which is how the bank measures account age in months."""
    return expr(f"int(datediff({end_date}, {start_date}) div {DAYS_PER_PERIOD})")
