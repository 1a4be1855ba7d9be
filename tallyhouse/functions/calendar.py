"""Calendar columns derived from a sale date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def week_start(d: Column | str) -> Column:
    """Monday that starts the week, where a Sunday belongs to the following Monday.

    Weeks are counted from Sunday boundaries, so shifting the date one day
    forward before truncating to the ISO week gives the right Monday.
    """
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(F.date_add(d, 1), "week")


def with_calendar(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Adds year, month, day of year, day of week (Sunday = 1), quarter,
    quarter label such as ``Q1 2023`` and ``Weekend``/``Weekday``."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "sale_year": F.year(d),
            "sale_month": F.month(d),
            "day_of_year": F.dayofyear(d),
            "day_of_week": F.dayofweek(d),
            "sale_quarter": F.quarter(d),
            "quarter_label": F.concat(
                F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")
            ),
            "day_type": F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(
                F.lit("Weekday")
            ),
        }
    )


def with_period_starts(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Adds week, month and quarter start dates."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "week_start": week_start(d),
            "month_start": F.trunc(d, "month"),
            "quarter_start": F.trunc(d, "quarter"),
        }
    )
