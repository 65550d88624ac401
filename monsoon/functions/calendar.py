"""Calendar parts and labels derived from a DATE column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Ordinal labels of the twelve months, as used in report sentences.
MONTH_ORDINALS = [
    "1st", "2nd", "3rd", "4th", "5th", "6th", "7th", "8th", "9th", "10th", "11th", "12th",
]

# Two-season scheme of the evapotranspiration report: months 9-12 and 1-3, and months 4-8.
WET_SEASON = "Sep-Mar"
WARM_SEASON = "Apr-Aug"

# Calendar quarter labels, first quarter first.
QUARTER_LABELS = ["Jan-Mar", "Apr-Jun", "Jul-Sep", "Oct-Dec"]


def week_of_year(date: Column) -> Column:
    """Seven-day blocks counted from 1 January: 1 January is always week 1.

    These are not ISO weeks; ``weekofyear`` would give 53 for some 1 January dates.
    """
    return F.floor((F.dayofyear(date) - 1) / 7).cast("int") + 1


def with_calendar_parts(df, date_column: str = "obs_date"):
    """Adds ``year``, ``month``, ``day_of_year`` and ``week_of_year`` from a DATE column."""
    d = F.col(date_column)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day_of_year": F.dayofyear(d),
        "week_of_year": week_of_year(d),
    })


def month_name(month: Column) -> Column:
    """English name of a month number 1-12; NULL otherwise."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month.cast("int"))


def month_ordinal(month: Column) -> Column:
    """'1st' ... '12th' for a month number."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_ORDINALS]), month.cast("int"))


def season(month: Column) -> Column:
    """'Sep-Mar' for months 9-12 and 1-3, 'Apr-Aug' for months 4-8, else NULL."""
    return (F.when(month.isin(9, 10, 11, 12, 1, 2, 3), F.lit(WET_SEASON))
            .when(month.isin(4, 5, 6, 7, 8), F.lit(WARM_SEASON)))


def quarter_label(month: Column) -> Column:
    """'Jan-Mar', 'Apr-Jun', 'Jul-Sep' or 'Oct-Dec' for a month number."""
    quarter = F.floor((month - 1) / 3).cast("int") + 1
    return F.element_at(F.array(*[F.lit(q) for q in QUARTER_LABELS]), quarter)
