"""Date dimension with French labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import month_start

FIRST_YEAR, LAST_YEAR = 2020, 2030
FIRST_ENTRY_YEAR = 2024

MONTH_NAMES = (
    "Janvier",
    "Février",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Août",
    "Septembre",
    "Octobre",
    "Novembre",
    "Décembre",
)
WEEKDAY_NAMES = (
    "Lundi",
    "Mardi",
    "Mercredi",
    "Jeudi",
    "Vendredi",
    "Samedi",
    "Dimanche",
)

# Fixed-date public holidays, in MM-dd format.
HOLIDAYS = (
    "01-01",
    "01-11",
    "05-01",
    "07-30",
    "08-14",
    "08-20",
    "08-21",
    "11-06",
    "11-18",
)


def build_date_dimension(
    batches: DataFrame, today: date, holidays: tuple[str, ...] = HOLIDAYS
) -> DataFrame:
    """Build one row per day from 2020 to 2030, extended by whole years to cover the months of all entry batches.

    `is_entry_period` flags the first day of each month that is open for data entry or already has a batch.
    """
    batch_months = batches.select(
        F.col("period_month").alias("calendar_day"), F.lit(True).alias("has_batch")
    ).distinct()
    day = F.col("calendar_day")
    year = F.year("calendar_day")
    year_range = F.sequence(
        F.least(F.min(year), F.lit(FIRST_YEAR)),
        F.greatest(F.max(year), F.lit(LAST_YEAR)),
    )
    days_of_year = F.sequence(
        F.make_date("year", F.lit(1), F.lit(1)),
        F.make_date("year", F.lit(12), F.lit(31)),
    )
    date_spine = (
        batch_months.select(year_range.alias("years"))
        .select(F.explode("years").alias("year"))
        .select(F.explode(days_of_year).alias("calendar_day"))
    )
    month_name = F.element_at(F.lit(list(MONTH_NAMES)), F.month(day))
    is_open_for_entry = (F.day(day) == 1) & year.between(FIRST_ENTRY_YEAR, LAST_YEAR)
    return date_spine.join(batch_months, "calendar_day", "left").select(
        day,
        (year * 10_000 + F.month(day) * 100 + F.day(day)).alias("date_key"),
        month_name.alias("month_name"),
        F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(day)).alias("weekday_name"),
        F.format_string("T%d", F.quarter(day)).alias("quarter_label"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
        F.format_string("%s %d", month_name, year).alias("month_label"),
        F.format_string("%02d - %s", F.month(day), month_name).alias("ordered_month"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        F.date_format(day, "MM-dd").isin(*holidays).alias("is_holiday"),
        (day == today).alias("is_today"),
        (month_start(day) == today.replace(day=1)).alias("is_this_month"),
        (year == today.year).alias("is_this_year"),
        (is_open_for_entry | F.col("has_batch").isNotNull()).alias("is_entry_period"),
    )
