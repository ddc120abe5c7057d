"""Calendar attributes of a date column, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.functions.times import date_key


def calendar_columns(d: Column) -> list[Column]:
    """The columns of one ``dim_date`` row for date ``d``.

    ISO year and week follow ISO 8601 (weeks start on Monday and week 1
    holds the year's first Thursday). Names are English three-letter
    abbreviations; ``day_of_week`` runs from 1 (Monday) to 7 (Sunday).
    """
    weekday = F.weekday(d)  # 0 = Monday
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.year(d).cast("int").alias("year_num"),
        F.quarter(d).cast("int").alias("quarter_num"),
        F.month(d).cast("int").alias("month_num"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        (weekday + 1).cast("int").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.when(weekday.isin(5, 6), F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
    ]
