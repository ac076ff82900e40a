"""Time series over incidents or cleaned reports: monthly, daily, weekly and running counts.

Fact rows are always reduced to one row per (key, date) first. Calendars
are generated from the observed date span, so their size follows the number
of days covered, not the number of reports, and every window below runs on
those per-day tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens import config
from incidentlens.functions import calendar as cal
from incidentlens.operators.ranking import share_of_total


def _dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("DATE").isNotNull())


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("n")


def monthly_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per (keys, month) with month = first day of the date's month; undated rows skipped."""
    return _dated(df).groupBy(*keys, cal.month_start(F.col("DATE")).alias("month")).agg(_count())


def district_monthly_counts(clean: DataFrame) -> DataFrame:
    return monthly_counts(clean, "DISTRICT").select("DISTRICT", "month", "n")


def monthly_ucr_counts(incidents: DataFrame) -> DataFrame:
    return monthly_counts(incidents, "UCR").select("month", "UCR", "n")


def shooting_monthly_trend(incidents: DataFrame) -> DataFrame:
    shot = (F.col("SHOOTING") == config.SHOOTING).cast("long")
    return (
        _dated(incidents)
        .groupBy(cal.month_start(F.col("DATE")).alias("month"))
        .agg(_count(), F.sum(shot).alias("shootings"))
        .withColumn("shooting_share", F.col("shootings") / F.col("n"))
    )


def cumulative_yearly_counts(incidents: DataFrame) -> DataFrame:
    """Daily rows per offense group and the running total within each calendar year."""
    daily = _dated(incidents).groupBy("OFFENSE_CODE_GROUP", "DATE").agg(_count())
    w = (
        Window.partitionBy("OFFENSE_CODE_GROUP", F.year("DATE"))
        .orderBy("DATE")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("cum_n", F.sum("n").over(w))


def group_first_last_seen(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("OFFENSE_CODE_GROUP").agg(
        _count(),
        F.min("DATE").alias("first_date"),
        F.max("DATE").alias("last_date"),
        F.count_distinct("DATE").alias("active_days"),
    )


def hour_profile_by_class(incidents: DataFrame) -> DataFrame:
    counts = incidents.groupBy("CRIME_CLASS", "TIME_HOUR").agg(_count())
    return share_of_total(counts, partition_by=["CRIME_CLASS"])


def weekly_counts(clean: DataFrame) -> DataFrame:
    """Rows per year and seven-day block of the year (week 1 starts on 1 January)."""
    return _dated(clean).groupBy("YEAR", "WEEK").agg(_count())


def year_month_levels(incidents: DataFrame) -> DataFrame:
    """Observed ``YEAR_MONTH`` labels with their 1-based position in time order."""
    months = _dated(incidents).groupBy("YEAR_MONTH").agg(F.min(cal.month_start(F.col("DATE"))).alias("month"))
    return months.select("YEAR_MONTH", F.dense_rank().over(Window.orderBy("month")).cast("int").alias("ordinal"))


def year_over_year_by_group(incidents: DataFrame) -> DataFrame:
    """Rows per offense group and year with the previous year's count and the relative change.

    ``prev_n`` is the same group's count in the calendar year before, 0 when
    it had none; ``change`` is (n - prev_n) / prev_n, null without a previous
    count.
    """
    yearly = _dated(incidents).groupBy("OFFENSE_CODE_GROUP", "YEAR").agg(_count())
    w = Window.partitionBy("OFFENSE_CODE_GROUP").orderBy("YEAR")
    prev = F.when(F.lag("YEAR").over(w) == F.col("YEAR") - 1, F.lag("n").over(w)).otherwise(0)
    return yearly.withColumn("prev_n", prev).withColumn("change", F.try_divide(F.col("n") - F.col("prev_n"), F.col("prev_n")))


def daily_calendar(daily: DataFrame, *keys: str) -> DataFrame:
    """Every calendar date between the first and last date of each key (or overall), with n = 0 filled.

    The span per key is a one-row-per-key aggregate of the daily table; the
    calendar rows are generated from it and joined back to the counts.
    """
    spans = daily.groupBy(*keys).agg(F.min("DATE").alias("__lo"), F.max("DATE").alias("__hi"))
    days = spans.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias("DATE"))
    if not keys:
        return days.join(daily, "DATE", "left").select("DATE", F.coalesce("n", F.lit(0)).alias("n"))
    renamed = daily.withColumnsRenamed({k: f"__{k}" for k in keys}).withColumnRenamed("DATE", "__DATE")
    cond = F.col("DATE") == F.col("__DATE")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__{k}"))
    return days.join(renamed, cond, "left").select(*keys, "DATE", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def daily_counts_filled(clean: DataFrame, width: int = config.ROLLING_ROWS) -> DataFrame:
    """Per calendar day: rows and a centred mean over ``width`` days (6 before, 7 after for 14)."""
    daily = _dated(clean).groupBy("DATE").agg(_count())
    filled = daily_calendar(daily)
    before, after = (width - 1) // 2, width // 2
    w = Window.orderBy("DATE").rowsBetween(-before, after)
    return filled.withColumn("avg_14", F.when(F.count("n").over(w) == width, F.avg("n").over(w)))


def rolling_district_trend(clean: DataFrame, days: int = 28) -> DataFrame:
    """Per district and calendar day of its span: rows and the trailing mean over ``days`` days."""
    daily = _dated(clean).groupBy("DISTRICT", "DATE").agg(_count())
    filled = daily_calendar(daily, "DISTRICT")
    w = Window.partitionBy("DISTRICT").orderBy("DATE").rowsBetween(-(days - 1), 0)
    return filled.withColumn("trailing_28", F.when(F.count("n").over(w) == days, F.avg("n").over(w)))


def daily_count_anomalies(incidents: DataFrame, days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose count exceeds the mean of the previous ``days`` days by ``sigmas`` population SDs."""
    daily = _dated(incidents).groupBy("DATE").agg(_count())
    filled = daily_calendar(daily)
    w = Window.orderBy("DATE").rowsBetween(-days, -1)
    scored = filled.select(
        "DATE",
        "n",
        F.count("n").over(w).alias("__k"),
        F.avg("n").over(w).alias("baseline_mean"),
        F.stddev_pop("n").over(w).alias("baseline_sd"),
    )
    return scored.filter(
        (F.col("__k") == days) & (F.col("n") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
    ).select("DATE", "n", "baseline_mean", "baseline_sd")
