"""Stored summaries that answer dashboard questions without reading incidents again.

The daily summary counts incidents by day, severity and neighbourhood under
each measure a chart shows; any choice of filters is a sum over its rows. The
daily sketches estimate how many distinct incidents a tract saw, which can't
be added up from counts, over any range of dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens import config
from incidentlens.functions import calendar as cal
from incidentlens.operators.spatial import TractIndex
from incidentlens.plans.dashboard import filter_incidents
from incidentlens.plans.prepare import valid_reports

MEASURES = ("TIME_HOUR", "DAY_OF_WEEK", "OFFENSE_CODE_GROUP", "CRIME_CLASS", "SHOOTING", "GEOID10")
SKETCH_SIZE = 14  # registers as a power of two; estimates are off by 0.8 % on average


def daily_summary(incidents: DataFrame) -> DataFrame:
    """``n`` incidents by DATE, UCR, Name, ``measure`` (a column's name) and its ``value`` as text; nulls are groups of their own."""
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("string").alias("value")) for m in MEASURES))
    rows = incidents.filter("DATE IS NOT NULL").select("DATE", "UCR", "Name", F.inline(values))
    return rows.groupBy("DATE", "UCR", "Name", "measure", "value").agg(F.count("*").alias("n"))


def write_daily_summary(incidents: DataFrame, path: str) -> None:
    """Write the summary, replacing an earlier one. Files hold one measure's rows by date, so a question opens few."""
    summary = daily_summary(incidents).hint("rebalance", "measure")
    summary.sortWithinPartitions("measure", "DATE").write.mode("overwrite").partitionBy("measure").parquet(path)


def counts_from_summary(summary: DataFrame, filters: config.Filters, measure: str) -> DataFrame:
    """Incidents per ``value`` of ``measure`` under a filter setting, from the summary alone."""
    if filters.offenses is not None:
        raise ValueError("the summary does not break its other measures down by offense group")
    chosen = filter_incidents(summary.filter(F.col("measure") == measure).withColumn("YEAR", F.year("DATE")), filters)
    return chosen.groupBy("value").agg(F.sum("n").alias("n"))


def daily_sketches(reports: DataFrame, index: TractIndex) -> DataFrame:
    """One sketch of the distinct incident numbers of every day and tract."""
    rows = valid_reports(reports).select("INCIDENT_NUMBER", cal.occurred_date(F.col("OCCURRED_ON_DATE")).alias("DATE"), "Lat", "Long")
    located = index.locate(rows.filter("DATE IS NOT NULL AND Lat IS NOT NULL AND Long IS NOT NULL"), x="Long", y="Lat")
    return located.groupBy("DATE", "GEOID10").agg(F.hll_sketch_agg("INCIDENT_NUMBER", F.lit(SKETCH_SIZE)).alias("sketch"))


def distinct_in_ranges(sketches: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct ``incidents`` per tract for each inclusive range of dates, as ``range_start`` and ``range_end``.

    Days that lie in the same ranges are merged once and their union is then
    used by each of those ranges.
    """
    spans = F.array(*(F.struct(F.lit(start).alias("range_start"), F.lit(end).alias("range_end")) for start, end in ranges))
    within = F.filter(spans, lambda r: F.col("DATE").between(r["range_start"], r["range_end"]))
    merged = sketches.withColumn("ranges", within).filter(F.size("ranges") > 0).groupBy("GEOID10", "ranges").agg(F.hll_union_agg("sketch").alias("sketch"))
    by_range = merged.select("GEOID10", "sketch", F.inline("ranges")).groupBy("range_start", "range_end", "GEOID10")
    return by_range.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("incidents"))
