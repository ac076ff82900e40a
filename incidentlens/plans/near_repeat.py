"""Whether burglaries draw further ones nearby: pairs of burglaries by the weeks and metres between them.

Neither total needs a list of pairs. Pairs at any distance follow from the
number of burglaries on each day. Near pairs are counted between groups of
equal place and day that lie in neighbouring cells of space and time, so the
work follows the groups near each other, however many burglaries share a
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions import calendar as cal
from incidentlens.plans.prepare import clean_lookup, valid_reports

BURGLARY = "Burglary - Home"
EARTH_RADIUS = 6_371_000.0  # metres


def burglaries(reports: DataFrame, offense_codes: DataFrame, group: str = BURGLARY) -> DataFrame:
    """One row per incident of an offense group, with ``date``, ``lat`` and ``long`` of its newest usable report row.

    Rows without a date or a place don't count. Of equally new rows, the first by date, latitude and longitude is taken.
    """
    codes = clean_lookup(offense_codes).filter(F.col("OFFENSE_CODE_GROUP") == group).select("OFFENSE_DESCRIPTION").distinct()
    rows = valid_reports(reports).select("INCIDENT_NUMBER", "OFFENSE_DESCRIPTION", cal.occurred_date(F.col("OCCURRED_ON_DATE")).alias("date"), "Lat", "Long", "EXTRACT_TS")
    usable = rows.filter("date IS NOT NULL AND Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = 0 AND Long = 0)").join(codes, "OFFENSE_DESCRIPTION", "left_semi")
    newest = F.min(F.struct((-F.unix_micros("EXTRACT_TS")).alias("age"), "date", F.col("Lat").alias("lat"), F.col("Long").alias("long")))
    return usable.groupBy("INCIDENT_NUMBER").agg(newest.alias("row")).select("INCIDENT_NUMBER", "row.date", "row.lat", "row.long")


def metres_between(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    up, along = F.radians(lat2 - lat1) / 2, F.radians(long2 - long1) / 2
    half = F.sin(up) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(along) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_repeats(incidents: DataFrame, metres: float = 400.0, weeks: int = 8) -> DataFrame:
    """Pairs of ``incidents`` (date, lat, long) by whole weeks between them, and how many lie within ``metres``.

    Places are cut into cubes of side ``metres`` in space, which hold
    anywhere on the globe, and dates into spans of ``weeks``; near pairs lie
    in the same or in neighbouring cells.
    """
    span = 7 * weeks
    apart = F.floor(F.datediff("other_date", "date") / 7).cast("int").alias("weeks_apart")
    same = F.expr("n * (n - 1) div 2")  # pairs within one group
    days = incidents.groupBy("date").agg(F.count("*").alias("n"))
    later = days.select(F.col("date").alias("other_date"), F.col("n").alias("other_n"))
    ahead = days.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(span - 1)))).withColumn("other_date", F.date_add("date", F.col("ahead"))).join(later, "other_date")
    pairs = ahead.groupBy(apart).agg(F.sum(F.when(F.col("ahead") == 0, same).otherwise(F.col("n") * F.col("other_n"))).alias("pairs"))

    lat, long = F.radians("lat"), F.radians("long")
    axes = {"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)}
    groups = incidents.groupBy("date", "lat", "long").agg(F.count("*").alias("n")).withColumns(
        {a: F.floor(v * EARTH_RADIUS / metres) for a, v in axes.items()} | {"t": F.floor(F.unix_date("date") / span)})
    around = groups.select("date", "lat", "long", "n", *(F.col(a) for a in axes), F.explode(F.array(F.col("t"), F.col("t") + 1)).alias("t"))
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    others = groups.withColumnsRenamed({c: f"other_{c}" for c in ("date", "lat", "long", "n")})
    met = around.join(others, [*axes, "t"])
    first = F.struct("date", "lat", "long") < F.struct("other_date", "other_lat", "other_long")
    close = metres_between(F.col("lat"), F.col("long"), F.col("other_lat"), F.col("other_long")) <= metres
    apart_groups = met.filter(first & (F.datediff("other_date", "date") < span) & close).select(apart, (F.col("n") * F.col("other_n")).alias("k"))
    near = apart_groups.unionByName(groups.filter("n > 1").select(F.lit(0).alias("weeks_apart"), same.alias("k")))
    found = pairs.filter("pairs > 0").join(near.groupBy("weeks_apart").agg(F.sum("k").alias("near_pairs")), "weeks_apart", "left").fillna({"near_pairs": 0})
    return found.select("weeks_apart", "pairs", "near_pairs", (F.col("near_pairs") / F.col("pairs")).alias("near_share"))
