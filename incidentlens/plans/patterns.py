"""Patterns over years, places and offenses: published counts, hot spots, seasons and offenses that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.operators.spatial import TractIndex
from incidentlens.plans import prepare
from incidentlens.plans.spatial_checks import tract_adjacency
from incidentlens.sources.tables import REPORT_COLUMNS

HOT = 1.96  # two-sided 5 % limit of a standard normal value


def counts_as_published(reports: DataFrame, offense_codes: DataFrame, crime_classes: DataFrame, index: TractIndex, years: range) -> DataFrame:
    """Incidents per year and neighbourhood as they stood at the end of each of ``years``, beside today's number.

    A report version counts from the year it was published until the year
    before the next version of its report offense. All versions are prepared
    once; only their counts are then spread over the years they stood.
    """
    rows = prepare.valid_reports(reports).select(*REPORT_COLUMNS).distinct()
    time = F.unix_micros("EXTRACT_TS")
    later = Window.partitionBy("INCIDENT_NUMBER", "OFFENSE_CODE").orderBy(time).rangeBetween(1, Window.unboundedFollowing)
    spans = rows.withColumns({"since": F.year("EXTRACT_TS"), "replaced": F.year(F.min("EXTRACT_TS").over(later)), "newest": F.min("EXTRACT_TS").over(later).isNull()})
    extra = ("since", "replaced", "newest")
    incidents = prepare.assign_tracts(prepare.clean_reports(spans, offense_codes, crime_classes, extra), index, extra)
    counts = incidents.filter("YEAR IS NOT NULL").groupBy("YEAR", "Name", *extra).agg(F.count("*").alias("k"))
    standing = F.filter(F.array(*map(F.lit, years)), lambda y: (y >= F.col("since")) & (F.col("replaced").isNull() | (y < F.col("replaced"))))
    published = counts.select("YEAR", "Name", "k", F.explode(standing).alias("as_of")).groupBy("as_of", "YEAR", "Name").agg(F.sum("k").alias("n"))
    today = counts.filter("newest").groupBy(F.col("YEAR").alias("_year"), F.col("Name").alias("_name")).agg(F.sum("k").alias("latest_n"))
    joined = published.join(today, (F.col("YEAR") == F.col("_year")) & F.col("Name").eqNullSafe(F.col("_name")), "left")
    return joined.select("as_of", "YEAR", "Name", "n", F.coalesce("latest_n", F.lit(0)).alias("latest_n"))


def emerging_hotspots(incidents: DataFrame, tracts: DataFrame) -> DataFrame:
    """Getis-Ord Gi* of every tract and year: whether a tract and its neighbours hold significantly many incidents.

    ``z`` is null where all tracts have the same count or every tract is a
    neighbour. ``emerging`` marks hot tracts that were hot in no earlier year.
    """
    counted = incidents.filter("YEAR IS NOT NULL").groupBy("GEOID10", "YEAR").agg(F.count("*").alias("n"))
    years = counted.agg(F.array_sort(F.collect_set("YEAR")).alias("years"))
    grid = tracts.select("FID", "GEOID10").join(F.broadcast(years)).select("FID", "GEOID10", F.explode("years").alias("YEAR"))  # one row of years
    cells = grid.join(counted, ["GEOID10", "YEAR"], "left").fillna({"n": 0})
    pairs = tract_adjacency(tracts).select("FID_a", "FID_b")
    around = tracts.select(F.col("FID").alias("FID_a"), F.col("FID").alias("FID_b")).unionByName(pairs).unionByName(pairs.select(F.col("FID_b").alias("FID_a"), F.col("FID_a").alias("FID_b")))
    local = around.join(cells.select(F.col("FID").alias("FID_b"), "YEAR", "n"), "FID_b").groupBy(F.col("FID_a").alias("FID"), "YEAR").agg(F.count("*").alias("k"), F.sum("n").alias("s"))
    year = Window.partitionBy("YEAR")
    stats = cells.select("*", F.avg("n").over(year).alias("m"), F.stddev_pop("n").over(year).alias("d"), F.count("*").over(year).alias("all"))
    spread = F.col("d") * F.sqrt(F.col("k") * (F.col("all") - F.col("k")) / F.nullif(F.col("all") - 1, F.lit(0)))
    z = F.round((F.col("s") - F.col("k") * F.col("m")) / F.nullif(spread, F.lit(0.0)), 6)
    scored = stats.join(local, ["FID", "YEAR"]).withColumn("z", z).withColumn("hot", F.coalesce(F.col("z") >= HOT, F.lit(False)))
    before = Window.partitionBy("FID").orderBy("YEAR").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("YEAR") == F.min("YEAR").over(Window.partitionBy("FID"))
    return scored.select("FID", "GEOID10", "YEAR", "n", "z", "hot", (F.col("hot") & ~first & ~F.coalesce(F.bool_or("hot").over(before), F.lit(False))).alias("emerging"))


def offense_associations(reports: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Pairs of offense groups found in one incident, with ``lift``: how much more often than if they were independent.

    Incidents are first reduced to their sets of groups, of which there are
    few different ones; pairs are made from those.
    """
    codes = prepare.clean_lookup(offense_codes).filter("OFFENSE_DESCRIPTION IS NOT NULL AND OFFENSE_CODE_GROUP IS NOT NULL")
    sure = codes.groupBy("OFFENSE_DESCRIPTION").agg(F.min("OFFENSE_CODE_GROUP").alias("g"), F.max("OFFENSE_CODE_GROUP").alias("other")).filter("g = other")
    rows = prepare.valid_reports(reports).select("INCIDENT_NUMBER", "OFFENSE_DESCRIPTION").join(sure, "OFFENSE_DESCRIPTION")
    sets = rows.groupBy("INCIDENT_NUMBER").agg(F.array_sort(F.collect_set("g")).alias("groups")).groupBy("groups").agg(F.count("*").alias("k"))
    single = sets.select(F.explode("groups").alias("g"), "k").groupBy("g").agg(F.sum("k").alias("k"))
    pairs = sets.select("groups", "k", F.posexplode("groups").alias("i", "group_a")).select("group_a", "k", F.explode(F.slice("groups", F.col("i") + 2, F.size("groups"))).alias("group_b"))
    both = pairs.groupBy("group_a", "group_b").agg(F.sum("k").alias("incidents"))
    for side in ("a", "b"):
        both = both.join(single.select(F.col("g").alias(f"group_{side}"), F.col("k").alias(f"incidents_{side}")), f"group_{side}")
    total = sets.agg(F.sum("k").alias("total"))
    lift = F.col("incidents").cast("double") * F.col("total") / (F.col("incidents_a").cast("double") * F.col("incidents_b"))
    return both.join(F.broadcast(total)).select("group_a", "group_b", "incidents", "incidents_a", "incidents_b", lift.alias("lift"))  # one row of totals


def seasonally_adjusted_counts(incidents: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Monthly counts per offense group, their centred yearly mean and the counts without the yearly cycle.

    The cycle is the mean deviation of each calendar month from the yearly
    mean, shifted so that its twelve values sum to 0.
    """
    months = F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(last_year), F.lit(12), F.lit(1)), F.expr("INTERVAL 1 MONTH"))
    month = F.trunc("DATE", "month")
    counted = incidents.filter(F.year("DATE").between(first_year, last_year)).groupBy("OFFENSE_CODE_GROUP", month.alias("month")).agg(F.count("*").alias("n"))
    filled = counted.groupBy("OFFENSE_CODE_GROUP").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("held")).select("OFFENSE_CODE_GROUP", "held", F.explode(months).alias("month"))
    rows = filled.select("OFFENSE_CODE_GROUP", "month", F.coalesce(F.col("held")[F.col("month")], F.lit(0)).alias("n"))
    group = Window.partitionBy("OFFENSE_CODE_GROUP").orderBy("month")
    year = F.sum("n").over(group.rowsBetween(-6, 6)) - (F.lag("n", 6).over(group) + F.lead("n", 6).over(group)) / 2
    trended = rows.withColumn("trend", year / 12)
    one, same = Window.partitionBy("OFFENSE_CODE_GROUP"), Window.partitionBy("OFFENSE_CODE_GROUP", F.month("month"))
    cycle = trended.withColumn("e", F.avg(F.col("n") - F.col("trend")).over(same))
    seasonal = F.col("e") - F.avg("e").over(one)  # every calendar month has as many rows, so this is the mean of the twelve
    return cycle.withColumn("s", seasonal).select("OFFENSE_CODE_GROUP", "month", "n", "trend", F.round("s", 6).alias("seasonal"), F.round(F.col("n") - F.col("s"), 6).alias("adjusted"))
