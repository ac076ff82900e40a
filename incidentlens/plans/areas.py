"""Where incidents happen: neighbourhoods, tracts, districts, streets and grid cells.

Per-area tables join the tract layer and attribute sheet only after the
incidents are counted, so each join meets one row per tract. Rankings within
an area run on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens import config
from incidentlens.operators.joins import checked_broadcast
from incidentlens.operators.ranking import share_of_total, top_k_with_ties
from incidentlens.sources.tables import PROFILE_COUNT_COLUMNS

VULNERABILITY_ATTRIBUTES = ["TotDis", "TotChild", "OlderAdult", "Low_to_No", "LEP", "POC2", "MedIllnes"]


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("n")


def _shootings() -> F.Column:
    return F.sum((F.col("SHOOTING") == config.SHOOTING).cast("long")).alias("shootings")


def neighbourhood_counts(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("Name").agg(_count())


def shooting_rate_by_neighbourhood(incidents: DataFrame) -> DataFrame:
    return (
        incidents.groupBy("Name")
        .agg(_count(), _shootings())
        .withColumn("shooting_rate", F.col("shootings") / F.col("n"))
    )


def top_groups_by_neighbourhood(incidents: DataFrame, k: int = 3) -> DataFrame:
    counts = incidents.filter(F.col("OFFENSE_CODE_GROUP").isNotNull()).groupBy("Name", "OFFENSE_CODE_GROUP").agg(_count())
    return top_k_with_ties(counts, k, partition_by=["Name"])


def district_tract_crosswalk(incidents: DataFrame) -> DataFrame:
    counts = incidents.groupBy("DISTRICT", "GEOID10").agg(_count())
    return share_of_total(counts, partition_by=["GEOID10"]).withColumnRenamed("share", "share_of_tract")


def tract_rates_per_capita(incidents: DataFrame, tracts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Incidents per thousand residents for every tract (n = 0 where none)."""
    counts = incidents.groupBy("GEOID10").agg(_count())
    layer = tracts.select("GEOID10", "Name")
    pop = checked_broadcast(profiles.select("GEOID10", "POP100_RE"), max_rows=1_000_000)
    joined = layer.join(counts, "GEOID10", "left").join(pop, "GEOID10", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select(
        "GEOID10",
        "Name",
        n.alias("n"),
        "POP100_RE",
        F.when(F.col("POP100_RE") != 0, F.lit(1000.0) * n / F.col("POP100_RE")).alias("rate_per_1000"),
    )


def neighbourhood_rates(tract_rates: DataFrame) -> DataFrame:
    agg = tract_rates.groupBy("Name").agg(
        F.sum("n").cast("long").alias("n"), F.sum("POP100_RE").cast("long").alias("population")
    )
    return agg.withColumn(
        "rate_per_1000", F.when(F.col("population") != 0, F.lit(1000.0) * F.col("n") / F.col("population"))
    )


def vulnerability_correlation(tract_rates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pearson r between each tract's incident rate and each resident-share attribute."""
    attrs = profiles.select("GEOID10", *VULNERABILITY_ATTRIBUTES)
    rated = tract_rates.filter(F.col("POP100_RE") > 0).join(attrs, "GEOID10")
    shares = rated.select(
        "rate_per_1000",
        *[(F.col(a).cast("double") / F.col("POP100_RE")).alias(a) for a in VULNERABILITY_ATTRIBUTES],
    )
    long = shares.unpivot("rate_per_1000", VULNERABILITY_ATTRIBUTES, "attribute", "share")
    stats = long.groupBy("attribute").agg(
        F.corr("rate_per_1000", "share").alias("r"),
        F.count(F.lit(1)).alias("tracts"),
        F.var_pop("rate_per_1000").alias("__vr"),
        F.var_pop("share").alias("__vs"),
    )
    return stats.select(
        "attribute",
        F.when((F.col("__vr") > 0) & (F.col("__vs") > 0), F.col("r")).alias("r"),
        "tracts",
    )


def neighbourhood_weekday_hour_grid(incidents: DataFrame) -> DataFrame:
    """For each neighbourhood, every weekday x hour (7 x 24) with its count, 0 if none."""
    rows = incidents.filter(F.col("DAY_OF_WEEK").isNotNull() & F.col("TIME_HOUR").between(0, 23))
    counts = rows.groupBy("Name", "DAY_OF_WEEK", "TIME_HOUR").agg(_count())
    names = counts.select("Name").distinct()
    weekdays = F.array(*[F.lit(d) for d in config.WEEKDAYS])
    grid = names.select("Name", F.explode(weekdays).alias("DAY_OF_WEEK")).select(
        "Name", "DAY_OF_WEEK", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("TIME_HOUR")
    )
    c = counts.withColumnsRenamed({"Name": "__name", "DAY_OF_WEEK": "__dow", "TIME_HOUR": "__hour"})
    cond = grid["Name"].eqNullSafe(c["__name"]) & (grid["DAY_OF_WEEK"] == c["__dow"]) & (grid["TIME_HOUR"] == c["__hour"])
    return grid.join(c, cond, "left").select("Name", "DAY_OF_WEEK", "TIME_HOUR", F.coalesce("n", F.lit(0)).alias("n"))


def density_grid(clean: DataFrame, cells_per_degree: int = 256) -> DataFrame:
    """Rows per square grid cell of 1 / cells_per_degree degrees; 0/0 and partial coordinates skipped."""
    located = clean.filter(
        F.col("LAT").isNotNull() & F.col("LONG").isNotNull() & ~((F.col("LAT") == 0) & (F.col("LONG") == 0))
    )
    return located.groupBy(
        F.floor(F.col("LONG") * cells_per_degree).cast("long").alias("cell_x"),
        F.floor(F.col("LAT") * cells_per_degree).cast("long").alias("cell_y"),
    ).agg(_count())


def street_counts(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("STREET").isNotNull()).groupBy("STREET").agg(_count())


def street_hotspots(clean: DataFrame, k: int = 20) -> DataFrame:
    """Streets with rank <= k by rows, ties kept.

    Spark keeps only each partition's top-ranked rows before gathering them,
    so the final ranking sees at most k-plus-ties rows per partition.
    """
    return top_k_with_ties(street_counts(clean), k)


def heavy_hitter_streets(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Streets holding at least ``share`` of the located-or-not cleaned rows that name a street.

    Counts are exact partial aggregates; the total is a scalar subquery over
    the same counts, so no row is gathered in one place.
    """
    counts = street_counts(clean)
    total = counts.agg(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= F.lit(share) * total).select("STREET", F.col("n").alias("n_est"))


def approx_distinct_incidents_by_tract(located: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct incident numbers per tract from HyperLogLog++ sketches."""
    return (
        located.filter(F.col("INCIDENT_NUMBER").isNotNull())
        .groupBy("GEOID10")
        .agg(F.approx_count_distinct("INCIDENT_NUMBER", rsd).alias("incidents"))
    )


def tract_profile_counts(profiles: DataFrame) -> DataFrame:
    """Attribute counts of each tract, for joining to per-tract results."""
    return profiles.select("GEOID10", *PROFILE_COUNT_COLUMNS)
