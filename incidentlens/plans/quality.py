"""Feed quality: validation, repeats, revisions, lookup gaps and report delays.

Each job reads the raw feed once. Row-level checks are narrow expressions;
every grouping is a partial aggregate before its shuffle, and lookups meet
already-aggregated report counts rather than report rows wherever the
result allows it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens import config
from incidentlens.functions import calendar as cal
from incidentlens.functions.text import clean_text_columns
from incidentlens.operators.joins import checked_broadcast
from incidentlens.operators.spatial import TractIndex
from incidentlens.plans import prepare
from incidentlens.plans.prepare import clean_lookup, valid_reports
from incidentlens.sources.tables import REPORT_COLUMNS, REPORT_TEXT_COLUMNS, REPORTS_SCHEMA

REASONS = [
    "bad_date",
    "bad_time",
    "bad_weekday",
    "no_id",
    "no_location",
    "test_row",
    "unknown_offense",
    "weekday_mismatch",
]

REVISION_COLUMNS = [c for c in REPORT_COLUMNS if c not in ("INCIDENT_NUMBER", "OFFENSE_CODE")]


def trimmed_reports(reports: DataFrame) -> DataFrame:
    """All report rows with text trimmed and empty text as null; nothing dropped."""
    return clean_text_columns(reports, [c for c in REPORT_TEXT_COLUMNS if c in reports.columns])


def dedup_reports(reports: DataFrame) -> DataFrame:
    """Each distinct raw row once, compared on all twelve columns exactly as delivered.

    Spark de-duplicates within each partition before the shuffle, so a row
    repeated many times crosses the network about once per partition.
    """
    return reports.select(*REPORT_COLUMNS).dropDuplicates()


def code_descriptions(offense_codes: DataFrame) -> DataFrame:
    """Distinct trimmed descriptions of the offense lookup (null kept as a value)."""
    return clean_lookup(offense_codes).select(F.col("OFFENSE_DESCRIPTION").alias("__desc")).distinct()


def with_reasons(reports: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Trimmed report rows plus ``reasons``: the sorted names of the rules each row fails."""
    rows = trimmed_reports(reports)
    date_text, time_text = cal.split_date_time(F.col("OCCURRED_ON_DATE"))
    date = cal.parse_day_first(date_text)
    hour, minute = cal.clock_hour(time_text), cal.clock_minute(time_text)
    weekday = F.col("DAY_OF_WEEK")
    known = checked_broadcast(code_descriptions(offense_codes).withColumn("__known", F.lit(True)))
    joined = rows.join(known, rows["OFFENSE_DESCRIPTION"].eqNullSafe(known["__desc"]), "left")
    checks = {
        "no_id": F.col("INCIDENT_NUMBER").isNull(),
        "test_row": F.col("INCIDENT_NUMBER").eqNullSafe(F.lit(config.TEST_INCIDENT)),
        "bad_date": date.isNull(),
        "bad_time": hour.isNull() | (hour > 23) | F.coalesce(minute > 59, F.lit(False)),
        "bad_weekday": ~F.coalesce(weekday.isin(config.WEEKDAYS), F.lit(False)),
        "weekday_mismatch": F.coalesce(
            weekday.isin(config.WEEKDAYS) & date.isNotNull() & (weekday != F.date_format(date, "EEEE")), F.lit(False)
        ),
        "no_location": F.col("Lat").isNull() | F.col("Long").isNull() | ((F.col("Lat") == 0) & (F.col("Long") == 0)),
        "unknown_offense": F.col("__known").isNull(),
    }
    flags = F.array(*[F.when(checks[name], F.lit(name)) for name in REASONS])
    return joined.select(*REPORT_COLUMNS, F.filter(flags, lambda r: r.isNotNull()).alias("reasons"))


def quarantine_reports(reports: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with their reasons (repeats kept)."""
    return with_reasons(reports, offense_codes).filter(F.size("reasons") > 0)


def write_validation(reports: DataFrame, offense_codes: DataFrame, root: str) -> tuple[str, str]:
    """Write the validated and the quarantine table in one pass; returns their two paths.

    Rows are annotated once and written partitioned by outcome, so
    ``root/valid=true`` holds the rows without reasons and
    ``root/valid=false`` the failing rows with their reasons. A re-run
    replaces both.
    """
    annotated = with_reasons(reports, offense_codes).withColumn("valid", F.size("reasons") == 0)
    annotated.write.mode("overwrite").partitionBy("valid").parquet(root)
    root = root.rstrip("/")
    return f"{root}/valid=true", f"{root}/valid=false"


def read_outcome(spark, root: str, valid: bool) -> DataFrame:
    """One half of a table written by :func:`write_validation` (empty if no row had that outcome)."""
    schema = T.StructType(
        [*REPORTS_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("valid", T.BooleanType())]
    )
    table = spark.read.schema(schema).parquet(root).filter(F.col("valid") == valid).drop("valid")
    return table.drop("reasons") if valid else table


def quality_profile(reports: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Per failing rule: rows failing it and their share of all report rows.

    One aggregate pass computes all rule counts and the total together.
    """
    annotated = with_reasons(reports, offense_codes)
    sums = annotated.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.sum(F.array_contains("reasons", r).cast("long")).alias(r) for r in REASONS],
    )
    long = sums.unpivot("__total", REASONS, "reason", "n")
    return long.filter(F.col("n") > 0).select("reason", "n", (F.col("n") / F.col("__total")).alias("share"))


def unmatched_offenses(reports: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Report descriptions the lookup does not list (null equal to null), with row counts."""
    counts = valid_reports(reports).groupBy("OFFENSE_DESCRIPTION").agg(F.count(F.lit(1)).alias("n"))
    known = checked_broadcast(code_descriptions(offense_codes))
    return counts.join(known, counts["OFFENSE_DESCRIPTION"].eqNullSafe(known["__desc"]), "left_anti")


def lookup_fanout(reports: DataFrame, offense_codes: DataFrame, crime_classes: DataFrame) -> DataFrame:
    """Lookup keys listed more than once and the report rows they multiply."""
    codes = clean_lookup(offense_codes)
    classes = clean_lookup(crime_classes)
    by_desc = valid_reports(reports).groupBy("OFFENSE_DESCRIPTION").agg(F.count(F.lit(1)).alias("reports"))

    dup_desc = codes.groupBy("OFFENSE_DESCRIPTION").agg(F.count(F.lit(1)).alias("lookup_rows")).filter("lookup_rows >= 2")
    desc_rows = dup_desc.join(
        by_desc.withColumnRenamed("OFFENSE_DESCRIPTION", "__d"),
        dup_desc["OFFENSE_DESCRIPTION"].eqNullSafe(F.col("__d")),
        "left",
    ).select(
        F.lit("offense_codes").alias("lookup"),
        F.col("OFFENSE_DESCRIPTION").alias("key_value"),
        "lookup_rows",
        F.coalesce(F.col("reports"), F.lit(0)).alias("report_rows"),
    )

    # (report, offense_codes row) matches per offense group.
    matches = by_desc.join(
        codes.select(F.col("OFFENSE_DESCRIPTION").alias("__d"), "OFFENSE_CODE_GROUP"),
        by_desc["OFFENSE_DESCRIPTION"].eqNullSafe(F.col("__d")),
    ).groupBy("OFFENSE_CODE_GROUP").agg(F.sum("reports").alias("reports"))
    dup_group = classes.groupBy("OFFENSE_CODE_GROUP").agg(F.count(F.lit(1)).alias("lookup_rows")).filter("lookup_rows >= 2")
    group_rows = dup_group.join(
        matches.withColumnRenamed("OFFENSE_CODE_GROUP", "__g"),
        dup_group["OFFENSE_CODE_GROUP"].eqNullSafe(F.col("__g")),
        "left",
    ).select(
        F.lit("crime_classes").alias("lookup"),
        F.col("OFFENSE_CODE_GROUP").alias("key_value"),
        "lookup_rows",
        F.coalesce(F.col("reports"), F.lit(0)).alias("report_rows"),
    )
    return desc_rows.unionByName(group_rows).withColumn("report_rows", F.col("report_rows").cast("long"))


def offense_code_mismatch(reports: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Where the report's own code is null or differs from the code the lookup gives its description."""
    pairs = valid_reports(reports).groupBy("OFFENSE_CODE", "OFFENSE_DESCRIPTION").agg(F.count(F.lit(1)).alias("k"))
    codes = clean_lookup(offense_codes).select(
        F.col("OFFENSE_CODE").alias("lookup_code"), F.col("OFFENSE_DESCRIPTION").alias("__d")
    )
    joined = pairs.join(checked_broadcast(codes), pairs["OFFENSE_DESCRIPTION"].eqNullSafe(F.col("__d")))
    differs = F.col("OFFENSE_CODE").isNull() | (F.col("OFFENSE_CODE") != F.col("lookup_code"))
    return (
        joined.filter(differs)
        .groupBy(F.col("OFFENSE_CODE").alias("report_code"), "lookup_code", "OFFENSE_DESCRIPTION")
        .agg(F.sum("k").alias("n"))
    )


def multi_offense_incidents(reports: DataFrame) -> DataFrame:
    """Incident numbers carrying at least two distinct non-null offense codes."""
    grouped = valid_reports(reports).groupBy("INCIDENT_NUMBER").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("OFFENSE_CODE")).alias("codes"),
    )
    return grouped.select(
        "INCIDENT_NUMBER", F.size("codes").cast("int").alias("offenses"), "rows", "codes"
    ).filter(F.col("offenses") >= 2)


def _varies(c: str, text: bool):
    """More than one distinct value in the group, null counted as a value.

    Text is compared through two independent 64- and 32-bit hashes, whose
    minimum and maximum fit a hash aggregate (string minimums would force a
    sort-based aggregate); values that differ are reported unless both
    hashes collide.
    """
    non_null = F.count(c)
    has_both = (non_null > 0) & (non_null < F.count(F.lit(1)))
    if text:
        h1, h2 = F.xxhash64(c), F.hash(c)
        differs = (F.min(F.when(F.col(c).isNotNull(), h1)) != F.max(F.when(F.col(c).isNotNull(), h1))) | (
            F.min(F.when(F.col(c).isNotNull(), h2)) != F.max(F.when(F.col(c).isNotNull(), h2))
        )
    else:
        differs = F.min(c) != F.max(c)
    return differs | has_both


def report_revisions(reports: DataFrame) -> DataFrame:
    """Report offenses (incident number, code) delivered in several extracts and the columns that changed.

    One hash aggregate per identity: change detection compares minimum and
    maximum (of hashes, for text) per column, so no per-group value sets are
    kept except the few distinct extract times.
    """
    rows = valid_reports(reports)
    text = set(REPORT_TEXT_COLUMNS)
    # Most report offenses arrive once: find the few with two extract times
    # using fixed-width aggregates, and compare columns only for those.
    spans = rows.groupBy("INCIDENT_NUMBER", "OFFENSE_CODE").agg(
        F.min("EXTRACT_TS").alias("__first"), F.max("EXTRACT_TS").alias("__last")
    )
    resent = spans.filter(F.col("__first") < F.col("__last")).select(
        F.col("INCIDENT_NUMBER").alias("__inc"), F.col("OFFENSE_CODE").alias("__code")
    )
    same = rows["INCIDENT_NUMBER"].eqNullSafe(resent["__inc"]) & rows["OFFENSE_CODE"].eqNullSafe(resent["__code"])
    rows = rows.join(resent, same, "left_semi")
    agg = rows.groupBy("INCIDENT_NUMBER", "OFFENSE_CODE").agg(
        F.size(F.collect_set("EXTRACT_TS")).alias("versions"),
        *[F.coalesce(_varies(c, c in text), F.lit(False)).alias(f"__chg_{c}") for c in REVISION_COLUMNS],
    )
    names = F.array(*[F.when(F.col(f"__chg_{c}"), F.lit(c)) for c in sorted(REVISION_COLUMNS)])
    return agg.filter(F.col("versions") >= 2).select(
        "INCIDENT_NUMBER",
        "OFFENSE_CODE",
        F.col("versions").cast("int").alias("versions"),
        F.filter(names, lambda c: c.isNotNull()).alias("changed_columns"),
    )


def current_reports(reports: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Current state of each report offense: the distinct rows carrying its latest extract time."""
    return latest_versions(valid_reports(reports), extra_columns)


def latest_versions(valid: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """:func:`current_reports` of rows that are trimmed and valid already.

    One shuffle on the identity (incident number, code) and one sort, newest
    rows first; exact repeats are adjacent in it and dropped by comparing each
    row with the previous. ``extra_columns`` are carried along from the repeat
    that stays.
    """
    rows = valid.select(*REPORT_COLUMNS, *extra_columns)
    identity = ["INCIDENT_NUMBER", "OFFENSE_CODE"]
    others = [c for c in REPORT_COLUMNS if c not in (*identity, "EXTRACT_TS")]
    order = Window.partitionBy(*identity).orderBy(F.col("EXTRACT_TS").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in others])
    row = F.struct("EXTRACT_TS", *others)
    first = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = rows.withColumn("__max_ts", F.first("EXTRACT_TS").over(first)).withColumn("__prev", F.lag(row).over(order))
    keep = F.col("EXTRACT_TS").eqNullSafe(F.col("__max_ts")) & ~F.coalesce(
        F.col("__prev").eqNullSafe(row), F.lit(False)
    )
    return latest.filter(keep).select(*REPORT_COLUMNS, *extra_columns)


def report_delays(reports: DataFrame) -> DataFrame:
    """Dated valid rows with ``delay``: UTC extract date minus occurrence date, in days."""
    rows = valid_reports(reports)
    date = cal.occurred_date(F.col("OCCURRED_ON_DATE"))
    dated = rows.select(date.alias("DATE"), "EXTRACT_TS").filter(F.col("DATE").isNotNull())
    return dated.select(
        F.year("DATE").alias("YEAR"),
        F.datediff(cal.utc_date(F.col("EXTRACT_TS")), F.col("DATE")).alias("delay"),
    )


def report_delay_stats(reports: DataFrame) -> DataFrame:
    delays = report_delays(reports)
    return delays.groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.avg((F.col("delay") > 30).cast("double")).alias("late_share"),
    )


def preparation_row_accounting(reports: DataFrame, offense_codes: DataFrame, crime_classes: DataFrame, index: TractIndex) -> DataFrame:
    """Per UTC month of publication, the rows the preparation drops or multiplies at each step.

    incident_rows = raw_rows - no_id + lookup_extra - no_point - outside + boundary_extra.
    """
    month = F.trunc(cal.utc_date(F.col("EXTRACT_TS")), "month").alias("extract_month")
    raw = reports.groupBy(month).agg(F.count("*").alias("raw_rows"))
    valid = valid_reports(reports).groupBy(month).agg(F.count("*").alias("valid"))
    clean = prepare.clean_reports(reports, offense_codes, crime_classes, extra_columns=("EXTRACT_TS",))
    places = clean.groupBy(month, "LAT", "LONG").agg(F.count("*").alias("n"))
    pointed = F.col("LAT").isNotNull() & F.col("LONG").isNotNull()
    cleaned = places.groupBy("extract_month").agg(F.sum("n").alias("clean"), F.sum(F.when(pointed, F.col("n"))).alias("pointed"))
    located = index.locate(places.filter(pointed), x="LONG", y="LAT").groupBy("extract_month", "LAT", "LONG").agg(
        F.first("n").alias("n"), F.count("*").alias("tracts"))
    inside = located.groupBy("extract_month").agg(F.sum("n").alias("inside"), F.sum(F.col("n") * F.col("tracts")).alias("incident_rows"))
    months = reduce(lambda a, b: a.join(b, "extract_month", "left"), [raw, valid, cleaned, inside]).fillna(0)
    return months.select(
        "extract_month", "raw_rows", F.expr("raw_rows - valid").alias("no_id"), F.expr("clean - valid").alias("lookup_extra"),
        F.expr("clean - pointed").alias("no_point"), F.expr("pointed - inside").alias("outside"),
        F.expr("incident_rows - inside").alias("boundary_extra"), "incident_rows")


def nowcast_recent_days(reports: DataFrame, today: dt.date, days: int = 30, base_year: int = 2022) -> DataFrame:
    """Final counts to expect for the last ``days`` days, from how complete ``base_year`` was at the same age.

    A report offense counts once, with the date and delay of its first delivery up to ``today``.
    """
    published = cal.utc_date(F.col("EXTRACT_TS"))
    dated = valid_reports(reports).withColumn("DATE", cal.occurred_date(F.col("OCCURRED_ON_DATE"))).filter(
        F.col("DATE").isNotNull() & (published <= F.lit(today)))
    first = dated.groupBy("INCIDENT_NUMBER", "OFFENSE_CODE").agg(F.min(F.struct("EXTRACT_TS", "DATE")).alias("first")).select("first.*")
    counts = first.groupBy("DATE", F.datediff(published, "DATE").alias("delay")).agg(F.count("*").alias("n"))
    ages = F.sequence(F.lit(0), F.lit(days - 1))
    share = F.sum(F.when(F.col("delay") <= F.col("age"), F.col("n")).otherwise(0)) / F.sum("n")
    complete = counts.filter(F.year("DATE") == base_year).groupBy("delay").agg(F.sum("n").alias("n")).withColumn(
        "age", F.explode(ages)).groupBy("age").agg(share.alias("completeness"))
    known = counts.groupBy("DATE").agg(F.sum("n").alias("known"))
    calendar = reports.sparkSession.range(1).select(F.explode(ages).alias("age")).withColumn("DATE", F.date_sub(F.lit(today), F.col("age")))
    return calendar.join(known, "DATE", "left").join(complete, "age", "left").select(
        "DATE", "age", F.coalesce("known", F.lit(0)).alias("known"), "completeness",
        F.when(F.col("completeness") > 0, F.coalesce("known", F.lit(0)) / F.nullif("completeness", F.lit(0.0))).alias("estimate"))


def approx_delay_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of delay per occurrence year from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges them
    after the shuffle; its rank error is at most rows / accuracy.
    """
    delays = report_delays(reports)
    q = delays.groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "YEAR",
        "rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
