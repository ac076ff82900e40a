"""Ready-made jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet file or folder per table, named after the
table (``incident_reports.parquet``, ``offense_codes.parquet``,
``crime_classes.parquet``, ``tracts.parquet``, ``tract_profiles.parquet``).
Dashboard jobs use the dashboard defaults: severity Part One, every
neighbourhood, dates from 2015-01-01 with no upper bound, offense group
``Assault - Serious`` for the drill-down, hour as the time unit and k = 5.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from incidentlens import config, session
from incidentlens.functions import calendar as cal
from incidentlens.functions.text import clean_text_columns
from incidentlens.operators import sessions
from incidentlens.operators.spatial import TractIndex
from incidentlens.plans import areas, dashboard, detail_table, models, near_repeat, outlines, patterns, prepare, quality, refresh, spatial_checks, summary, trends
from incidentlens.sources import csv_export, csv_reports, layers, workbooks
from incidentlens.sources.tables import SOURCE_FILE, SOURCE_ROW, Tables, read_table

DRILL_DOWN_OFFENSES = ("Assault - Serious",)
DEFAULT_FILTERS = config.Filters()
NOWCAST_DAY = dt.date(2024, 12, 31)
# Selections that compare_selections sets side by side.
SELECTIONS = {
    "harbour": config.Filters(("Part One", "Part Two"), ("Marrow Bay", "Saltmarsh", "Tanner's Wharf"), dt.date(2018, 1, 1), dt.date(2019, 12, 31)),
    "corner": config.Filters(("Part Two",), ("Saint-Rémy Corner", "Marrow Bay"), dt.date(2019, 1, 1), dt.date(2022, 6, 30)),
    "calls": config.Filters(("Part Three", "Other"), None, dt.date(2020, 3, 15), dt.date(2020, 6, 14)),
}

SEARCH = "theft central ave"
PAGE = (500, 25)  # rows to skip and rows to show

_COPIES: set[str] = set()
_INDEXES: dict[tuple[str, str], TractIndex] = {}


def tract_index(spark: SparkSession, data_dir: str) -> TractIndex:
    """The grid index of the folder's tract layer, built once per application and state of the layer's files."""
    key = (spark.sparkContext.applicationId, session.input_stamp(spark, f"{data_dir}/tracts.parquet"))
    if key not in _INDEXES:
        _INDEXES[key] = TractIndex.build(Tables(spark, data_dir).tracts())
    return _INDEXES[key]


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when the input has fewer splits than the cluster has task slots.

    A feed of many files already has enough splits and is left alone; a
    single large file with one row group would otherwise be parsed by one
    task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed, spread over all task slots when it has few splits."""
    return spread(Tables(spark, data_dir).reports())


def clean_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prepare.clean_reports(spread(t.reports()), t.offense_codes(), t.crime_classes())


def incidents_from_raw(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    """The incidents table computed from the raw folder.

    ``with_position`` carries each row's source file, row index and lookup
    row, which order rows the way the feed delivered them.
    """
    t = Tables(spark, data_dir)
    extra: tuple[str, ...] = ()
    codes = t.offense_codes()
    reports = t.reports()
    if with_position:
        reports = t.reports(with_position=True)
        codes = t.offense_codes(with_position=True).withColumnRenamed(SOURCE_ROW, prepare.CODE_ROW).drop(SOURCE_FILE)
        extra = POSITION_COLUMNS
    return prepare.prepare_incidents(
        spread(reports), codes, t.crime_classes(), t.tracts(), extra_columns=extra, index=tract_index(spark, data_dir)
    )


POSITION_COLUMNS = (SOURCE_FILE, SOURCE_ROW, prepare.CODE_ROW)
_PREPARED: dict[tuple[str, str, str], tuple[str, StructType]] = {}


SOURCES = ("incident_reports", "offense_codes", "crime_classes", "tracts")


def _materialized(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The prepared table of ``kind`` for ``data_dir``, written once per application and state of the source files.

    Dashboards and reports read this Parquet table instead of re-parsing the
    raw feed for every output. New or replaced
    source files lead to a new table.
    """
    stamp = session.input_stamp(spark, *(f"{data_dir}/{name}.parquet" for name in SOURCES))
    key = (spark.sparkContext.applicationId, stamp, kind)
    if key not in _PREPARED:
        df = incidents_from_raw(spark, data_dir, with_position=True) if kind == "incidents" else clean_from_raw(spark, data_dir)
        path = session.stable_dir(spark, f"prepared-{kind}", *key)
        prepare.write_incidents(df, path)
        _PREPARED[key] = path, df.schema  # an empty table has no files to take the schema from
    path, schema = _PREPARED[key]
    return spark.read.schema(schema).parquet(path)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and enriched reports, prepared once per application."""
    return _materialized(spark, data_dir, "clean").select(*prepare.CLEAN_COLUMNS)


def incidents(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    """The incidents table, prepared once per application and read from Parquet."""
    extra = POSITION_COLUMNS if with_position else ()
    return _materialized(spark, data_dir, "incidents").select(*prepare.INCIDENT_COLUMNS, *extra)


def view(spark: SparkSession, data_dir: str, with_position: bool = False) -> DataFrame:
    return dashboard.filter_incidents(incidents(spark, data_dir, with_position), DEFAULT_FILTERS)


def offense_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_offenses(view(spark, data_dir), DRILL_DOWN_OFFENSES)


# Preparation -----------------------------------------------------------------


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and enriched reports (no spatial step), computed from the raw folder."""
    return clean_from_raw(spark, data_dir)


def locate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw report rows with coordinates joined to every tract containing or touching them."""
    located = raw_reports(spark, data_dir).filter(F.col("Lat").isNotNull() & F.col("Long").isNotNull())
    pairs = tract_index(spark, data_dir).locate(located.select("INCIDENT_NUMBER", "Lat", "Long"), x="Long", y="Lat")
    return pairs.select("INCIDENT_NUMBER", "Lat", "Long", "FID", "GEOID10", "Name")


def prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the incidents table, write it (replacing the last run's output) and read it back."""
    path = write_prepared_incidents(spark, data_dir)
    schema = incidents_from_raw(spark, data_dir).schema  # an empty table has no files to take it from
    return spark.read.schema(schema).parquet(path).select(*prepare.INCIDENT_COLUMNS)


# Dashboard -------------------------------------------------------------------


def filter_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return view(spark, data_dir)


def counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.counts_by_time(view(spark, data_dir), "TIME_HOUR")


def counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.counts_by_time(view(spark, data_dir), "YEAR")


def counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.counts_by_time(view(spark, data_dir), "MONTH")


def counts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.counts_by_time(view(spark, data_dir), "DAY_OF_WEEK")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_categories(view(spark, data_dir), config.DEFAULT_TOP_K)


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.class_shares(view(spark, data_dir))


def shooting_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.shooting_shares(view(spark, data_dir))


def tract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.tract_counts(view(spark, data_dir), Tables(spark, data_dir).tracts())


def tract_choropleth_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.choropleth_classes(tract_counts(spark, data_dir).select("GEOID10", "n"))


def incident_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.incident_points(offense_view(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.daily_trend(offense_view(spark, data_dir))


def weekday_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.weekday_month_grid(offense_view(spark, data_dir))


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.weekday_hour_grid(offense_view(spark, data_dir))


def offense_heatmap_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.offense_heatmap_matrices(view(spark, data_dir))


def compare_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.compare_selections(incidents(spark, data_dir), SELECTIONS)


def incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.incident_table(view(spark, data_dir))


def detail_copy(spark: SparkSession, data_dir: str, *sort_by: str) -> str:
    """Folder of the detail table in one order, written once per application and state of the source files."""
    stamp = session.input_stamp(spark, *(f"{data_dir}/{name}.parquet" for name in SOURCES))
    path = session.stable_dir(spark, "detail-table", spark.sparkContext.applicationId, stamp, *sort_by)
    if path not in _COPIES:
        detail_table.write_copy(incident_table(spark, data_dir), path, list(sort_by))
        _COPIES.add(path)
    return path


def incident_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the detail table that match a search, from the files that its word index names."""
    return detail_table.search(spark, detail_copy(spark, data_dir, "NEIGHBOURHOOD", "STREET"), SEARCH)


def incident_table_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """A page of the detail table, newest incidents first, from the one or two files that hold it."""
    return detail_table.read_page(spark, detail_copy(spark, data_dir, "-DATE", "-TIME"), *PAGE)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary of all incidents (replacing the last run's) and read it back."""
    path = session.stable_dir(spark, "daily-summary", data_dir)
    summary.write_daily_summary(incidents(spark, data_dir), path)
    schema = summary.daily_summary(incidents(spark, data_dir)).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def offense_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.offense_options(view(spark, data_dir, with_position=True))


def default_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.default_offense(view(spark, data_dir, with_position=True))


def tract_point_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.tract_point_sets(view(spark, data_dir))


# Writers ---------------------------------------------------------------------


def write_prepared_incidents(spark: SparkSession, data_dir: str) -> str:
    """Prepare the incidents table from the raw folder, write it under the shared folder
    (replacing the last run's output) and return its path."""
    path = session.stable_dir(spark, "incidents", data_dir)
    prepare.write_incidents(incidents_from_raw(spark, data_dir), path)
    return path


def export_incidents_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the incidents as CSV (replacing the last export) and read the folder back."""
    folder = session.stable_dir(spark, "incidents-csv", data_dir)
    csv_export.write_incidents_csv(incidents(spark, data_dir), folder)
    return csv_export.read_incidents_csv(spark, folder)


def prepare_from_files(spark: SparkSession, reports: str, workbooks_dir: str, layers_dir: str, out_dir: str) -> DataFrame:
    """The whole preparation from source files: report CSVs, offense workbooks and tract layers in, gzipped incidents CSV out.

    Each argument names a folder. ``out_dir`` receives the decoded lookups and
    tracts and the export, which replace those of an earlier run; the export
    is read back.
    """
    lookups = workbooks.ingest_offense_workbooks(spark, workbooks_dir, f"{out_dir}/lookups")
    clean_text_columns(layers.read_layers(spark, layers_dir), ["GEOID10", "Name"]).write.mode("overwrite").parquet(f"{out_dir}/tracts")
    found = prepare.prepare_incidents(
        csv_reports.read_reports_csv(spark, reports), read_table(spark, lookups["offense_codes"], "offense_codes"),
        read_table(spark, lookups["crime_classes"], "crime_classes"), read_table(spark, f"{out_dir}/tracts", "tracts"))
    csv_export.write_incidents_csv(found, f"{out_dir}/incidents", compression="gzip")
    return csv_export.read_incidents_csv(spark, f"{out_dir}/incidents")


def refresh_dashboard_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten dashboard outputs for the default parameters; one row per output with its row count."""
    folder = session.stable_dir(spark, "dashboard", data_dir)
    return refresh.refresh_dashboard_outputs(
        incidents(spark, data_dir), Tables(spark, data_dir).tracts(), folder, DEFAULT_FILTERS, DRILL_DOWN_OFFENSES
    )


def quarantine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated and quarantine tables and return the quarantined rows with their reasons."""
    t = Tables(spark, data_dir)
    root = session.stable_dir(spark, "validation", data_dir)
    quality.write_validation(raw_reports(spark, data_dir), t.offense_codes(), root)
    return quality.read_outcome(spark, root, valid=False)


# Feed quality ----------------------------------------------------------------


def dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    # Partial de-duplication already happens in the scan tasks; no spreading needed.
    return quality.dedup_reports(Tables(spark, data_dir).reports())


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.quality_profile(raw_reports(spark, data_dir), t.offense_codes())


def unmatched_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.unmatched_offenses(raw_reports(spark, data_dir), t.offense_codes())


def lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.lookup_fanout(raw_reports(spark, data_dir), t.offense_codes(), t.crime_classes())


def offense_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.offense_code_mismatch(raw_reports(spark, data_dir), t.offense_codes())


def multi_offense_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.multi_offense_incidents(raw_reports(spark, data_dir))


def preparation_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.preparation_row_accounting(raw_reports(spark, data_dir), t.offense_codes(), t.crime_classes(), tract_index(spark, data_dir))


def nowcast_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nowcast_recent_days(raw_reports(spark, data_dir), NOWCAST_DAY)


def suggest_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial_checks.suggest_missing_locations(prepare.valid_reports(raw_reports(spark, data_dir)), tract_index(spark, data_dir))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.report_revisions(raw_reports(spark, data_dir))


def current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every report offense after applying all extracts."""
    return quality.current_reports(raw_reports(spark, data_dir))


def report_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.report_delay_stats(raw_reports(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_delay_quantiles(raw_reports(spark, data_dir))


# Time series -----------------------------------------------------------------


def district_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.district_monthly_counts(clean(spark, data_dir))


def monthly_ucr_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_ucr_counts(incidents(spark, data_dir))


def shooting_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.shooting_monthly_trend(incidents(spark, data_dir))


def cumulative_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cumulative_yearly_counts(incidents(spark, data_dir))


def group_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.group_first_last_seen(incidents(spark, data_dir))


def hour_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hour_profile_by_class(incidents(spark, data_dir))


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_counts(clean(spark, data_dir))


def year_month_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.year_month_levels(incidents(spark, data_dir))


def year_over_year_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.year_over_year_by_group(incidents(spark, data_dir))


def daily_counts_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_counts_filled(clean(spark, data_dir))


def rolling_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_district_trend(clean(spark, data_dir))


def daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_count_anomalies(incidents(spark, data_dir))


def incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of at least five incidents in one tract, each within 30 minutes of the previous."""
    rows = incidents(spark, data_dir).filter(
        F.col("DATE").isNotNull() & F.col("TIME_HOUR").between(0, 23) & F.col("TIME_MIN").between(0, 59)
    )
    secs = F.unix_date("DATE").cast("long") * 86400 + F.col("TIME_HOUR") * 3600 + F.col("TIME_MIN") * 60
    timed = rows.select("GEOID10", secs.alias("t"))
    s = sessions.session_summary(timed, "GEOID10", "t", gap=30 * 60, min_rows=5)
    start = cal.ntz_from_epoch_seconds(F.col("session_start"))
    end = cal.ntz_from_epoch_seconds(F.col("session_end"))
    return s.select("GEOID10", start.alias("session_start"), end.alias("session_end"), "n")


# Areas -----------------------------------------------------------------------


def neighbourhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.neighbourhood_counts(incidents(spark, data_dir))


def shooting_rate_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.shooting_rate_by_neighbourhood(incidents(spark, data_dir))


def top_groups_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.top_groups_by_neighbourhood(incidents(spark, data_dir))


def district_tract_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.district_tract_crosswalk(incidents(spark, data_dir))


def tract_rates_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return areas.tract_rates_per_capita(incidents(spark, data_dir), t.tracts(), t.tract_profiles())


def neighbourhood_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.neighbourhood_rates(tract_rates_per_capita(spark, data_dir))


def vulnerability_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return areas.vulnerability_correlation(tract_rates_per_capita(spark, data_dir), t.tract_profiles())


def neighbourhood_weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.neighbourhood_weekday_hour_grid(incidents(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.density_grid(clean(spark, data_dir))


def street_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.street_hotspots(clean(spark, data_dir))


def approx_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.heavy_hitter_streets(clean(spark, data_dir))


def approx_distinct_incidents_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.approx_distinct_incidents_by_tract(locate_reports(spark, data_dir))


def distinct_incidents_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of distinct incidents per tract, then answer the rolling years of 2015 to 2024 from them."""
    path = session.stable_dir(spark, "daily-sketches", data_dir)
    summary.daily_sketches(raw_reports(spark, data_dir), tract_index(spark, data_dir)).write.mode("overwrite").parquet(path)
    ends = [dt.date(2015 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(12, 121)]
    years = [(end - dt.timedelta(days=364), end) for end in ends]
    return summary.distinct_in_ranges(spark.read.parquet(path), years).select("range_end", "GEOID10", "incidents")


def near_repeat_burglaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of home burglary pairs within 400 metres, by weeks between them."""
    t = Tables(spark, data_dir)
    return near_repeat.near_repeats(near_repeat.burglaries(t.reports(), t.offense_codes()))


def neighbourhood_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outline of every neighbourhood, joined from its tracts."""
    return outlines.area_outlines(Tables(spark, data_dir).tracts())


# Patterns ----------------------------------------------------------------------


def counts_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly neighbourhood counts as they stood at the end of 2015 to 2024, beside today's."""
    t = Tables(spark, data_dir)
    return patterns.counts_as_published(raw_reports(spark, data_dir), t.offense_codes(), t.crime_classes(), tract_index(spark, data_dir), range(2015, 2025))


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.emerging_hotspots(incidents(spark, data_dir), Tables(spark, data_dir).tracts())


def offense_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return patterns.offense_associations(t.reports(), t.offense_codes())


def seasonally_adjusted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of 2015 to 2024 per offense group without their yearly cycle."""
    return patterns.seasonally_adjusted_counts(incidents(spark, data_dir), 2015, 2024)


# Spatial diagnostics -----------------------------------------------------------


def unlocated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial_checks.unlocated_reports(Tables(spark, data_dir).reports(), tract_index(spark, data_dir))


def multi_tract_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial_checks.multi_tract_reports(Tables(spark, data_dir).reports(), tract_index(spark, data_dir))


def nearest_tract_for_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return spatial_checks.nearest_tract_for_unlocated(t.reports(), t.tracts(), tract_index(spark, data_dir))


def tract_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial_checks.tract_adjacency(Tables(spark, data_dir).tracts())


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial_checks.hotspot_zones(incidents(spark, data_dir), Tables(spark, data_dir).tracts())


# Models ----------------------------------------------------------------------


def shooting_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.shooting_risk_model(incidents(spark, data_dir))


def offense_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.offense_group_classifier(quality.unmatched_offenses(raw_reports(spark, data_dir), t.offense_codes()), t.offense_codes())


def kmeans_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.kmeans_hotspots(incidents(spark, data_dir))


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_count_forecast(incidents(spark, data_dir))
