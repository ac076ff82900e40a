"""The dashboard's outputs, each as the table its chart or widget draws.

All outputs read the *view*: incidents restricted by severity, neighbourhood
and date range. Drill-down outputs read the *offense view*, the view further
restricted to chosen offense groups. Every aggregate here is a partial
(map-side) count followed by one shuffle on the grouping key; windows and
grids only ever run on those small aggregated results.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens import config
from incidentlens.functions.text import level_position, null_safe_isin
from incidentlens.operators import reshape
from incidentlens.operators.ranking import centred_row_mean, share_of_total, top_k_with_ties
from incidentlens.sources.tables import SOURCE_FILE, SOURCE_ROW

INCIDENT_TABLE_COLUMNS = {
    "DATE": "DATE",
    "DAY_OF_WEEK": "DAY",
    "TIME": "TIME",
    "Name": "NEIGHBOURHOOD",
    "STREET": "STREET",
    "OFFENSE_CODE_GROUP": "OFFENSE CODE GROUP",
    "OFFENSE_DESCRIPTION": "OFFENSE DESCRIPTION",
    "UCR": "UCR",
    "SHOOTING": "SHOOTING",
}


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_incidents(incidents: DataFrame, filters: config.Filters = config.Filters()) -> DataFrame:
    """The view: rows whose UCR, neighbourhood and date pass the filters.

    A null value never passes unless the chosen set lists ``None``; an empty
    set passes nothing; both date bounds are inclusive. The ``YEAR`` bounds
    repeat the date bounds so a year-partitioned table skips whole folders.
    """
    cond = F.lit(True)
    if filters.ucr is not None:
        cond = cond & null_safe_isin("UCR", filters.ucr)
    if filters.neighbourhoods is not None:
        cond = cond & null_safe_isin("Name", filters.neighbourhoods)
    else:
        cond = cond & F.col("Name").isNotNull()
    start, end = _as_date(filters.start), _as_date(filters.end)
    cond = cond & F.col("DATE").isNotNull()
    if start is not None:
        cond = cond & (F.col("DATE") >= F.lit(start)) & (F.col("YEAR") >= start.year)
    if end is not None:
        cond = cond & (F.col("DATE") <= F.lit(end)) & (F.col("YEAR") <= end.year)
    view = incidents.filter(cond)
    if filters.offenses is not None:
        view = filter_offenses(view, filters.offenses)
    return view


def filter_offenses(view: DataFrame, groups) -> DataFrame:
    """The offense view: view rows whose offense group is in ``groups``."""
    return view.filter(null_safe_isin("OFFENSE_CODE_GROUP", groups))


def counts_by(view: DataFrame, column: str) -> DataFrame:
    """Rows per observed value of ``column`` as ``n``; null is a group, absent values have no row."""
    if column not in config.TIME_MODES and column not in view.columns:
        raise ValueError(f"unknown column {column!r}")
    return view.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


LEVELS = {"MONTH": config.MONTHS, "DAY_OF_WEEK": config.WEEKDAYS}


def axis_order(column: str) -> F.Column:
    """Chart order of a key: calendar order for months and weekdays, natural order otherwise; null last."""
    if column in LEVELS:
        return level_position(column, LEVELS[column]).asc_nulls_last()
    return F.col(column).asc_nulls_last()


def in_axis_order(small: DataFrame, *columns) -> DataFrame:
    """Sort a small aggregated table (tens to thousands of rows) in one task.

    A global ``orderBy`` would first sample the data for range boundaries,
    an extra job that is pure overhead for a chart-sized result.
    """
    return small.coalesce(1).sortWithinPartitions(*columns)


def counts_by_time(view: DataFrame, mode: str = "TIME_HOUR") -> DataFrame:
    """Counts per time unit: one of YEAR, MONTH, DAY_OF_WEEK or TIME_HOUR (all years pooled), in axis order."""
    if mode not in config.TIME_MODES:
        raise ValueError(f"time unit must be one of {config.TIME_MODES}, not {mode!r}")
    return in_axis_order(counts_by(view, mode), axis_order(mode))


def top_categories(view: DataFrame, k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """Offense groups with rank <= k by count, ties kept, null group excluded."""
    lo, hi = config.TOP_K_RANGE
    if not lo <= k <= hi:
        raise ValueError(f"k must be between {lo} and {hi}")
    counts = counts_by(view, "OFFENSE_CODE_GROUP").filter(F.col("OFFENSE_CODE_GROUP").isNotNull())
    return in_axis_order(top_k_with_ties(counts, k), "rank", "OFFENSE_CODE_GROUP")


def class_shares(view: DataFrame) -> DataFrame:
    """Rows per crime class and their share of the non-null classes."""
    counts = counts_by(view, "CRIME_CLASS").filter(F.col("CRIME_CLASS").isNotNull())
    return share_of_total(counts)


def shooting_shares(view: DataFrame) -> DataFrame:
    """Rows with and without a shooting and their shares."""
    counts = counts_by(view, "SHOOTING").filter(F.col("SHOOTING").isNotNull())
    return share_of_total(counts)


def tract_counts(view: DataFrame, tracts: DataFrame) -> DataFrame:
    """Rows per tract with the tract's FID, Name and polygon; tracts without rows are absent.

    Counts are aggregated before the join so only one row per tract meets
    the polygons. The planner broadcasts the polygons where their bytes allow it.
    """
    counts = counts_by(view, "GEOID10").withColumn("GEOID10", F.col("GEOID10").cast("string"))
    shapes = tracts.select("GEOID10", "FID", "Name", "geometry")
    joined = counts.join(shapes, "GEOID10", "left").select("GEOID10", "n", "FID", "Name", "geometry")
    return joined.withMetadata("geometry", {"crs": "EPSG:4326"})


def choropleth_classes(counts: DataFrame, classes: int = 5) -> DataFrame:
    """Equal-width map classes with round limits for a table of per-tract counts ``n``.

    The step is (max - min) / classes rounded up to 1, 2, 5 or 10 times a
    power of ten (at least 1); class limits are multiples of the step, each
    class closed on the left and the last one also on the right.
    """
    everything = Window.partitionBy()
    lo = F.min("n").over(everything)
    hi = F.max("n").over(everything)
    d = (hi - lo) / F.lit(float(classes))
    e = F.floor(F.log10(d))
    p = F.pow(F.lit(10.0), e)
    m = d / p
    nice = F.when(m <= 1.4, 1).when(m <= 2.8, 2).when(m <= 7, 5).otherwise(10)
    step = F.greatest(F.round(p * nice, 9), F.lit(1.0))
    with_stats = counts.select("GEOID10", "n", lo.alias("lo"), hi.alias("hi"), step.alias("step"))
    start = F.floor(F.col("lo") / F.col("step")) * F.col("step")
    last = F.ceil(F.col("hi") / F.col("step")) * F.col("step")
    cls_lo = start + F.floor((F.col("n") - start) / F.col("step")) * F.col("step")
    cls_lo = F.when(cls_lo >= last, last - F.col("step")).otherwise(cls_lo)
    return with_stats.select(
        "GEOID10",
        "n",
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(cls_lo).cast("long").alias("class_lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi")).otherwise(cls_lo + F.col("step")).cast("long").alias("class_hi"),
    )


def incident_points(offense_view: DataFrame) -> DataFrame:
    """One map point per offense-view row with its popup fields."""
    return offense_view.select("X", "Y", "DATE", "TIME", "Name", "STREET", "OFFENSE_DESCRIPTION")


def daily_counts(view: DataFrame) -> DataFrame:
    """Rows per date that has rows; empty dates are absent."""
    return view.filter(F.col("DATE").isNotNull()).groupBy("DATE").agg(F.count(F.lit(1)).alias("n"))


def daily_trend(offense_view: DataFrame, width: int = config.ROLLING_ROWS) -> DataFrame:
    """Daily counts with a centred moving average over ``width`` consecutive rows of dates."""
    daily = daily_counts(offense_view)
    return in_axis_order(daily.withColumn("MOV_AVG", centred_row_mean("n", "DATE", width)), "DATE")


def weekday_month_grid(offense_view: DataFrame) -> DataFrame:
    """Counts over observed weekdays x observed months, absent cells filled with 0."""
    grid = reshape.dense_grid(offense_view, "DAY_OF_WEEK", "MONTH")
    return in_axis_order(grid, axis_order("DAY_OF_WEEK"), axis_order("MONTH"))


def offense_heatmap_matrices(view: DataFrame) -> DataFrame:
    """Weekday by month counts of every offense group: a row per group and weekday, a column per month."""
    return reshape.wide_grid(view.filter(F.col("OFFENSE_CODE_GROUP").isNotNull()), ["OFFENSE_CODE_GROUP", "DAY_OF_WEEK"], "MONTH", config.MONTHS)


def compare_selections(incidents: DataFrame, selections: dict[str, config.Filters]) -> DataFrame:
    """Rows and share per offense group in each named selection; an incident counts in every selection it passes."""
    counts = [counts_by(filter_incidents(incidents, filters), "OFFENSE_CODE_GROUP").withColumn("selection", F.lit(name))
              for name, filters in selections.items()]
    together = reduce(DataFrame.unionByName, counts)
    share = F.col("n") / F.sum("n").over(Window.partitionBy("selection"))
    return together.select("selection", "OFFENSE_CODE_GROUP", "n", share.alias("share"))


def weekday_hour_grid(offense_view: DataFrame) -> DataFrame:
    """Counts over observed weekdays x observed hours, absent cells filled with 0."""
    grid = reshape.dense_grid(offense_view, "DAY_OF_WEEK", "TIME_HOUR")
    return in_axis_order(grid, axis_order("DAY_OF_WEEK"), axis_order("TIME_HOUR"))


def incident_table(view: DataFrame, search: str | None = None, sort_by: list[str] | None = None,
                   offset: int | None = None, page_size: int | None = None) -> DataFrame:
    """The searchable detail table with the dashboard's column titles.

    ``search`` keeps rows where every blank-separated term occurs, ignoring
    case, in some shown column. ``sort_by`` (shown titles, prefix ``-`` for
    descending) with ``offset`` and ``page_size`` returns one page.
    """
    table = view.select([F.col(src).alias(dst) for src, dst in INCIDENT_TABLE_COLUMNS.items()])
    if search:
        table = table.filter(matches_search(table, search))
    if sort_by:
        table = table.orderBy(*row_order(table, sort_by))
        if offset:
            table = table.offset(offset)
        if page_size:
            table = table.limit(page_size)
    return table


def lower_cells(table: DataFrame) -> list[F.Column]:
    """Every column as lower-case text."""
    return [F.lower(F.col(f"`{c}`").cast("string")) for c in table.columns]


def matches_search(table: DataFrame, search: str) -> F.Column:
    """True for rows where every blank-separated term occurs, ignoring case, in some column."""
    cells = F.array(*lower_cells(table))

    def anywhere(term: str) -> F.Column:
        return F.exists(cells, lambda cell: F.coalesce(cell.contains(term), F.lit(False)))

    return reduce(lambda a, b: a & b, map(anywhere, search.lower().split()), F.lit(True))


def row_order(table: DataFrame, sort_by: list[str]) -> list[F.Column]:
    """Sort keys for the columns ``sort_by`` (prefix ``-``: descending), nulls last; all other columns settle ties."""
    order = [F.col(f"`{k[1:]}`").desc_nulls_last() if k.startswith("-") else F.col(f"`{k}`").asc_nulls_last() for k in sort_by]
    return order + [F.col(f"`{c}`").asc_nulls_last() for c in table.columns]


def offense_options(view: DataFrame) -> DataFrame:
    """Offense groups in order of first appearance in the view, with 1-based ``position``.

    The view must carry the source position columns (report file and row,
    lookup row) so that first appearance follows the feed's own order. The
    minimum position per group is a partial aggregate; only the resulting
    one-row-per-group table is ranked.
    """
    first = view.groupBy("OFFENSE_CODE_GROUP").agg(
        F.min(F.struct(SOURCE_FILE, SOURCE_ROW, F.col("_code_row"), "FID")).alias("first_seen")
    )
    order = Window.orderBy(F.col("first_seen").asc_nulls_first(), F.col("OFFENSE_CODE_GROUP").asc_nulls_first())
    return first.select("OFFENSE_CODE_GROUP", F.row_number().over(order).cast("int").alias("position"))


def default_offense(view: DataFrame) -> DataFrame:
    """The drill-down's default group: position 1 of :func:`offense_options`; no row for an empty view."""
    return offense_options(view).filter(F.col("position") == 1).select("OFFENSE_CODE_GROUP")


def tract_point_sets(view: DataFrame) -> DataFrame:
    """Per tract: view rows and the sorted distinct (x, y) points they carry.

    Points are de-duplicated per tract by a distributed aggregate first, so
    each tract's final list holds distinct locations only.
    """
    per_point = view.groupBy("GEOID10", "X", "Y").agg(F.count(F.lit(1)).alias("k"))
    return per_point.groupBy("GEOID10").agg(
        F.sum("k").alias("n"),
        F.array_sort(F.collect_list(F.struct(F.col("X").alias("x"), F.col("Y").alias("y")))).alias("points"),
    )
