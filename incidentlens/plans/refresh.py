"""Compute and write every dashboard output for one parameter set."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens import config
from incidentlens.plans import dashboard

PARALLEL_WRITES = 4

OUTPUTS = [
    "counts_by_hour",
    "top_categories",
    "class_shares",
    "shooting_shares",
    "tract_counts",
    "incident_table",
    "incident_points",
    "daily_trend",
    "weekday_month_grid",
    "weekday_hour_grid",
]


def dashboard_outputs(view: DataFrame, tracts: DataFrame, offenses,
                      mode: str = "TIME_HOUR", k: int = config.DEFAULT_TOP_K) -> dict[str, DataFrame]:
    """The ten dashboard tables of one view (see :func:`dashboard.filter_incidents`)."""
    offense_view = dashboard.filter_offenses(view, offenses)
    return {
        "counts_by_hour": dashboard.counts_by_time(view, mode),
        "top_categories": dashboard.top_categories(view, k),
        "class_shares": dashboard.class_shares(view),
        "shooting_shares": dashboard.shooting_shares(view),
        "tract_counts": dashboard.tract_counts(view, tracts),
        "incident_table": dashboard.incident_table(view),
        "incident_points": dashboard.incident_points(offense_view),
        "daily_trend": dashboard.daily_trend(offense_view),
        "weekday_month_grid": dashboard.weekday_month_grid(offense_view),
        "weekday_hour_grid": dashboard.weekday_hour_grid(offense_view),
    }


def refresh_dashboard_outputs(incidents: DataFrame, tracts: DataFrame, folder: str, filters: config.Filters,
                              offenses, mode: str = "TIME_HOUR", k: int = config.DEFAULT_TOP_K) -> DataFrame:
    """Write each output as its own Parquet table under ``folder`` (replacing earlier ones).

    The view is cached while the ten outputs are written, so it is read from
    storage once, and the writes are submitted from a few driver threads so
    their small jobs share the cluster instead of queueing. Returns (output,
    rows) for each table, counted from the written files.
    """
    spark = incidents.sparkSession
    view = dashboard.filter_incidents(incidents, filters).persist()
    try:
        outputs = dashboard_outputs(view, tracts, offenses, mode, k)
        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            futures = [pool.submit(df.write.mode("overwrite").parquet, f"{folder}/{name}") for name, df in outputs.items()]
            for f in futures:
                f.result()
    finally:
        view.unpersist()
    counts = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in OUTPUTS]
    return spark.createDataFrame(counts, "output string, rows bigint").select("output", F.col("rows"))
