"""Shooting alerts: neighbourhood-hours with several shootings, each reported once, when its hour can't change any more."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from incidentlens import config
from incidentlens.functions import calendar as cal
from incidentlens.operators.spatial import TractIndex
from incidentlens.plans import prepare
from incidentlens.sources.tables import REPORTS_SCHEMA

# Shootings count towards alerts up to this many days after the occurrence date.
LATE_DAYS = 2
MIN_SHOOTINGS = 2
ALERT_SCHEMA = "Name string, window_start timestamp_ntz, shootings bigint"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY = 86_400
FEED_END = datetime(9999, 1, 1, tzinfo=timezone.utc)


def shooting_count() -> StatefulProcessor:
    """The state of one neighbourhood and hour. A class made here travels to the workers whole, so they need no copy of this package."""

    class ShootingCount(StatefulProcessor):
        """Counts the shootings of one neighbourhood and hour until a timer closes it.

        The timer is set to the end of the last day on which a shooting of that
        hour may still be published. It runs on the time of publication, so an
        hour dated in the future closes no other one.
        """

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.count = handle.getValueState("shootings", "n long")

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            known = self.count.exists()
            self.count.update(((self.count.get()[0] if known else 0) + sum(1 for _ in rows),))
            if not known:
                day = key[1] // DAY
                self.handle.registerTimer((day + LATE_DAYS + 1) * DAY * 1000)
            return iter(())

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
            shootings = self.count.get()[0]
            self.count.clear()
            if shootings >= MIN_SHOOTINGS:
                yield Row(Name=key[0], second=key[1], shootings=shootings)

        def close(self) -> None:
            pass

    return ShootingCount()


def start_shooting_alerts(
    reports: DataFrame, offense_codes: DataFrame, crime_classes: DataFrame, index: TractIndex, out_dir: str, checkpoint_dir: str,
) -> StreamingQuery:
    """Append an alert to ``out_dir`` for every neighbourhood-hour with at least two shootings, when it closes.

    ``reports`` is a stream of raw report rows in order of publication, which
    may be out of order within a day. Open hours live in Spark's state store
    and end with their timer.
    """
    spark = reports.sparkSession
    clean = prepare.clean_reports(reports.withWatermark("EXTRACT_TS", "1 day"), offense_codes, crime_classes, extra_columns=("EXTRACT_TS",))
    incidents = prepare.assign_tracts(clean, index, extra_columns=("EXTRACT_TS",))
    counts = (F.col("SHOOTING") == config.SHOOTING) & F.col("TIME_HOUR").between(0, 23) & (cal.utc_date(F.col("EXTRACT_TS")) <= F.date_add("DATE", LATE_DAYS))
    # One condition on the publication time as a whole stays above the watermark, so reports without a shooting move the clock too.
    shootings = incidents.filter(F.when(F.col("EXTRACT_TS").isNotNull(), counts))
    second = F.unix_date("DATE").cast("long") * DAY + F.col("TIME_HOUR") * 3600
    hours = shootings.select("Name", second.alias("second"), "EXTRACT_TS").groupBy("Name", "second")
    alerts = hours.transformWithState(shooting_count(), "Name string, second long, shootings long", "append", "EventTime")
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # timers need it; a query keeps the settings it starts with
    try:
        return (
            alerts.select("Name", cal.ntz_from_epoch_seconds(F.col("second")).alias("window_start"), "shootings")
            .writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start(out_dir)
        )
    finally:
        spark.conf.set(PROVIDER, before)


def end_of_feed(spark: SparkSession) -> DataFrame:
    """An extract that closes all open hours: one report without a place, published after all others."""
    row = {"INCIDENT_NUMBER": "END OF FEED", "Lat": 0.0, "Long": 0.0, "EXTRACT_TS": FEED_END}
    return spark.createDataFrame([tuple(row.get(c) for c in REPORTS_SCHEMA.fieldNames())], REPORTS_SCHEMA)


def read_shooting_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts emitted so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(out_dir)
