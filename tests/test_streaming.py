"""Streaming jobs over a small landing folder built in the test from the sf0.001 feed."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from incidentlens import jobs
from incidentlens.plans import quality
from incidentlens.sources.tables import Tables


def _landing(spark, sf, years):
    """Extract files for the given EXTRACT_TS years, one per year, oldest first."""
    base = tempfile.mkdtemp(prefix="landing-")
    reports = Tables(spark, sf).reports()
    for i, year in enumerate(years):
        part = reports.filter(F.year("EXTRACT_TS") == year).orderBy("EXTRACT_TS")
        part.coalesce(1).write.parquet(f"{base}/extract={year}")
        for name in os.listdir(f"{base}/extract={year}"):
            os.utime(f"{base}/extract={year}/{name}", (1_000 + i, 1_000 + i))
    return base


def test_merging_sorts_once_and_leaves_trimmed_text_alone(spark, sf001):
    merged = quality.latest_versions(Tables(spark, sf001).reports())
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "trim(" not in plan
