"""Session settings and the shared work folder.

Jobs that must cut lineage or keep streaming progress write under the folder
the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; callers set it only where it is unset (a laptop or a test).
"""

from __future__ import annotations

import hashlib
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library relies on: UTC calendar dates, adaptive
# execution with skew handling, and Arrow for the few pandas steps.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "incidentlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local fallback would
    break as soon as an executor on another host needs the files. A session
    running in local mode without the setting gets a fresh folder of its own.
    """
    root = (
        spark.sparkContext.getConf().get("spark.checkpoint.dir")
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        root = tempfile.mkdtemp(prefix="incidentlens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    This cuts lineage and plan alike: unlike ``checkpoint()`` it carries no
    constraints of the old plan along, which pile up in iterative jobs.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stable_dir(spark: SparkSession, purpose: str, *parts: str) -> str:
    """A folder under the shared root that is the same for the same purpose and inputs.

    Jobs whose output must replace the previous run's output write here.
    """
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{purpose}-{digest}"


def input_stamp(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of all files under ``paths``, which changes when data is added or replaced."""
    stamp = hashlib.sha1()
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        stamp.update("\n".join(sorted(found)).encode())
    return stamp.hexdigest()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Steps that run Python on executors (``mapInPandas``, ``applyInPandas``)
    pickle their functions by reference to this package. A deployment that
    already ships it (``--py-files`` or an installed wheel) loses nothing;
    otherwise the package is zipped on the driver and added with
    ``addPyFile``, which distributes it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    staging = tempfile.mkdtemp(prefix="incidentlens-pkg-")
    archive = shutil.make_archive(f"{staging}/{package.name}", "zip", root_dir=package.parent, base_dir=package.name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
