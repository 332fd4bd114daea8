"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))

# Settings the jobs are tuned for.  HTML pages can be large, so Arrow batches
# handed to Python workers are kept small; adaptive execution re-plans joins
# and coalesces partitions at run time from the real shuffle sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


def builder(master: str | None = None, app_name: str = "postingflow", **conf) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    On a cluster the package is normally passed with ``--py-files``; this
    does the same from a running session so the Arrow-batch functions can be
    unpickled on executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    out_dir = tempfile.mkdtemp(prefix="postingflow-pkg-")
    path = os.path.join(out_dir, "postingflow.zip")
    root = os.path.dirname(PACKAGE_DIR)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for d, _, files in os.walk(PACKAGE_DIR):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(d, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _shipped.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir);
    jobs that stage data or keep streaming state need it set.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's staged output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
