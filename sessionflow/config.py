"""Session settings shared by every entry point.

Events are UTC instants, so every entry point pins the session time zone to
UTC before building plans.  Intermediate and published folders live under a
shared work root: the cluster's ``spark.checkpoint.dir`` when it is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DEFAULT_GAP_SECONDS = 1800
# Width of the time buckets that split one user's events across tasks when
# sessionizing; any width gives the same sessions.
DEFAULT_BUCKET_SECONDS = 3600


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make date, hour and text conversions use UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a
    local-mode session without one gets a fresh local folder, which is then
    registered as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; cluster jobs keep "
            "intermediate tables and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="sessionflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root, for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
