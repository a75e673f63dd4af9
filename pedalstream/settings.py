"""Session-level helpers: where jobs keep their work files, and clocks."""

from __future__ import annotations

import datetime as _dt
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, archives and published tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``); every executor can reach it.  Only
    a local-mode session that names none, as in tests, gets a new local folder,
    registered as its checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "jobs keep checkpoints and outputs there"
            )
        root = tempfile.mkdtemp(prefix="pedalstream-")
        _log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def utc_now_seconds() -> _dt.datetime:
    """The current UTC instant truncated to whole seconds (naive, in UTC)."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    return now.replace(tzinfo=None)


def use_utc(spark: SparkSession) -> None:
    """Make the session render and parse timestamps in UTC.

    The operators do not depend on the session zone, but results are easier to
    read, and compare with other tools, in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
