"""Where jobs keep their intermediate and output data.

Every job writes below one shared root: the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder lives on shared storage,
so staged tables, streaming checkpoints and sink output survive the loss of
any executor.  Only a local session without the setting (a laptop or a test
run) falls back to a fresh temporary folder, which is then registered as the
session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared working root of this session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is
    local, a temporary folder is created once per session and used instead.
    On a cluster an unset value is an error: a machine-local folder would be
    lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder on shared storage when running on a cluster"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="reelflow-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key] + "/_rdd_checkpoints")
    return _LOCAL_ROOTS[key]


def new_run_id() -> str:
    """A fresh, sortable-enough identifier for one job run."""
    return uuid.uuid4().hex[:16]


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/{job}/run={run_id or new_run_id()}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/_rdd_checkpoints")


def read_if_present(load: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``load`` reads, or None where its path does not exist.

    Any other fault, such as a missing column, is raised.
    """
    try:
        df = load()
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
