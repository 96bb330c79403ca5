"""Persist intermediate results to shared storage so they survive executor loss."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rankcast.sources.tables import write_and_read_back

logger = logging.getLogger(__name__)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="rankcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    path = f"{get_scratch_dir(spark).rstrip('/')}/rankcast-{label}-{uuid.uuid4().hex}"
    logger.info("%s goes to %s", label, path)
    return path


def stage_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so downstream reads benefit from column pruning."""
    return write_and_read_back(df, new_scratch_path(df.sparkSession, label))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage and avoid recomputation when it is reused."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()
