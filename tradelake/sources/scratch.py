"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is kept here outlives any executor. Each application has a subfolder of its own, which a retention job can
clear once it has ended.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tradelake.session import is_single_machine
from tradelake.sources import folders


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, use a temporary folder in local mode and raise otherwise."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradelake-"))
    return sc.getCheckpointDir()


def require_shared_path(
    spark: SparkSession, path: str, shared_mount: bool = False
) -> None:
    """On a cluster, reject a local path unless it is under the shared folder or ``shared_mount`` is set."""
    if (
        shared_mount
        or is_single_machine(spark)
        or not folders.mounted_path(spark, path)
    ):
        return
    if not folders.qualify_path(spark, path).startswith(
        folders.qualify_path(spark, get_shared_folder(spark)) + "/"
    ):
        raise ValueError(
            f"{path} is a local path, so each executor would write to its own disk; is it a shared mount?"
        )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/tradelake/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer the actual size for
    broadcast decisions, whereas a checkpoint would keep the size estimate.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
