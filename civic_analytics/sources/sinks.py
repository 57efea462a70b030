"""Writers and the shared work folder.

Jobs write every table they publish and read it back, which also cuts the lineage: a lost
executor then recomputes from the written table, not from the raw export.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode, a fresh local folder is created and set as the
    checkpoint folder; on a cluster an unset folder is an error, because machine-local folders are
    not visible to every executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="civic-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared work folder for one run's outputs."""
    base = shared_work_dir(spark)
    return os.path.join(base, "civic-runs", f"{purpose}-{uuid.uuid4().hex}")


def staged(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder.

    Later steps then see the same rows when an executor is lost, and nothing is computed twice.
    """
    context = df.sparkSession.sparkContext
    folder = shared_work_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system (any Hadoop-supported scheme)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


# ------------------------------------------------------------------ published versions

VERSIONS, MANIFESTS = "versions", "_published"


def new_version(output_dir: str) -> str:
    """The path of a new version of what ``output_dir`` publishes; nobody reads it until :func:`publish`."""
    return os.path.join(output_dir, VERSIONS, uuid.uuid4().hex)


def _manifests(spark: SparkSession, output_dir: str) -> list[str]:
    """The numbers of all manifests as fixed-width text, oldest first."""
    return sorted(name for name in list_children(spark, os.path.join(output_dir, MANIFESTS)) if name.isdigit())


def publish(spark: SparkSession, version: str) -> None:
    """Make a finished version the one that readers see, all its tables at once.

    A manifest names the version. It is written under another name and then renamed to the next free
    number, so readers find it whole or not at all. When two jobs end together, the later one takes the
    next number. Earlier versions stay, for readers that still use them.
    """
    output_dir, name = os.path.dirname(os.path.dirname(version)), os.path.basename(version)
    folder = os.path.join(output_dir, MANIFESTS)
    fs, draft = _fs_path(spark, os.path.join(folder, f"draft-{name}"))
    out = fs.create(draft)
    out.write(bytearray(name, "ascii"))
    out.close()
    while True:
        number = int((_manifests(spark, output_dir) or ["0"])[-1]) + 1
        target = _fs_path(spark, os.path.join(folder, f"{number:012d}"))[1]
        if not fs.exists(target) and fs.rename(draft, target):
            return


def published(spark: SparkSession, output_dir: str) -> str:
    """The path of the version that was published last."""
    manifests = _manifests(spark, output_dir)
    if not manifests:
        raise FileNotFoundError(f"nothing has been published in {output_dir}")
    name = spark.read.text(os.path.join(output_dir, MANIFESTS, manifests[-1])).first()[0]
    return os.path.join(output_dir, VERSIONS, name)
