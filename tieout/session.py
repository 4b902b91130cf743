"""Local-mode Spark session setup. On a cluster, use the session that ``spark-submit`` provides."""

import tempfile
from collections.abc import Mapping
from functools import cache

from pyspark.sql import SparkSession


def create_local_session(
    cores: int | str = "*", overrides: Mapping[str, object] | None = None
) -> SparkSession:
    """Create a local session that has the Spark UI disabled and leaves no files in the working directory."""
    settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.warehouse.dir": _create_warehouse_dir().name,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        # Recording the Python call site of every column expression costs more than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": False,
        # A single job runs more distinct plans than the default cache size of 100, and would recompile them on every load.
        "spark.sql.codegen.cache.maxEntries": 2000,
        # A single user needs no artifact isolation, and disabling it lets streams reuse code generated for earlier ones.
        "spark.sql.artifact.isolation.enabled": False,
        # Without its native library, Hadoop spawns a process for every file and directory it creates or renames. These
        # settings skip checksum and _SUCCESS files, and rename streaming checkpoint files directly.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        **(overrides or {}),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tieout")
        .config(map=settings)
        .getOrCreate()
    )


@cache
def _create_warehouse_dir() -> tempfile.TemporaryDirectory:
    """Create a temporary warehouse directory that is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tieout-warehouse-")
