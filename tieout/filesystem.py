"""File operations that the DataFrame API lacks, for any file system Spark is configured to use."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every input file of ``df``. Unlike Spark's data sources, this includes empty files.

    Spark's existing file listing is parallelized directly in the JVM, without passing through Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(paths)
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).selectExpr(
        "regexp_replace(value, '^([^:/]+):///', '$1:/') AS file_path"
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files and directories matching the glob ``pattern``."""
        matches = self._files.globStatus(self._path(pattern))
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, so it is independent of the working directory."""
        return self._files.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return ``path`` as a local OS path, or None if it is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Write a small file atomically. Raises ``FileExistsError`` if ``path`` already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if ``new_path`` already exists."""
        if self.exists(new_path) or not self._files.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)


class TemporaryFolder(FileSystem):
    """A randomly named temporary directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/tieout-{uuid.uuid4().hex}"
        self._created = self._path(self.path)
        self._files.mkdirs(self._created)
        self._files.deleteOnExit(self._created)

    def remove(self) -> None:
        """Recursively delete the directory created by this instance."""
        self._files.delete(self._created, True)
        self._files.cancelDeleteOnExit(self._created)
