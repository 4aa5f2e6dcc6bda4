"""Helpers for small metadata files and working directories on any Hadoop-compatible file system."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_master(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldstrata-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{generate_unique_name()}"


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:12]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def parquet_layout(spark: SparkSession, path: str) -> str:
    """Return a Parquet file's schema as a string, preserving column order and reading only the footer."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(
            _resolve_hadoop_path(spark, path)[1], hadoop_conf
        )
    )
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing a temporary file and renaming it. Raise if ``path`` already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.{generate_unique_name()}.draft"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if the destination already exists."""
    file_system, target = _resolve_hadoop_path(spark, destination)
    if not file_system.exists(target.getParent()):
        file_system.mkdirs(target.getParent())
    if file_system.exists(target):
        raise FileExistsError(destination)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target):
        raise OSError(f"could not rename {source} to {destination}")
