"""File utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def path_exists(spark: SparkSession, glob: str) -> bool:
    """Return whether a path or glob matches at least one file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, glob)
    return bool(fs.globStatus(hadoop_path))


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` equals or is under ``directory``, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = _get_filesystem_and_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(directory))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_child_names(spark: SparkSession, directory: str, glob: str = "*") -> list[str]:
    """Return the sorted entry names matching ``glob``, or an empty list if the directory does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return []
    children = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)
    )
    return sorted(child.getPath().getName() for child in children)


def read_parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Read the top-level column names from a Parquet file's footer without starting a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(
        _get_filesystem_and_path(spark, path)[1], _get_hadoop_conf(spark)
    )
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path, which may be on another file system."""
    delete_source = overwrite = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        delete_source,
        overwrite,
        _get_hadoop_conf(spark),
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
