"""Helpers for small metadata files, using the same Hadoop file system configuration as Spark's readers and writers."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, fully qualified path including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names of a folder's entries; none if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small UTF-8 file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a file containing `text`. Raises `FileExistsError` if `path` already exists."""
    (fs, hadoop_path), temp_path = (
        resolve_hadoop_path(spark, path),
        f"{path}.{uuid4().hex}.draft",
    )
    write_text(spark, temp_path, text)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def replace_file_atomically(
    spark: SparkSession, source_path: str, target_path: str
) -> None:
    """Atomically replace `target_path` by renaming the fully written file at `source_path`. No data is copied."""
    jvm, (fs, hadoop_path) = spark.sparkContext._jvm, resolve_hadoop_path(
        spark, target_path
    )
    rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(
        fs.makeQualified(resolve_hadoop_path(spark, source_path)[1]),
        fs.makeQualified(hadoop_path),
        options,
    )
