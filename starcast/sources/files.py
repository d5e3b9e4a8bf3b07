"""Small-file utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

import hashlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, with the scheme and host Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, _get_jvm_class(spark, "java.net.URI")(uri)
    )
    return fs.getFileStatus(hadoop_path).getLen()


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique temporary directory under `parent`, deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if `target` already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_hint(spark: SparkSession, path: str, number: int) -> None:
    """Overwrite a hint file with `number`. The write is not atomic, so readers need a fallback."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(str(number).encode())
    finally:
        stream.close()


def read_hint(spark: SparkSession, path: str) -> int | None:
    """Return the number from `write_hint`, or None if the file is missing or being rewritten."""
    try:
        return int(read_text(spark, path)) if exists(spark, path) else None
    except (ValueError, Py4JJavaError):
        return None


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash of the given paths and their file counts, sizes and modification times."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        digest.update(
            repr((path, summary.getFileCount(), summary.getLength(), mtime)).encode()
        )
    return digest.hexdigest()
