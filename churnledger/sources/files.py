"""Small-file I/O and folder operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the fully qualified paths matching a glob pattern, in sorted order."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def fingerprint(spark: SparkSession, pattern: str) -> list[str]:
    """Return the path, size, file count and modification time of each match, for change detection."""
    file_system, hadoop_path = _resolve(spark, pattern)
    fingerprints = []
    for status in file_system.globStatus(hadoop_path) or []:
        summary = file_system.getContentSummary(status.getPath())
        fingerprints.append(
            f"{status.getPath()} {summary.getLength()} {summary.getFileCount()} {status.getModificationTime()}"
        )
    return fingerprints


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a UTF-8 file, creating parent folders as needed."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all paths matching a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into an existing folder."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.rename(
        hadoop_path, _resolve(spark, f"{folder}/{hadoop_path.getName()}")[1]
    ):
        raise OSError(f"cannot move {path} to {folder}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders the caller created during the current run."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_text(spark, f"{folder}/{_COMPLETE}", "")


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    return [path.rpartition("/")[0] for path in glob(spark, f"{pattern}/{_COMPLETE}")]


def list_folder_numbers(
    spark: SparkSession, prefix: str, complete_only: bool = False
) -> list[int]:
    """Return the numeric suffixes of folders named ``<prefix><number>``. ``prefix`` must end in a hyphen."""
    paths = (complete_folders if complete_only else glob)(spark, f"{prefix}*")
    return [int(path.rpartition("-")[2]) for path in paths]


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create and yield a unique staging folder. It is removed on success and kept for recovery on failure."""
    path = f"{parent}/{uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    yield path
    remove_own_folder(spark, path)
