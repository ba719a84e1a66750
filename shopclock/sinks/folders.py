"""Hadoop file system helpers for operations that DataFrame readers and writers don't provide."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` resolves to each node's local file system."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def list_completed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the directories in ``parent`` that have a ``_SUCCESS`` marker."""
    fs, marker_glob = _resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    statuses = fs.globStatus(marker_glob) or []
    return [statuses[i].getPath().getParent().getName() for i in range(len(statuses))]


def list_names(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the names of the files and directories in ``parent`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    return [statuses[i].getPath().getName() for i in range(len(statuses))]


def get_dir_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller wrote earlier in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_dir_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that the caller has just written for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
