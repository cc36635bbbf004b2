"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Spark's readers skip files whose names start with an underscore or a dot.
_VISIBLE, _HIDDEN = "[^_.]*", "[_.]*"
_INPUT_FILE_PATTERN = re.compile(
    r".*\.(pgn|csv|parquet|bin)(\.(zst|gz|bz2))?", re.IGNORECASE | re.DOTALL
)


def join(folder: str, *names: str) -> str:
    """Join path components onto a directory path."""
    return "/".join([str(folder).rstrip("/"), *names])


def basename(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file, or a directory with at least one non-hidden entry."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    return fs.isFile(hadoop_path) or exists(spark, join(literal(path), _VISIBLE))


def _exclude_hidden_files(paths: list[str], requested_name: str = "") -> list[str]:
    """Filter out markers, checksums and partial copies. Raise if a hidden file looks like input."""
    hidden = {path for path in paths if basename(path).startswith(("_", "."))}
    if hidden_inputs := [
        p
        for p in sorted(hidden)
        if _INPUT_FILE_PATTERN.fullmatch(p) or basename(p) == requested_name
    ]:
        raise ValueError(
            f"Spark cannot read files whose names start with _ or . - rename {hidden_inputs}"
        )
    return sorted(set(paths) - hidden)


def check_no_hidden_input(spark: SparkSession, folder: str) -> None:
    """Raise if a directory contains a dump, sheet or table file that Spark would silently skip."""
    _exclude_hidden_files(glob(spark, join(folder, _HIDDEN)))


def list_data_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the files that match a path or glob pattern, expanding directories one level deep.

    Hidden files such as markers are excluded. An input file with a hidden name raises ValueError.
    """
    file_paths = []
    for status in _glob_status(spark, pattern):
        path = status.getPath().toString()
        if status.isDirectory():
            children = _glob_status(spark, join(literal(path), "*"))
            file_paths += [
                child.getPath().toString() for child in children if child.isFile()
            ]
        else:
            file_paths.append(path)
    return _exclude_hidden_files(file_paths, basename(pattern))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file, or a directory's entries, by path, size and modification time."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return " ".join(
        f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
        for status in sorted(
            fs.listStatus(hadoop_path), key=lambda s: s.getPath().getName()
        )
    )


def move_into(
    spark: SparkSession, paths: list[str], folder: str, prefix: str = ""
) -> None:
    """Move files into a directory one at a time, prepending `prefix` to their names."""
    fs, target_dir = resolve_hadoop_path(spark, folder)
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    if paths:
        fs.mkdirs(target_dir)
    for path in paths:
        if not fs.rename(
            to_hadoop_path(path), to_hadoop_path(target_dir, prefix + basename(path))
        ):
            raise OSError(f"could not move {path} into {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
