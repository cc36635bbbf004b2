"""Per-document token counts for flat token files that have no index.

Each file contains only fixed-width token ids, with an end-of-document id after each document. Tasks
scan blocks for that id in parallel, regardless of file size. A prefix scan over one summary row per
block then gives the start offset and number of each block's first document.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.operators.ordering import with_running
from plyworks.session import shuffle_partitions
from plyworks.sources.files import list_data_files
from plyworks.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22

_POSITIONS = pa.list_(pa.int64())
_URI = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_location(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    parts = _URI.fullmatch(path)
    if not parts or parts[1] == "file":
        return LocalFileSystem(), parts[3] if parts else path
    scheme = _ARROW_SCHEMES.get(parts[1], parts[1])
    return FileSystem.from_uri(f"{scheme}://{parts[2] or ''}{quote(parts[3])}")


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each file in a directory or matching a pattern."""
    paths = pa.array(list_data_files(spark, pattern), pa.string())
    return spark.createDataFrame(pa.table({"path": paths}))


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block, with its `first` token offset and the file's `length` in tokens."""

    @F.arrow_udf("long")
    def get_file_lengths(paths: pa.Array) -> pa.Array:
        def count_file_tokens(path: str) -> int:
            file_system, location = arrow_location(path)
            with file_system.open_input_file(location) as file:
                if file.size() % token_bytes:
                    raise ValueError(
                        f"{path} ends in the middle of a {token_bytes}-byte token"
                    )
                return file.size() // token_bytes

        return pa.array(map(count_file_tokens, paths.to_pylist()), pa.int64())

    paths = files.select("path").dropna().distinct()
    file_lengths = paths.withColumn("length", get_file_lengths("path"))
    last_offset = F.greatest(F.col("length") - 1, F.lit(0))
    return file_lengths.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_offset, F.lit(block_tokens)))
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens in each document of the files listed in the `path` column.

    Returns `path`, `doc_no` (zero-based per file), `start` (in tokens), `n_tokens` (excluding the
    separator) and `terminated`. Adjacent separators delimit a document of 0 tokens. Tokens after a
    file's last separator form an unterminated document. Empty files and null paths produce no rows,
    duplicate paths are read once, and other columns are ignored. A missing file, or one that ends
    mid-token, raises an error. `dtype` is the NumPy dtype of the token ids.
    """
    token_dtype = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
    ):
        raise ValueError(
            f"need a positive block size and a separator that fits {dtype}"
        )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                file_system, location = arrow_location(block["path"])
                n_bytes = (
                    min(block_tokens, block["length"] - block["first"])
                    * token_dtype.itemsize
                )
                with file_system.open_input_file(location) as file:
                    ids = np.frombuffer(
                        file.read_at(n_bytes, block["first"] * token_dtype.itemsize),
                        token_dtype,
                    )
                ends = pa.array(
                    [block["first"] + np.flatnonzero(ids == separator)], _POSITIONS
                )
                yield batch[i : i + 1].append_column("ends", ends)

    blocks = _split_into_blocks(files, token_dtype.itemsize, block_tokens)
    repartitioned = blocks.repartition(
        shuffle_partitions(files.sparkSession), "path", "first"
    )
    scanned_blocks = materialize(
        repartitioned.mapInArrow(
            find_separators, "path string, length long, first long, ends array<long>"
        )
        .withColumn("n_ends", F.size("ends"))
        .withColumn("last_end", F.try_element_at("ends", F.lit(-1)))
    )
    running_stats = with_running(
        scanned_blocks.rows.select("path", "first", "n_ends", "last_end"),
        ["path"],
        "first",
        sums={"ended_before": F.col("n_ends")},
        maxima={"end_before": F.col("last_end")},
        row_count=scanned_blocks.row_count,
    )

    ends, length = F.col("ends"), F.col("length")
    previous_end = F.coalesce("end_before", F.lit(-1))
    is_last_block = F.col("first") + block_tokens >= length
    is_unterminated = is_last_block & (
        F.coalesce("last_end", previous_end) < length - 1
    )
    doc_boundaries = (
        scanned_blocks.rows.select("path", "first", "length", "ends")
        .join(running_stats, ["path", "first"])
        .withColumn(
            "ends",
            F.when(is_unterminated, F.array_append(ends, length)).otherwise(ends),
        )
    )
    spans = F.transform(
        ends,
        lambda end, i: F.struct(
            (F.col("ended_before") + i).alias("doc_no"),
            (F.coalesce(F.get(ends, i - 1), previous_end) + 1).alias("start"),
            end.alias("end"),
        ),
    )
    return doc_boundaries.select("path", "length", F.inline(spans)).select(
        "path",
        "doc_no",
        "start",
        (F.col("end") - F.col("start")).alias("n_tokens"),
        (F.col("end") < length).alias("terminated"),
    )
