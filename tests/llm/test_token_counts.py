"""Test that the separator scan finds every document regardless of block boundaries."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from plyworks.llm.token_counts import count_tokens, list_token_files
from tests import samples
from tests.compare import collect_sorted_rows

# The separator's bytes also span adjacent decoy tokens; these unaligned matches must be ignored.
SEPARATOR, DECOYS = 0x0102, [0x0200, 0x0001]


def write_tokens(path, doc_lengths, dtype="<u2", unfinished=0) -> list[tuple]:
    """Write a token file with the given document lengths and return the expected rows."""
    tokens, expected = [], []
    for doc_index, length in enumerate([*doc_lengths, unfinished]):
        is_terminated = doc_index < len(doc_lengths)
        if is_terminated or length:
            expected.append(
                (f"file:{path}", doc_index, len(tokens), length, is_terminated)
            )
        tokens += (DECOYS * length)[:length] + [SEPARATOR] * is_terminated
    np.array(tokens, dtype).tofile(path)
    return expected


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 7), (">u4", 1), ("<u2", 10**6)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    expected = [
        *write_tokens(tmp_path / "a 100%.bin", [0, 0, 4, 6, 7, 300, 0, 13, 1], dtype),
        *write_tokens(tmp_path / "b.bin", [6, 6], dtype, unfinished=14),
        *write_tokens(tmp_path / "c.bin", [], dtype, unfinished=3),
        *write_tokens(tmp_path / "empty.bin", [], dtype),
    ]
    files_df = list_token_files(spark, str(tmp_path))
    assert (
        collect_sorted_rows(count_tokens(files_df, SEPARATOR, dtype, block_tokens))
        == expected
    )


def test_ignores_null_paths_duplicate_paths_and_extra_columns(spark, tmp_path):
    expected = write_tokens(tmp_path / "long.bin", [2_000_000, 1])
    path = expected[0][0]
    files_df = samples.columns(
        spark, path=[path, None, path], length=[1, 2, 3], first=["a", "b", "c"]
    )
    assert (
        collect_sorted_rows(count_tokens(files_df, SEPARATOR, block_tokens=50_000))
        == expected
    )
    assert collect_sorted_rows(count_tokens(files_df.limit(0), SEPARATOR)) == []


def test_raises_on_truncated_file_or_out_of_range_separator(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    files_df = list_token_files(spark, str(tmp_path))
    with pytest.raises(PythonException, match="middle of a 2-byte token"):
        count_tokens(files_df, SEPARATOR)
    with pytest.raises(ValueError, match="fits"):
        count_tokens(files_df, 70_000)
