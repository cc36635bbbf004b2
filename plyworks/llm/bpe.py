"""Byte-pair encoding and decoding of a corpus with a given byte-level tokenizer file.

Each task splits its texts into words, indexes the symbol pairs of all uncached words, and applies
the merges in one batch (`pair_index`). Each distinct word goes through the tokenizer file's own
normalizer and pre-tokenizer, so the ids match the tokenizers library under any Unicode version.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plyworks.llm.documents import unique_column_name
from plyworks.llm.pair_index import MergeRules, PairIndex

# Split text before each space that is followed by a non-whitespace character.
_WORD = re.compile(r".[^ ]*+(?: (?!\S)[^ ]*+)*+", re.DOTALL)
_EMPTY_TOKENIZER_SPEC = {
    "added_tokens": [],
    "model": {"type": "BPE", "vocab": {}, "merges": []},
}
_SPLIT_PROBE_TEXT = "It's  a test,\n \n 12 345 ?! end "

# Bound per-task memory by limiting the chunk size and the word cache size.
_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 2 << 20
_REMEMBERED_WORDS = 600_000

# Byte-level alphabet for bytes 0 to 255. Visible Latin-1 characters map to themselves.
_VISIBLE_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}
_PLACEHOLDER_CODE_POINTS = count(256)
_BYTE_TO_CHAR = [
    chr(b if b in _VISIBLE_BYTES else next(_PLACEHOLDER_CODE_POINTS))
    for b in range(256)
]
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(_BYTE_TO_CHAR)}
# Sentinels outside that alphabet mark the ends of pieces and words, and represent added tokens.
_PIECE_END = "\0"
_WORD_END = "\1"
_FIRST_ADDED = 0x200


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"])
        or decoder["type"] != "ByteLevel"
        or any(
            " " in t["content"] or any(map(t.get, flags)) for t in spec["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class Vocabulary:
    """BPE vocabulary from a tokenizers JSON file. Truncation, padding and templates are ignored."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        tokenizer = Tokenizer.from_str(json.dumps(spec | _EMPTY_TOKENIZER_SPEC))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        if self._pieces(_SPLIT_PROBE_TEXT) != "".join(
            map(self._pieces, _WORD.findall(_SPLIT_PROBE_TEXT))
        ):
            raise ValueError(
                "the tokenizer's pieces reach across the spaces between words"
            )

        model = spec["model"]
        added_tokens = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = model["vocab"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._rules = MergeRules([(ids[a], ids[b], ids[a + b]) for a, b in merges])
        self.size = 1 + max([*ids.values(), *added_tokens.values()])

        self._added_marks = {
            token: chr(_FIRST_ADDED + i) for i, token in enumerate(added_tokens)
        }
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        sentinel_ids = {_PIECE_END: self.size, _WORD_END: self.size + 1}
        sentinel_ids |= {
            char: added_tokens[token] for token, char in self._added_marks.items()
        }
        # Row 0 holds each character's id within a piece; row 1 holds its id at the end of a piece.
        self._symbols = np.zeros((2, _FIRST_ADDED + len(added_tokens)), np.int32)
        for row, suffix in enumerate(("", model.get("end_of_word_suffix") or "")):
            char_to_id = {
                char: ids[char + suffix] for char in _BYTE_TO_CHAR
            } | sentinel_ids
            self._symbols[row, list(map(ord, char_to_id))] = list(char_to_id.values())

        # Without a decoder, tokens are emitted as they appear in the file, joined by spaces.
        self._joiner = b"" if spec["decoder"] else b" "
        to_bytes = _token_to_bytes if spec["decoder"] else str.encode
        id_to_bytes = {
            idx: to_bytes(token)
            for token, idx in ids.items()
            if token not in added_tokens
        }
        id_to_bytes |= {idx: token.encode() for token, idx in added_tokens.items()}
        self._spellings = pa.array(map(id_to_bytes.get, range(self.size)), pa.binary())

    def _pieces(self, text: str) -> str:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return "".join(
            [
                piece + _PIECE_END
                for piece, _ in self._splitter.pre_tokenize_str(normalized)
            ]
        )

    def _prepared(self, word: str) -> str:
        parts = self._added_pattern.split(word)
        if len(parts) == 1:
            return self._pieces(word)
        return "".join(
            self._added_marks.get(part) or self._pieces(part) for part in parts if part
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids for each word."""
        pretokenized = _WORD_END.join(["", *map(self._prepared, words), ""])
        code_points = np.frombuffer(pretokenized.encode("utf-32-le"), "<u4")
        is_piece_end = np.append(code_points[1:] == ord(_PIECE_END), False)
        merged = PairIndex(
            self._symbols[is_piece_end.view(np.int8), code_points], self._rules
        ).merge_all()
        is_token = merged < self.size
        offsets = is_token.cumsum(dtype=np.int32)[merged == self.size + 1]
        return pa.ListArray.from_arrays(offsets, merged[is_token])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        token_bytes = self._spellings.take(ids.flatten())
        if token_bytes.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), self._joiner
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _chunk_by_size(
    rows: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Yield chunks of consecutive rows whose sizes sum to roughly `target_size`."""
    _, starts = np.unique(sizes.to_numpy().cumsum() // target_size, return_index=True)
    for start, stop in zip(starts, [*starts[1:], len(rows)]):
        yield rows[start:stop]


class _PartitionEncoder:
    """Encodes the texts of one partition, caching the token ids of each word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        if (
            len(self._numbers) > _REMEMBERED_WORDS
            or len(self._ids.values) > 8 * _REMEMBERED_WORDS
        ):
            self._forget()
        get_index = self._numbers.__getitem__
        word_indices = [
            np.fromiter(map(get_index, _WORD.findall(t.as_py())), np.int32)
            for t in texts
        ]
        new_words = list(islice(self._numbers, len(self._ids), None))
        self._ids = pa.concat_arrays(
            [self._ids, self._vocabulary.encode_words(new_words)]
        )
        ids_by_word = self._ids.take(np.concatenate(word_indices))
        word_offsets = np.cumsum([0, *map(len, word_indices)])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in batches:
            yield from map(
                self._encode,
                _chunk_by_size(texts, pc.binary_length(texts), _SLICE_BYTES),
            )


def _sanitized_text() -> Column:
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text` (empty for null or empty text).

    No special tokens are inserted, but any that appear in the text are recognized.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _PartitionEncoder(vocabulary).encode(batches)

    return docs.withColumn("ids", encode_udf(_sanitized_text()))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the text of each row's `ids`, including special tokens.

    A null or empty list decodes to an empty string. An out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from map(
                vocabulary.decode,
                _chunk_by_size(ids, ids.value_lengths(), _SLICE_TOKENS),
            )

    return rows.withColumn("decoded", decode_udf(F.coalesce("ids", F.array())))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through one Python worker."""

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _PartitionEncoder(vocabulary).encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

    struct_col = unique_column_name(docs, "round_trip")
    fields = {name: F.col(struct_col)[name] for name in ("ids", "decoded")}
    return (
        docs.withColumn(struct_col, round_trip_udf(_sanitized_text()))
        .withColumns(fields)
        .drop(struct_col)
    )
