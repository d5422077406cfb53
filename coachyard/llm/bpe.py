"""Byte-level BPE encoding and decoding as a tree reduction over a monoid.

Encodings form a monoid: ``join`` combines the encodings of two strings into the encoding of their
concatenation. Each string is split in half, encoded recursively, and the results are joined.

``join`` relies on one invariant: a token sequence is the encoding of its bytes if and only if every
adjacent pair is unchanged when re-encoded in isolation. (The first merge across a token boundary
would also occur in that pair alone.) If a window around the split point is re-encoded and keeps its
first and last tokens, every adjacent pair lies within one of three valid encodings (left, window
or right), so the tokens outside the window are guaranteed not to change.

Each task processes texts in chunks and deduplicates the pre-tokenized pieces of a chunk before
encoding. The trees for all pieces are reduced together, level by level, with vectorized operations.
"""

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.llm.batches import to_list_array, sizes_to_offsets, iter_text_chunks
from coachyard.llm.pieces import SPLIT_PATTERN, pretokenize
from coachyard.llm.tables import ensure_min_partitions, text_or_empty

LEAF_BYTES = 8
LEAF_TOKENS = 1024
# Windows above this size are rare, so they are merged individually with a heap, not vectorized.
WIDE_WINDOW = 48
CHUNK_BYTES = 2 << 20
ROUND_TRIP_COLUMNS = ["token_ids", "ids_sha256", "decoded_sha256"]


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer that encodes and decodes columns using a broadcast vocabulary."""

    ranks: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Read tokens and ranks from a ``.tiktoken`` file on the driver and broadcast them."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                f"{path} lacks single bytes, so it can't encode every text"
            )
        return cls(spark.sparkContext.broadcast(ranks), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without special tokens. Null or empty text yields ``[]``."""

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self._encoded(batches)

        return token_ids(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null yields empty bytes; an unknown id fails the job."""

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode_table = _build_decode_table(self.ranks.value)
            for batch in batches:
                yield pa.array(
                    [_decode_token_ids(row, decode_table) for row in _rows(batch)],
                    pa.binary(),
                )

        return decoded(F.coalesce(ids, F.array()).cast("array<int>"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one UDF, returning ``token_ids`` and two SHA-256 digests.

        ``ids_sha256`` hashes the ids as little-endian 32-bit integers. ``decoded_sha256`` hashes
        the decoded bytes and must match the digest of the input text.
        """

        @F.arrow_udf("token_ids array<int>, ids_sha256 string, decoded_sha256 string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode_table = _build_decode_table(self.ranks.value)
            for batch in self._encoded(batches):
                decoded = (_decode_token_ids(ids, decode_table) for ids in _rows(batch))
                columns = [
                    batch,
                    _sha256_digests(_rows(batch)),
                    _sha256_digests(decoded),
                ]
                yield pa.StructArray.from_arrays(columns, ROUND_TRIP_COLUMNS)

        return round_trip(text_or_empty(text))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        encoder = TreeEncoder(self.ranks.value)
        for chunk in iter_text_chunks(
            (pa.record_batch({"text": b}) for b in batches), CHUNK_BYTES
        ):
            yield encoder.encode_texts(pretokenize(chunk["text"], self.pattern))


def encode_documents(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
    digests: bool = False,
) -> DataFrame:
    """Tokenize each document, returning its id, ``token_ids`` and token count ``n_tokens``.

    If ``digests`` is true, also decode the ids and add the ``Tokenizer.round_trip`` digests.

    Null or empty text yields no tokens. Encoding is O(n log^2 n) in the worst case for any text
    length, and ties between merges are broken leftmost first. Duplicate rows and rows with null
    ids are preserved. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    if digests:
        fields, result_col = ROUND_TRIP_COLUMNS, tokenizer.round_trip("text")
    else:
        fields, result_col = ["token_ids"], F.struct(
            tokenizer.encode("text").alias("token_ids")
        )
    texts_df = ensure_min_partitions(
        docs_df.select(id_column, text_column).toDF("id", "text")
    )
    ids, *digest_cols = (F.col(f"result.{name}") for name in fields)
    return texts_df.withColumn("result", result_col).select(
        F.col("id").alias(id_column),
        ids,
        F.size(ids).cast("long").alias("n_tokens"),
        *digest_cols,
    )


class Runs(NamedTuple):
    """Ragged array of byte or token sequences, stored as flat values and per-row sizes."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.BinaryArray) -> "Runs":
        joined = b"".join(strings.to_numpy(zero_copy_only=False))
        return cls(
            np.frombuffer(joined, np.uint8), pc.binary_length(strings).to_numpy()
        )

    @classmethod
    def cut_from(
        cls, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> "Runs":
        indices = np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes)
        indices += np.arange(len(indices), dtype=np.uint32)
        return cls(values[indices], sizes)

    @classmethod
    def assembled(cls, parts: list[tuple[np.ndarray, "Runs"]]) -> "Runs":
        """Combine ``(row_indices, runs)`` parts, restoring the original row order."""
        rows, runs = zip(*parts)
        combined = cls(*map(np.concatenate, zip(*runs)))
        return combined.take(np.argsort(np.concatenate(rows), kind="stable"))

    def take(self, rows: np.ndarray) -> "Runs":
        return self.cut_from(
            self.values, sizes_to_offsets(self.sizes)[rows], self.sizes[rows]
        )

    def grouped(self, counts: np.ndarray) -> "Runs":
        """Concatenate consecutive rows into groups, with ``counts[i]`` rows in group ``i``."""
        return Runs(
            self.values, np.diff(sizes_to_offsets(self.sizes)[sizes_to_offsets(counts)])
        )


class TreeEncoder:
    """Vectorized tree-reduction BPE encoder for a fixed vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.no_merge = max(ranks.values()) + 1
        self.tokens = pa.array(_build_decode_table(ranks), pa.binary())
        self.spellings = Runs.of_bytes(self.tokens.fill_null(b""))
        self.byte_ranks = np.array([ranks.get(bytes([byte]), 0) for byte in range(256)])
        merges = {
            ranks[token[:split]] * self.no_merge + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(list(merges), np.int64)
        self.pair_ranks = np.array([*merges.values(), self.no_merge])

    def encode_texts(self, texts: pa.ListArray) -> pa.ListArray:
        """Encode pre-tokenized texts as token ids. Pieces found in the vocabulary skip merging."""
        pieces = texts.flatten().dictionary_encode()
        vocab_ids = (
            pc.index_in(pieces.dictionary, value_set=self.tokens)
            .fill_null(-1)
            .to_numpy()
        )
        vocab_rows = np.flatnonzero(vocab_ids >= 0)
        oov_rows = np.flatnonzero(vocab_ids < 0)
        encoded = self.encode(Runs.of_bytes(pieces.dictionary.take(oov_rows)))
        parts = [
            (vocab_rows, Runs(vocab_ids[vocab_rows], np.ones_like(vocab_rows))),
            (oov_rows, encoded),
        ]
        piece_tokens = Runs.assembled(parts).take(pieces.indices.to_numpy())
        return to_list_array(
            *piece_tokens.grouped(pc.list_value_length(texts).to_numpy())
        )

    def encode(self, strings: Runs) -> Runs:
        is_leaf = strings.sizes <= LEAF_BYTES
        if is_leaf.all():
            return self.merged(strings)
        leaves = np.flatnonzero(is_leaf)
        branches = np.flatnonzero(~is_leaf)
        data, sizes = strings.take(branches)
        halves = Runs(data, np.column_stack([sizes // 2, sizes - sizes // 2]).ravel())
        joined = self.join(self.encode(halves))
        return Runs.assembled(
            [(leaves, self.merged(strings.take(leaves))), (branches, joined)]
        )

    def join(self, halves: Runs) -> Runs:
        """Combine each even-indexed encoding with the one that follows it.

        Re-encodes a window around the split point, doubling each side until its outermost token
        is unchanged or there are no more tokens on that side.
        """
        tokens = halves.values
        offsets = sizes_to_offsets(halves.sizes)
        starts = offsets[:-1:2]
        splits = offsets[1::2]
        ends = offsets[2::2]
        low, high = splits - 1, splits + 1
        rows, stable_parts = np.arange(len(splits)), []
        while len(rows):
            original = Runs.cut_from(tokens, low[rows], (high - low)[rows])
            reencoded = self.merged(
                self.spellings.take(original.values).grouped(original.sizes)
            )
            window_offsets = sizes_to_offsets(reencoded.sizes)
            grow_left = (low > starts)[rows] & (
                reencoded.values[window_offsets[:-1]] != tokens[low[rows]]
            )
            grow_right = (high < ends)[rows] & (
                reencoded.values[window_offsets[1:] - 1] != tokens[high[rows] - 1]
            )
            low[rows[grow_left]] = np.maximum(2 * low - splits, starts)[rows[grow_left]]
            high[rows[grow_right]] = np.minimum(2 * high - splits, ends)[
                rows[grow_right]
            ]
            stable = np.flatnonzero(~(grow_left | grow_right))
            stable_parts.append((rows[stable], reencoded.take(stable)))
            rows = rows[grow_left | grow_right]

        windows = Runs.assembled(stable_parts)
        segments = Runs.cut_from(
            np.concatenate([tokens, windows.values]),
            np.column_stack(
                [starts, len(tokens) + sizes_to_offsets(windows.sizes)[:-1], high]
            ).ravel(),
            np.column_stack([low - starts, windows.sizes, ends - high]).ravel(),
        )
        return segments.grouped(np.full(len(splits), 3))

    def merged(self, strings: Runs) -> Runs:
        """Encode leaves or windows by repeatedly merging the adjacent pair with the lowest rank.

        Strings with the same token count are batched in a matrix that loses one column per merge.
        """
        starts = sizes_to_offsets(strings.sizes)
        sizes = strings.sizes.copy()
        tokens = np.full(len(strings.values), -1, np.int32)
        rows = np.empty(0, np.intp)
        max_width = sizes[sizes <= WIDE_WINDOW].max(initial=0)
        matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(strings.sizes == width)
            columns = np.arange(width)
            rows = np.concatenate([rows, new_rows])
            byte_tokens = self.byte_ranks[
                strings.values[starts[new_rows, None] + columns]
            ]
            is_finished, finished_tokens, matrix = self._merge_once(
                np.concatenate([matrix, byte_tokens])
            )
            tokens[starts[rows[is_finished], None] + columns] = finished_tokens
            sizes[rows[is_finished]], rows = width, rows[~is_finished]

        merge_cache: dict[bytes, list[int]] = {}
        for row in np.flatnonzero(strings.sizes > WIDE_WINDOW):
            data = strings.values[starts[row] : starts[row + 1]].tobytes()
            if data not in merge_cache:
                merge_cache[data] = merge_by_rank(data, self.ranks)
            sizes[row] = len(merge_cache[data])
            tokens[starts[row] : starts[row] + sizes[row]] = merge_cache[data]
        return Runs(tokens[tokens >= 0], sizes)

    def _merge_once(
        self, matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the lowest-rank merge to each row.

        Returns a mask of rows with no merges left, those rows, and the other rows after merging.
        """
        num_rows, width = matrix.shape
        if width == 1:
            return np.ones(num_rows, bool), matrix, matrix[:0, :0]
        pairs = matrix[:, :-1] * self.no_merge + matrix[:, 1:]
        ranks = self.pair_ranks[self.pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(num_rows), positions]
        is_finished = min_ranks == self.no_merge
        active_rows = matrix[~is_finished]
        positions = positions[~is_finished]
        before_merge = np.arange(width - 1) < positions[:, None]
        merged_rows = np.where(before_merge, active_rows[:, :-1], active_rows[:, 1:])
        merged_rows[np.arange(len(positions)), positions] = min_ranks[~is_finished]
        return is_finished, matrix[is_finished], merged_rows


def merge_by_rank(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one string of any length like ``TreeEncoder.merged``, using a heap in O(n log n)."""
    size, get_rank = len(data), ranks.get
    # Linked list indexed by token start: its end (0 once merged) and the previous token's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = (
        (get_rank(data[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle == 0 or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start > 0 and (rank := get_rank(data[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[data[start:end]] for start, end in enumerate(ends[:size]) if end]


def _build_decode_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Build a lookup table from token id to bytes, with None for unused ids."""
    decode_table = np.full(max(ranks.values()) + 1, None, object)
    decode_table[list(ranks.values())] = np.array(list(ranks), object)
    return decode_table


def _rows(batch: pa.ListArray) -> Iterator[np.ndarray]:
    return (row.values.to_numpy().astype("<u4") for row in batch)


def _sha256_digests(contents: Iterator[bytes | np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )


def _decode_token_ids(ids: np.ndarray, decode_table: np.ndarray) -> bytes:
    if len(ids) <= LEAF_TOKENS:
        return b"".join(decode_table[ids].tolist())
    middle = len(ids) // 2
    return _decode_token_ids(ids[:middle], decode_table) + _decode_token_ids(
        ids[middle:], decode_table
    )
