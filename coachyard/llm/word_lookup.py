"""Word-to-token lookup against a vocabulary that is too large to broadcast.

A join with one row per word spends most of its time exploding, sorting and regrouping rows.
Instead, words are hash-partitioned into buckets, with one row per text chunk and bucket. Words are
deduplicated within each chunk, so frequent words do not cause bucket skew.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.llm.batches import (
    to_list_array,
    pack_runs,
    iter_text_chunks,
    unpack_runs,
)

BUCKET_BYTES = CHUNK_BYTES = 4 << 20


def join_words(words: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Join consecutive runs of words, with lengths ``sizes``, into space-separated byte strings."""
    return pc.binary_join(to_list_array(words.cast(pa.binary()), sizes), b" ")


def look_up_words(
    texts: DataFrame,
    vocabulary: DataFrame,
    unknown: int,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the ``tokens`` of each non-empty ``row`` as packed 64-bit ids in word order.

    ``texts`` has a unique ``row`` and a ``text`` built by ``join_words``. ``vocabulary`` maps each
    distinct ``word`` to a ``token``; out-of-vocabulary words get ``unknown``. Both inputs should be
    materialized, because an extra pass sizes the buckets to about ``bucket_bytes`` of words each.
    """
    texts = texts.select("row", "text").filter(F.length("text") > 0)
    vocabulary = vocabulary.select("token", F.col("word").cast("binary").alias("text"))
    total_bytes = (
        texts.union(vocabulary).agg(F.sum(F.length("text") + 1)).first()[0] or 0
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(total_bytes / bucket_bytes), parallelism)

    queries = texts.mapInArrow(
        partial(_bucket_texts, buckets),
        "bucket bigint, chunk bigint, layout binary, words binary",
    )
    bucketed_vocab = vocabulary.withColumn(
        "bucket", F.crc32("text") % buckets
    ).mapInArrow(_bucket_vocabulary, "bucket bigint, words binary, tokens binary")
    results = (
        queries.groupBy("bucket")
        .cogroup(bucketed_vocab.groupBy("bucket"))
        .applyInArrow(
            lambda query_group, vocab_group: _look_up_bucket(
                query_group, vocab_group, unknown
            ),
            "bucket bigint, chunk bigint, layout binary, tokens binary",
        )
    )
    return results.groupBy("chunk").applyInArrow(
        _restore_order, "row bigint, tokens binary"
    )


def _bucket_texts(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct words by bucket, followed by a ``layout`` row with no words.

    The layout holds the number of texts, their row ids, their word counts, and the index of each
    word occurrence in the bucket-sorted distinct words.
    """
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        word_lists = _split_words(chunk["text"])
        row_ids = chunk["row"].to_numpy()
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        order, bucket_ids, sizes = _group_by_bucket(
            np.fromiter(map(zlib.crc32, distinct_words), np.int64) % buckets
        )
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        layout = (
            [len(row_ids)],
            row_ids,
            pc.list_value_length(word_lists),
            positions[words.indices.to_numpy()],
        )
        yield pa.record_batch(
            {
                "bucket": np.append(
                    bucket_ids, zlib.crc32(row_ids[0].tobytes()) % buckets
                ),
                "chunk": np.full(len(bucket_ids) + 1, row_ids[0]),
                "layout": [None] * len(bucket_ids)
                + [np.concatenate(layout, dtype=np.int64).tobytes()],
                "words": join_words(words.dictionary.take(order), np.append(sizes, 0)),
            }
        )


def _bucket_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order, bucket_ids, sizes = _group_by_bucket(batch["bucket"].to_numpy())
        words = batch["text"].take(order)
        tokens = batch["token"].to_numpy()[order]
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "words": join_words(words, sizes),
                "tokens": pack_runs(tokens, sizes),
            }
        )


def _look_up_bucket(queries: pa.Table, vocab: pa.Table, unknown: int) -> pa.Table:
    """Return one bucket's query rows with ``words`` replaced by their ``tokens``."""
    word_lists = _split_words(queries["words"])
    vocab_words = pc.list_flatten(_split_words(vocab["words"]))
    indices = (
        pc.index_in(pc.list_flatten(word_lists), value_set=vocab_words)
        .fill_null(-1)
        .to_numpy()
    )
    tokens = np.append(unpack_runs(vocab["tokens"], np.int64), unknown)[indices]
    return pa.table(
        {
            "bucket": queries["bucket"],
            "chunk": queries["chunk"],
            "layout": queries["layout"].cast(pa.binary()),
            "tokens": pack_runs(tokens, pc.list_value_length(word_lists).to_numpy()),
        }
    )


def _restore_order(answers: pa.Table) -> pa.Table:
    """Reassemble each text's tokens in word order from one chunk's per-bucket lookup results."""
    layout = unpack_runs(answers["layout"], np.int64)
    row_ids, sizes, positions = np.split(layout[1:], [layout[0], 2 * layout[0]])
    bucket_results = answers.filter(answers["layout"].is_null()).sort_by("bucket")
    tokens = unpack_runs(bucket_results["tokens"], np.int64)[positions]
    return pa.table({"row": row_ids, "tokens": pack_runs(tokens, sizes)})


def _split_words(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.split_pattern(texts, " ")


def _group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort by bucket, and the ids and sizes of the non-empty buckets."""
    # Downcast because NumPy uses radix sort for the narrowest integer types.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(buckets)
    return order, np.flatnonzero(sizes), sizes[sizes > 0]
