"""Train a maximum-entropy language model on a corpus and score texts with it.

The vocabulary is counted exactly and stays distributed. Only the most frequent words and the
weights, both bounded in size, are broadcast; all other token ids are looked up with a join. In both
cases each word is predicted individually and has its own features when used as context.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). Texts are hashed into a
few shards, one per round. In each round, tasks run gradient descent on their own partitions from
the current weights, and their updates are averaged in a shuffle. Each training token is used once.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachyard.llm import maxent
from coachyard.llm.batches import (
    sizes_to_offsets,
    pack_runs,
    iter_text_chunks,
    unpack_runs,
)
from coachyard.llm.prefix_sums import with_prefix_sums
from coachyard.llm.tables import ensure_min_partitions, text_or_empty
from coachyard.llm.word_lookup import join_words, look_up_words
from coachyard.sources.scratch import materialize, materialized, scratch_scope

FREQUENT_WORDS = 300_000
SOFTMAX_WIDTH = 24
MAX_FREQUENT_WORD_BYTES = 48
MIN_TABLE_BITS, MAX_TABLE_BITS = 15, 18
TOKENS_PER_ROW = 512
TOKENS_PER_TASK = 100_000_000
# The learning rate has inverse square root decay in tokens seen per task, in units of DECAY_TOKENS.
LEARNING_RATE, DECAY_TOKENS = 0.07, 2_000_000
BLOCK_ROWS = 512
CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds word counts: ``types`` rows summing to ``tokens``.

    ``rare_ids`` maps each ``word`` that is not in the lexicon to its ``token`` id.
    """

    vocabulary: DataFrame
    tokens: int
    types: int
    lexicon: maxent.Lexicon
    rare_ids: DataFrame
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    num_shards: int = 2,
    frequent_words: int = FREQUENT_WORDS,
    width: int = SOFTMAX_WIDTH,
    max_table_bits: int = MAX_TABLE_BITS,
) -> LanguageModel:
    """Train on every text in full, tokenized into ASCII-lowercased words plus one EOS token.

    The hierarchical softmax has branching factor ``width`` and one word per leaf. The weight table
    grows with the corpus, up to ``2**max_table_bits`` rows. Counts are independent of partitioning;
    weights vary slightly with it. Null is treated as empty, and duplicate rows are counted each
    time. Empty input produces a model that scores every text as 0.
    """
    texts = ensure_min_partitions(docs.select(text_or_empty(text_column).alias("text")))
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    # A histogram with four buckets per doubling finds the cutoff without sorting the vocabulary.
    buckets = vocabulary.groupBy(F.floor(4 * F.log2("count")))
    num_tokens = vocab_size = cutoff = 0
    for _, bucket_words, bucket_tokens, max_count in sorted(
        buckets.agg(F.count("*"), F.sum("count"), F.max("count")).collect(),
        reverse=True,
    ):
        num_tokens = num_tokens + bucket_tokens
        vocab_size = vocab_size + bucket_words
        if vocab_size > frequent_words:
            cutoff = max(cutoff, max_count)
    is_frequent = (F.col("count") > cutoff) & (
        F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    )
    is_frequent |= F.col("word") == maxent.EOS_TOKEN
    frequent = vocabulary.filter(is_frequent)
    rare = vocabulary.filter(~is_frequent)
    rare_counts = rare.groupBy("count").agg(F.count("*")).collect()
    lexicon = maxent.build_lexicon(frequent.toArrow(), rare_counts, width)
    rare_ids = _assign_token_ids(rare, lexicon.unknown + 1)

    table_bits = min(
        max((num_tokens // TOKENS_PER_ROW).bit_length() - 1, MIN_TABLE_BITS),
        max_table_bits,
    )
    weights = np.zeros((2**table_bits, width), np.float32)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(num_tokens / num_shards / TOKENS_PER_TASK))
    for shard in range(num_shards):
        shard_texts = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(num_shards)) == shard
        )
        with scratch_scope():
            encoded = _encoded(shard_texts, lexicon, rare_ids)
            _train_round(
                encoded.coalesce(num_tasks),
                lexicon,
                weights,
                shard * num_tokens // (num_shards * num_tasks),
            )
    return LanguageModel(vocabulary, num_tokens, vocab_size, lexicon, rare_ids, weights)


@materialized
def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    The scores are log10 probabilities of the untruncated text under the add-one unigram model and
    the trained model, respectively. All out-of-vocabulary words map to one token. Null or empty
    text is scored as a single EOS token. Duplicate rows and null ids are preserved. Other columns
    are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.lexicon), model.weights)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = maxent.Lexicon(*broadcast_model.value[0])
        softmax = maxent.HierarchicalSoftmax(
            lexicon, maxent.aligned_copy(broadcast_model.value[1])
        )
        for chunk in iter_text_chunks(batches, CHUNK_BYTES // 2):
            ids, lengths = _unpack_token_ids(chunk)
            starts = sizes_to_offsets(lengths)[:-1]
            counts = lexicon.counts_of(ids)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts > 0, starts),
                    "log_counts": np.add.reduceat(np.log10(counts + 1), starts),
                    "gain": np.add.reduceat(softmax.log_gains(ids), starts)
                    / math.log(10),
                }
            )

    texts = ensure_min_partitions(
        docs.select(id_column, text_or_empty(text_column)).toDF("id", "text")
    )
    scored = _encoded(texts, model.lexicon, model.rare_ids).mapInArrow(
        score_partition,
        f"id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint, n_known bigint,"
        " log_counts double, gain double",
    )
    log_normalizer = math.log10(model.tokens + model.types + 1)
    base_score = F.col("log_counts") - F.col("n_tokens") * log_normalizer
    return scored.select(
        F.col("id").alias(id_column),
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


@materialized
def _assign_token_ids(rare: DataFrame, first_id: int) -> DataFrame:
    """Assign a ``token`` id to each ``word``, ordered by count and then by suffix."""
    # Store the sort key as a column; an expression would be recomputed for every comparison.
    with_sort_keys = rare.withColumnRenamed("count", "size").withColumn(
        "ending", F.reverse("word")
    )
    indexed, _ = with_prefix_sums(with_sort_keys, ["size", "ending"])
    return indexed.select("word", (F.col("position") + first_id).alias("token"))


def _encoded(
    texts: DataFrame, lexicon: maxent.Lexicon, rare_ids: DataFrame
) -> DataFrame:
    """Encode ``text`` as packed lexicon ids and add the ids of its rare words as ``tokens``."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(tuple(lexicon))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids, lengths, rare_words = maxent.tokenize(
                chunk["text"], maxent.Lexicon(*broadcast_lexicon.value)
            )
            rare_offsets = np.searchsorted(
                np.flatnonzero(ids == maxent.RARE), sizes_to_offsets(lengths)
            )
            encoded_columns = {
                "text": pack_runs(ids, lengths),
                "rare": join_words(rare_words, np.diff(rare_offsets)),
            }
            yield pa.record_batch(
                dict(zip(chunk.column_names, chunk.columns)) | encoded_columns
            )

    schema = texts.drop("text").schema.fields
    schema += StructType.fromDDL("text binary, rare binary").fields
    rows = texts.mapInArrow(encode_partition, StructType(schema))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.col("rare").alias("text"))
    rare_tokens = look_up_words(rare, rare_ids, lexicon.unknown)
    return rows.drop("rare").join(rare_tokens, "row", "left").drop("row")


def _unpack_token_ids(encoded: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of an encoded batch and the token count per text."""
    packed = unpack_runs(encoded["text"], np.uint32)
    ids = packed.astype(np.int64)
    ids[np.flatnonzero(packed == maxent.RARE)] = unpack_runs(
        encoded["tokens"], np.int64
    )
    return (
        ids,
        pc.binary_length(encoded["text"]).to_numpy().astype(np.int64)
        // packed.itemsize,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES * 3 // 2):
        word_counts = pc.value_counts(maxent.split_tokens(chunk["text"]).flatten())
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _train_round(
    texts: DataFrame, lexicon: maxent.Lexicon, weights: np.ndarray, prior_tokens: int
) -> None:
    """Train on each partition independently and add the averaged update to ``weights`` in place."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (tuple(lexicon), weights)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_lexicon = maxent.Lexicon(*broadcast_model.value[0])
        initial_weights = broadcast_model.value[1]
        softmax = maxent.HierarchicalSoftmax(
            local_lexicon, maxent.aligned_copy(initial_weights)
        )
        tokens_seen = 0
        for chunk in iter_text_chunks(batches, CHUNK_BYTES // 2):
            ids, _ = _unpack_token_ids(chunk)
            decay = math.sqrt(1 + (prior_tokens + tokens_seen) / DECAY_TOKENS)
            softmax.learn(ids, LEARNING_RATE / decay)
            tokens_seen += len(ids)
        for block_start in range(0, len(initial_weights), BLOCK_ROWS):
            block = slice(block_start, block_start + BLOCK_ROWS)
            delta = softmax.weights[block] - initial_weights[block]
            if delta.any():
                yield _pack_update(block_start, tokens_seen * delta.any(axis=1), delta)

    schema = "first bigint, votes binary, change binary"
    updates = (
        texts.mapInArrow(train_partition, schema)
        .repartition("first")
        .mapInArrow(_average_updates, schema)
    )
    for block_start, _, delta in _unpack_updates(updates.toArrow().to_batches()):
        weights[block_start : block_start + BLOCK_ROWS] += delta
    broadcast_model.destroy()


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a streaming average of each row's updates, weighted by each task's token count."""
    total_counts = defaultdict(int)
    weighted_sums = defaultdict(float)
    for block_start, token_counts, delta in _unpack_updates(batches):
        total_counts[block_start] += token_counts
        weighted_sums[block_start] += delta * token_counts[:, None]
    for block_start, token_counts in total_counts.items():
        yield _pack_update(
            block_start,
            token_counts,
            weighted_sums[block_start] / np.maximum(token_counts, 1)[:, None],
        )


def _pack_update(
    block_start: int, token_counts: np.ndarray, delta: np.ndarray
) -> pa.RecordBatch:
    delta_bytes = delta.astype(np.float16).tobytes()
    return pa.record_batch(
        {
            "first": [block_start],
            "votes": [token_counts.tobytes()],
            "change": [delta_bytes],
        }
    )


def _unpack_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for block_start, count_bytes, delta_bytes in zip(*batch.columns):
            token_counts = np.frombuffer(count_bytes.as_py(), np.int64)
            delta = np.frombuffer(delta_bytes.as_py(), np.float16)
            yield block_start.as_py(), token_counts, delta.reshape(
                len(token_counts), -1
            )
