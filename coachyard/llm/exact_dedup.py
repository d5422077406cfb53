"""Exact deduplication using a Golomb-coded fingerprint exchange.

Based on Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems" (2013):

1. Each partition sorts short fingerprints of its texts, splits them by range and sends each range
   to its owner, Golomb-coded at two to four bytes per distinct text.
2. Each owner replies with a bitmap of the fingerprints that occur more than once in the corpus.
3. Each partition sorts its rows by fingerprint to align them with the returned bitmaps. Rows with
   a unique fingerprint need no shuffle. Only the remaining duplicate candidates are shuffled and
   compared byte by byte, so a hash collision adds work but never drops a document.

The input is read more than once, so each partition must contain the same rows on every read, as in
a stored table. No state is held between steps, so failed tasks can safely be retried.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachyard.llm import golomb
from coachyard.llm.tables import lower_ascii, text_or_empty
from coachyard.sources.scratch import materialize, materialized

SPARE_BITS = 10
FINGERPRINTS_PER_PARTITION = 2_000_000
# Each distinct fingerprint is sent once, and ``run_ends`` encodes the cumulative row counts.
MESSAGE_SCHEMA = "owner bigint, code binary, run_ends binary"
REPLY_SCHEMA = "owner bigint, run_ends binary, sender int, bitmap binary"


@materialized
def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    spare_bits: int = SPARE_BITS,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are duplicates if they match after ASCII lowercasing; null is treated as
    empty. Each group keeps the row with the largest id. Null ids rank lowest, and ties keep exactly
    one row. Other columns are ignored, and empty input returns no rows. About one unique text in
    ``2**spare_bits`` is a false positive and is shuffled unnecessarily.
    """
    flagged = flag_duplicate_candidates(
        docs.select(id_column, text_column).toDF("id", "text"), "text", spare_bits
    )
    flagged = flagged.withColumn(
        "content", lower_ascii(text_or_empty("row.text"))
    ).select(
        "row.id",
        F.spark_partition_id().alias("sender"),
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("suspect"), F.col("content")).alias("content"),
    )
    flagged = materialize(flagged)
    unique = flagged.filter("content IS NULL")
    unique = unique.selectExpr(
        "id", "id AS keep_id", "1L AS size", "true AS kept", "text_sha256"
    )

    # Pre-aggregate to limit skew: the window gets one row per text and sender, without id lists.
    partial_groups = flagged.filter("content IS NOT NULL").groupBy(
        "sender", "text_sha256", "content"
    )
    partial_groups = partial_groups.agg(
        F.sort_array(F.collect_list(F.struct("id")), asc=False)["id"].alias("ids")
    )
    partial_groups = materialize(
        partial_groups.withColumn("part", F.monotonically_increasing_id())
    )
    content_window = Window.partitionBy("content")
    group_stats = partial_groups.select(
        "part",
        F.expr("max(struct(ids[0] AS id, part))").over(content_window).alias("keeper"),
        F.sum(F.size("ids")).over(content_window).alias("size"),
    )
    candidates = partial_groups.join(group_stats, "part").selectExpr(
        "*", "posexplode(ids) AS (place, id)"
    )
    candidates = candidates.selectExpr(
        "id", "keeper.id", "size", "part = keeper.part AND place = 0", "text_sha256"
    )
    return unique.union(candidates).toDF(
        id_column, "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    spare_bits: int = SPARE_BITS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged.

    Rows with a unique text pass through without being shuffled.
    """
    flagged = flag_duplicate_candidates(docs, text_column, spare_bits)
    text, doc_id = (F.col("row")[name] for name in (text_column, id_column))
    deduplicated = flagged.filter("suspect").groupBy(lower_ascii(text_or_empty(text)))
    deduplicated = deduplicated.agg(F.max_by("row", F.struct(doc_id)).alias("row"))
    return (
        flagged.filter("NOT suspect")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def flag_duplicate_candidates(
    docs: DataFrame, text_column: str, spare_bits: int
) -> DataFrame:
    """Return each ``row`` as a struct, unshuffled, with a ``suspect`` flag (no false negatives)."""
    row_count = docs.count()
    if row_count == 0:
        return docs.select(F.struct("*").alias("row"), F.lit(False).alias("suspect"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_owners = max(parallelism, math.ceil(row_count / FINGERPRINTS_PER_PARTITION))
    range_size = (row_count << spare_bits) // num_owners + 1

    def encode_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = pa.chunked_array(
            [batch["fingerprint"] for batch in batches], pa.int64()
        )
        distinct, counts = np.unique(fingerprints.to_numpy(), return_counts=True)
        owner_ids, starts = np.unique(distinct // range_size, return_index=True)
        if len(owner_ids):
            values, run_lengths = (
                np.split(array, starts[1:]) for array in (distinct % range_size, counts)
            )
            codes = [golomb.encode(part) for part in values]
            run_ends = [golomb.encode(part.cumsum()) for part in run_lengths]
            yield pa.record_batch(
                {"owner": owner_ids, "code": codes, "run_ends": run_ends}
            )

    # Unicode lowercasing is faster than ASCII-only, and at worst adds a few false positives.
    fingerprint = F.pmod(
        F.xxhash64(F.lower(text_or_empty(text_column))), num_owners * range_size
    )
    rows = _pin_partitions(
        docs.select(F.struct("*").alias("row"), fingerprint.alias("fingerprint"))
    )
    messages = rows.select("fingerprint").mapInArrow(
        encode_fingerprints, MESSAGE_SCHEMA
    )
    replies = messages.withColumn("sender", F.spark_partition_id()).groupBy("owner")
    replies = replies.applyInArrow(_build_duplicate_bitmaps, REPLY_SCHEMA)
    replies = replies.repartitionById(rows.rdd.getNumPartitions(), "sender")
    flags = replies.sortWithinPartitions("owner").mapInArrow(
        _decode_duplicate_bitmaps, "suspect boolean"
    )
    return _zip_dataframes(rows.sortWithinPartitions("fingerprint"), flags).drop(
        "fingerprint"
    )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build a bitmap for each of an owner's messages, marking fingerprints with multiple rows."""
    fingerprints = [golomb.decode(code) for code in messages["code"].to_pylist()]
    counts = np.concatenate(
        [_decode_run_lengths(code) for code in messages["run_ends"].to_pylist()]
    )
    distinct = np.unique_all(np.concatenate(fingerprints))
    is_duplicate = (distinct.counts[distinct.inverse_indices] > 1) | (counts > 1)
    flags_by_message = np.split(
        is_duplicate, np.cumsum([len(values) for values in fingerprints])[:-1]
    )
    bitmaps = pa.array([np.packbits(bits).tobytes() for bits in flags_by_message])
    return messages.drop_columns("code").append_column("bitmap", bitmaps)


def _decode_duplicate_bitmaps(
    replies: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Expand a source partition's bitmaps into one flag per row, in fingerprint order."""
    for batch in replies:
        flags = []
        for bitmap, run_ends in zip(
            batch["bitmap"].to_pylist(), batch["run_ends"].to_pylist()
        ):
            run_lengths = _decode_run_lengths(run_ends)
            bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=len(run_lengths)
            )
            flags.append(np.repeat(bits == 1, run_lengths))
        yield pa.record_batch({"suspect": np.concatenate(flags)})


def _decode_run_lengths(run_ends: bytes) -> np.ndarray:
    return np.diff(golomb.decode(run_ends), prepend=0)


def _pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning so that every query on the result sees the same partitions."""
    spark = df.sparkSession
    pinned = spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema())
    return DataFrame(pinned, spark)


def _zip_dataframes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Zip two DataFrames by partition and row position, avoiding the shuffle a join would need.

    Calls ``RDD.zip`` directly in the JVM, as PySpark's would pass every text through Python twice.
    """
    spark = left.sparkSession
    pairs = left._jdf.javaRDD().zip(right._jdf.javaRDD()).rdd()
    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    encoder = encoders.tuple(*(encoders.row(df._jdf.schema()) for df in (left, right)))
    zipped = DataFrame(spark._jsparkSession.createDataset(pairs, encoder).toDF(), spark)
    return zipped.select("_1.*", "_2.*")
