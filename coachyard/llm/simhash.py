"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one
segment differs in at most one bit. Masking that bit with a wildcard makes the segments equal. Each
segment is therefore indexed under all its single-wildcard variants, fingerprints are joined on the
variant, and their actual distance is verified. For d = 3 this gives two segments and a 31-bit key.

Buckets that are too large to verify are split rather than truncated. Their members already match on
one segment, so the same scheme is applied to the remaining bits until all buckets are small. Each
bucket emits a spanning forest of its edges instead of all pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.llm.batches import sizes_to_offsets
from coachyard.llm.tables import (
    broadcast_if_small,
    ensure_min_partitions,
    text_or_empty,
)
from coachyard.operators.graphs import connected_components
from coachyard.operators.joins import allow_skew_split
from coachyard.sources.scratch import materialize, materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
LARGE_BUCKET_THRESHOLD = 2048
SHINGLE_BATCH_SIZE = 65_535
MEMBER_BATCH_SIZE = 1 << 18


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit fingerprint of the bits set in over half the shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts.
    Text shorter than ``shingle_words`` forms one shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        shingle_count = 0
        while digest_batch := b"".join(islice(digests, SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            shingle_count += len(bits)
        return np.packbits(2 * bit_counts > shingle_count).tobytes()

    @F.arrow_udf("bigint")
    def fingerprints(contents: pa.Array) -> pa.Array:
        packed = b"".join(compute_fingerprint(content.as_py()) for content in contents)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return fingerprints(text_or_empty(text).cast("binary"))


@materialized
def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``. Texts are
    never truncated; null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if all ids in the component are
    null. Other columns are ignored, and empty input returns no rows.
    """
    texts = ensure_min_partitions(
        docs.select(id_column, text_column).toDF("id", "text")
    )
    hashed = materialize(
        texts.select("id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    )
    labels = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    )

    labeled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled = materialize(
        labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = labeled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = labeled.join(
        allow_skew_split(component_ids, "component"), "component"
    )
    return hashed.join(assignments, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, with null ids sorting last. If that row has exact
    duplicates, only one copy is kept.
    """
    row_key = F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    ).alias("identity")
    texts = docs.select(row_key, F.col(text_column).alias("text"))
    components = find_near_duplicates(
        texts, "identity", "text", shingle_words, max_distance
    )
    key_counts = components.groupBy(
        "identity", F.expr("identity = component_id AS stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT stays"))

    keyed_docs = docs.select(row_key, F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys, 64), "identity", "left_anti"
    )
    repeated_canonical = duplicate_keys.filter("stays")
    if not repeated_canonical.isEmpty():
        copies = keyed_docs.join(
            broadcast_if_small(repeated_canonical, 64), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(copies.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be from 0 to 7, or segments get too short to index"
        )
    segment_count = max_distance // 2 + 1
    members = fingerprints.selectExpr(
        "0L AS bucket", "fingerprint", "fingerprint AS rest"
    )
    remaining_bits, finalized = 64, []
    while True:
        segment_bits = math.ceil(remaining_bits / segment_count)
        members = materialize(_split_buckets(members, segment_count, segment_bits))
        remaining_bits = segment_bits * (segment_count - 1)
        # With this few bits left, bucket size is bounded and another split would not reduce it.
        can_split = remaining_bits > segment_count * (segment_count - 1)
        needs_split = (F.col("size") > max_bucket_size) & F.lit(can_split)
        finalized.append(members.filter(~needs_split))
        members = members.filter(needs_split)
        if members.isEmpty():
            break

    def verify_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            step = max(
                1, MEMBER_BATCH_SIZE // pc.max(pc.list_value_length(buckets)).as_py()
            )
            for start in range(0, len(buckets), step):
                yield _find_spanning_edges(buckets.slice(start, step), max_distance)

    buckets = reduce(DataFrame.union, finalized).groupBy("bucket")
    buckets = buckets.agg(F.collect_list("fingerprint").alias("members"))
    return buckets.select("members").mapInArrow(verify_buckets, "a bigint, b bigint")


def _split_buckets(
    members: DataFrame, segment_count: int, segment_bits: int
) -> DataFrame:
    """Split buckets by the single-wildcard variants of each segment of the ``rest`` column.

    Returns ``(bucket, size, fingerprint, rest)``, with the matched segment removed from ``rest``.
    """

    def low_bits_sql(bits: int, expr: str) -> str:
        return f"({expr} & {(1 << bits) - 1}L)" if bits < 64 else expr

    def segment_sql(index: int) -> str:
        low = index * segment_bits
        high = (index + 1) * segment_bits
        value = low_bits_sql(segment_bits, f"shiftrightunsigned(rest, {low})")
        high_bits = (
            f"shiftleft(shiftrightunsigned(rest, {high}), {low})" if high < 64 else "0L"
        )
        rest = f"{high_bits} | {low_bits_sql(low, 'rest')}"
        return f"struct(xxhash64(bucket, {index}) AS segment, {value} AS value, {rest} AS rest)"

    segment_structs = ", ".join(map(segment_sql, range(segment_count)))
    segmented = members.selectExpr("fingerprint", f"inline(array({segment_structs}))")

    # Build variants from distinct values, so each variant has at most two rows regardless of skew.
    # Repartition explicitly so AQE does not coalesce the small partitions before the explode.
    partition_count = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value_counts = (
        segmented.groupBy("segment", "value").count().repartition(partition_count)
    )
    variants = value_counts.selectExpr(
        "*", f"explode(sequence(0, {segment_bits - 1})) AS wildcard"
    )
    variants = variants.withColumn("fixed", F.expr("value & ~shiftleft(1L, wildcard)"))
    variant_key = ["segment", "wildcard", "fixed"]
    variants = variants.repartition(*variant_key).groupBy(*variant_key)
    variants = variants.agg(F.count("*").alias("values"), F.sum("count").alias("size"))
    # Equal values share all their variants, so the first variant is enough to group them.
    shared_variants = variants.filter(
        "values = 2 OR (wildcard = 0 AND size > 1)"
    ).selectExpr(
        "xxhash64(segment, wildcard, fixed) AS bucket",
        "size",
        "segment",
        "explode(array(fixed, fixed | shiftleft(1L, wildcard))) AS value",
    )
    joined = segmented.join(shared_variants, ["segment", "value"])
    return joined.select("bucket", "size", "fingerprint", "rest")


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket and link each member to its union-find root."""
    members = buckets.flatten().to_numpy()
    bits = members.view(np.uint64)
    sizes = pc.list_value_length(buckets).to_numpy()
    bucket_end = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
    root = np.arange(len(members))
    indices = np.arange(len(members))
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_end[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        edge_roots = root[np.stack([matches, matches + offset])]
        while (edge_roots[0] != edge_roots[1]).any():
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            edge_roots = root[edge_roots]
    has_parent = root != np.arange(len(members))
    return pa.record_batch({"a": members[root[has_parent]], "b": members[has_parent]})
