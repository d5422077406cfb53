"""Join hints and helpers for large or skewed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

# Tables with fewer keys than this are broadcast directly and need no Bloom filter.
MIN_SIFTED_KEYS = 100_000
# The Bloom filter is a table of 64-bit words. Each key sets three bits in a single word.
KEYS_PER_WORD, MAX_FILTER_WORDS = 6, 2**20


def read_with_merge_hint(station: Station, name: str) -> DataFrame:
    """Read a table that grows with sales, adding a sort-merge join hint.

    Spark would otherwise broadcast it based on its compressed size, even with millions of rows.
    A DataFrame override gets no hint, since it may already be filtered and have a known size.
    """
    return station[name] if name in station.frames else station[name].hint("merge")


def allow_skew_split(df: DataFrame, *keys: str) -> DataFrame:
    """Hide the partitioning on ``keys`` from the optimizer without changing the rows.

    Adaptive execution splits a skewed join key only if both sides are shuffled for that join alone.
    Use this on an aggregate that is about to be joined to skewed rows on its own grouping key, and
    on the result of such a join if it is grouped by that key next.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def sparse_left_join(df: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a materialized table that matches a small fraction of ``df``.

    The join keys must have the same types on both sides. Only rows that pass a Bloom filter on the
    lookup keys are shuffled, since the rest cannot match. The filter's size is bounded; a saturated
    filter only produces more false positives.
    """
    count = lookup_df.count()
    if count < MIN_SIFTED_KEYS:
        return df.join(lookup_df, keys, "left")
    candidates, unmatched = _split_by_bloom_filter(df, lookup_df, keys, count)
    return candidates.join(lookup_df, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def sparse_join(df: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Inner-join a materialized table that matches few rows, shuffling only candidate matches."""
    candidates, lookup_df = prepare_sparse_join(df, lookup_df, keys)
    return lookup_df.join(candidates, keys)


def prepare_sparse_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a ``sparse_join`` for the caller to join later.

    A lookup table with many rows is not broadcast, however well it compresses. A Bloom filter on
    its keys is broadcast instead, dropping most unmatched rows before the shuffle.
    """
    count = lookup_df.count()
    # Equal values of different types have different hashes.
    if (
        count < MIN_SIFTED_KEYS
        or df.select(keys).dtypes != lookup_df.select(keys).dtypes
    ):
        return df, lookup_df
    candidates, _ = _split_by_bloom_filter(df, lookup_df, keys, count)
    return candidates, lookup_df.hint("merge")


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the ``count`` lookup rows."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(
        f"pmod({hash_sql} >> 18, {min(count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)})"
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int(({hash_sql} >> {n}) & 63))" for n in (0, 6, 12))
    )
    bloom_filter = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.select(*df.columns), unmatched.select(*df.columns)
