"""Mix possibly overlapping sources according to target weights.

1. Word counts are aggregated by membership pattern, the set of sources that a document belongs to.
2. A source with no overlap fills its quota from its own pattern. For the others, a min-cost flow
   allocates each pattern's words to the quotas while minimising repetition (``quotas.py``).
3. Each pattern's documents are ordered by a seeded hash (``draw``), and every flow is assigned the
   next segment of their words, wrapping around at the end. Global prefix sums convert the segments
   into hash ranges, so a document's own hash determines how often it is sampled. No text is
   shuffled, and the hash spreads a skewed source across all tasks.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coachyard.llm.prefix_sums import with_prefix_sums
from coachyard.llm.quotas import Pattern, Source, allocate_words
from coachyard.llm.tables import (
    WORD_PATTERN,
    broadcast_if_small,
    unpack_struct,
    word_count,
)
from coachyard.sources.scratch import drop_materialized, materialize, materialized

SEGMENT_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "source": pa.string(),
        "lap": pa.int64(),
        "begin": pa.int64(),
        "end": pa.int64(),
    }
)
WEIGHT_SCHEMA = pa.schema({"name": pa.string(), "weight": pa.float64()})

type NamedWeights = Mapping[Source, float]
type Weights = NamedWeights | Sequence[float] | Callable[[list[Source]], NamedWeights]


class Mixture:
    """A sampling plan that sets how often each document is sampled, and for which of its sources.

    ``source_column`` holds one source or an array of them. Null is treated as a regular source; a
    null or empty array means no source. ``weights`` is a mapping, a sequence that is cycled over
    the sources in code-point order (nulls last), or a function that builds a mapping from the list
    of all sources in that order. The word budget is ``share`` times the total word count, and no
    document is sampled more than ``max_repeats`` times.

    Each allocation is accurate to within one document, so a very long document can make a small
    source miss its target by that much. Null and empty texts have no words and are never sampled.
    Rows with the same id and text, including null ids, are counted individually but sampled
    together. The result depends on the seed, not on the partitioning. Empty input yields no rows.
    Only the totals of overlapping sources are collected to the driver. The number of patterns is
    unlimited unless ``max_patterns`` is set.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_repeats: int = 3,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
        max_patterns: int | None = None,
    ) -> None:
        self._rows = docs.select(
            F.struct("*").alias("row"),
            _membership_pattern(docs, source_column).alias("pattern"),
            F.xxhash64(F.lit(seed), id_column, text_column).alias("draw"),
            word_count(text_column).alias("size"),
            F.col(text_column).rlike(WORD_PATTERN).alias("has_words"),
        )
        draws = materialize(self._rows.select("pattern", "draw", "size"))
        totals = materialize(draws.groupBy("pattern").agg(F.sum("size").alias("size")))
        if max_patterns is not None and totals.count() > max_patterns:
            raise ValueError(
                f"over {max_patterns} combinations of sources; raise max_patterns"
            )
        self._sources = _with_targets(totals, weights, share, max_repeats)
        quotas = self._sources.withColumn("quota", F.bround("target").cast("long"))
        segments = _allocate_exclusive_segments(quotas).union(
            _allocate_shared_segments(totals, quotas, max_repeats)
        )
        self._ranges = _compute_sampling_ranges(draws, segments)
        drop_materialized(draws, totals)

    @property
    def targets(self) -> dict[Source, float]:
        """The target word count of each source, collected to the driver."""
        return dict(self._sources.select("source", "target").collect())

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``source_size`` and ``target``, both in words."""
        return self._sources.selectExpr("source", "size AS source_size", "target")

    def decisions(self) -> DataFrame:
        """Return every row with its ``size`` and ``taken_for``, the source of each sampled copy.

        Input columns with those two names are overwritten.
        """
        return unpack_struct(self._decided(), "row", "size", "taken_for")

    def documents(self) -> DataFrame:
        """Return the mixed dataset: one row per sampled copy, with all input columns unchanged."""
        return self._decided().select("row", F.explode("taken_for")).select("row.*")

    def _decided(self) -> DataFrame:
        row_bytes = (F.octet_length("pattern") + 48) * (F.size("ranges") + 1)
        joined = self._rows.join(
            broadcast_if_small(self._ranges, row_bytes), "pattern", "left"
        )
        matching_ranges = (
            "filter(ranges, r -> has_words AND draw BETWEEN r.lowest AND r.highest)"
        )
        return joined.withColumn(
            "taken_for", F.expr(f"coalesce({matching_ranges}.source, array())")
        )


def _membership_pattern(docs: DataFrame, source_column: str) -> Column:
    if not isinstance(docs.schema[source_column].dataType, ArrayType):
        return F.to_json(F.array(F.col(source_column).cast("string")))
    sources = F.coalesce(F.col(source_column).cast("array<string>"), F.array())
    return F.to_json(F.sort_array(F.array_distinct(sources)))


def _explode_sources(totals: DataFrame) -> DataFrame:
    """Explode each pattern to one row per ``source``, flagging multi-source patterns ``shared``."""
    sources = F.from_json("pattern", "array<string>")
    is_shared = (F.size(sources) > 1).alias("shared")
    return totals.select(
        "pattern", "size", is_shared, F.explode(sources).alias("source")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    sort_key = F.asc_nulls_last("source")
    if isinstance(weights, Sequence):
        ranked, _ = with_prefix_sums(sources, [sort_key])
        weight_array = F.lit([float(weight) for weight in weights])
        return ranked.withColumn(
            "weight", weight_array[(F.col("position") % len(weights)).cast("int")]
        )
    if callable(weights):
        weights = weights(
            [name for (name,) in sources.select("source").sort(sort_key).collect()]
        )
    lookup = pa.table(
        [list(weights), list(map(float, weights.values()))], schema=WEIGHT_SCHEMA
    )
    lookup = sources.sparkSession.createDataFrame(lookup)
    weighted = sources.join(lookup, F.col("source").eqNullSafe(F.col("name")), "left")
    return weighted.withColumn("weight", F.expr("greatest(nanvl(weight, 0D), 0D)"))


@materialized
def _with_targets(
    totals: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's limit."""
    sources = _explode_sources(totals).groupBy("source")
    sources = sources.agg(
        F.sum("size").alias("size"),
        F.max("shared").alias("shared"),
        F.min("pattern").alias("pattern"),
    )
    sources = _with_weights(sources, weights)
    budget = float(share * (totals.agg(F.sum("size")).first()[0] or 0))
    weight = F.col("weight")
    limit = max_repeats * F.col("size")

    # Solve for words per unit of weight by Newton's method; each pass caps all saturated sources.
    words_per_weight = 0.0
    while True:
        is_capped = F.try_divide(limit, weight) <= words_per_weight
        sums = sources.agg(
            F.sum(F.when(is_capped, limit)), F.sum(F.when(~is_capped, weight))
        ).first()
        remaining = budget - (sums[0] or 0)
        uncapped_weight = sums[1]
        if not uncapped_weight or remaining / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining / uncapped_weight
    target = (
        F.least(limit, weight * remaining / uncapped_weight)
        if uncapped_weight
        else limit
    )
    target = F.when(weight > 0, target).otherwise(0.0)
    return sources.select("source", "size", "shared", "pattern", target.alias("target"))


def _allocate_exclusive_segments(quotas: DataFrame) -> DataFrame:
    """Fill each non-overlapping source's quota with one segment per pass over its own pattern."""
    exclusive = quotas.filter("NOT shared AND quota > 0")
    passes = exclusive.withColumn(
        "lap", F.expr("explode(sequence(0L, (quota - 1) div size))")
    )
    end_expr = "least(size, quota - lap * size) AS `end`"
    return passes.selectExpr("pattern", "source", "lap", "0L AS `begin`", end_expr)


def _allocate_shared_segments(
    totals: DataFrame, quotas: DataFrame, max_repeats: int
) -> DataFrame:
    """Allocate segments to overlapping sources with a min-cost flow over all of their patterns."""
    overlapping = quotas.filter("shared").selectExpr("source AS name", "quota")
    patterns = _explode_sources(totals).join(
        overlapping, F.col("source").eqNullSafe(F.col("name"))
    )
    patterns = sorted(patterns.select("pattern", "size").distinct().collect())
    pattern_keys = {tuple(json.loads(key)): key for key, _ in patterns}
    sizes = {tuple(json.loads(key)): size for key, size in patterns}
    source_quotas = dict(
        sorted(overlapping.collect(), key=lambda row: (row.name is None, row.name))
    )
    segments = _flow_to_segments(
        allocate_words(sizes, source_quotas, max_repeats), sizes, pattern_keys
    )
    return totals.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(segments), SEGMENT_SCHEMA)
    )


def _flow_to_segments(
    flow: Mapping[Pattern, Mapping[Source, int]],
    sizes: Mapping[Pattern, int],
    pattern_keys: Mapping[Pattern, str],
) -> Iterator[dict]:
    """Convert each pattern's flows to consecutive segments of word offsets, wrapping at the end."""
    for pattern, size in sizes.items():
        offset = 0
        for source, remaining in flow[pattern].items():
            while remaining:
                pass_index, begin = divmod(offset, size)
                length = min(remaining, size - begin)
                segment = (
                    pattern_keys[pattern],
                    source,
                    pass_index,
                    begin,
                    begin + length,
                )
                yield dict(zip(SEGMENT_SCHEMA.names, segment))
                remaining = remaining - length
                offset = offset + length


@materialized
def _compute_sampling_ranges(draws: DataFrame, stretches: DataFrame) -> DataFrame:
    """Return, per pattern, the hash range of the documents whose midpoint is in each segment."""
    draw_sizes = (
        draws.filter("size > 0")
        .groupBy("pattern", "draw")
        .agg(F.sum("size").alias("size"))
    )
    draw_offsets, _ = with_prefix_sums(draw_sizes, ["pattern", "draw"])
    pattern_offsets = draw_offsets.groupBy("pattern").agg(F.min("start").alias("base"))
    stretches = materialize(stretches.join(pattern_offsets, "pattern"))
    stretches = broadcast_if_small(stretches, 2 * F.octet_length("pattern") + 48)
    midpoint = F.expr("start - base + size div 2")
    sampled = draw_offsets.join(stretches, "pattern").filter(
        (midpoint >= F.col("begin")) & (midpoint < F.col("end"))
    )
    ranges = sampled.groupBy("pattern", "source", "lap").agg(
        F.min("draw").alias("lowest"), F.max("draw").alias("highest")
    )
    sorted_ranges = F.sort_array(
        F.collect_list(F.struct("lap", "lowest", "highest", "source"))
    )
    return ranges.groupBy("pattern").agg(sorted_ranges.alias("ranges"))
