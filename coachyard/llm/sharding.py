"""Split rows into contiguous shards of near-equal size using global prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.llm.prefix_sums import with_prefix_sums
from coachyard.llm.tables import broadcast_if_small, text_or_empty, unpack_struct
from coachyard.sources.scratch import materialize, scratch_scope


def stored_size(text: Column | str) -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus one byte for the trailing separator."""
    return F.octet_length(text_or_empty(text)).cast("long") + 1


def assign_shards(
    df: DataFrame, shard_count: int, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``size``, a 0-based ``shard``, and a gapless 0-based ``slot`` within the shard.

    The cumulative size of the sorted rows is split into equal ranges, and each row is assigned to
    the range containing its midpoint. A shard therefore deviates from its target size by at most
    the largest row, and a row larger than a shard can leave adjacent shards empty. Nulls sort
    first, null or negative sizes count as 0, and tied or duplicate rows get consecutive positions.
    Existing columns with these three names are replaced. Empty input returns no rows.
    """
    if shard_count < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = [f"key{index}" for index in range(len(order_by))]
    size = F.greatest(size.cast("long"), F.lit(0))
    packed = df.select(F.struct("*"), size, *order_by).toDF("row", "size", *sort_keys)
    sharded, total_size = with_prefix_sums(packed, [*sort_keys, "size"])

    twice_midpoint = "cast(2 * start + size AS decimal(20, 0))"
    shard_sql = f"least({twice_midpoint} * {shard_count} div {2 * max(total_size, 1)}, {shard_count - 1})"
    sharded = sharded.withColumn("shard", F.expr(shard_sql).cast("int"))
    shard_starts = materialize(
        sharded.groupBy("shard").agg(F.min("position").alias("first"))
    )
    sharded = sharded.join(broadcast_if_small(shard_starts, 24), "shard")
    sharded = sharded.withColumn("slot", F.col("position") - F.col("first"))
    return unpack_struct(sharded, "row", "size", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    shard_count: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write documents in id order as Parquet to ``<path>/shard=<n>``. The path must not exist.

    Each shard is written by multiple tasks, so it does not need to fit on one machine.
    """
    with scratch_scope():
        order_by = [id_column, F.xxhash64(text_column)]
        sharded = assign_shards(docs, shard_count, stored_size(text_column), order_by)
        sharded.sortWithinPartitions("shard", "slot").write.parquet(
            path, partitionBy="shard"
        )
