"""Global prefix sums over a DataFrame, without moving it to a single partition."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachyard.llm.batches import sizes_to_offsets
from coachyard.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add ``start``, the exclusive prefix sum of ``size``, and ``position``, the 0-based row index.

    Also returns the total size. Rows are range-partitioned, sorted and summed within each
    partition. The result is materialized so that executor loss can't shift partition boundaries,
    and one total per partition is collected to compute the partition offsets.
    """
    schema = StructType(list(df.schema)).add("start", "long").add("position", "long")
    local_sums = df.orderBy(*order_by).mapInArrow(_partition_prefix_sums, schema)
    local_sums = materialize(local_sums.withColumn("part", F.spark_partition_id()))

    totals = local_sums.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    partition_ids, sizes, counts = np.array(sorted(totals), np.int64).reshape(-1, 3).T
    offsets = pa.table(
        {
            "part": partition_ids,
            "sizes_before": sizes_to_offsets(sizes)[:-1],
            "before": sizes_to_offsets(counts)[:-1],
        }
    )
    joined = local_sums.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "part"
    )
    global_sums = [
        F.expr("start + sizes_before AS start"),
        F.expr("position + before AS position"),
    ]
    return joined.select(*df.columns, *global_sums), int(sizes.sum())


def _partition_prefix_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    start = position = 0
    for batch in batches:
        starts = start + sizes_to_offsets(batch["size"].to_numpy())
        positions = position + np.arange(len(batch) + 1)
        start, position = starts[-1], positions[-1]
        with_start = batch.append_column("start", pa.array(starts[:-1]))
        yield with_start.append_column("position", pa.array(positions[:-1]))
