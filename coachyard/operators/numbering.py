"""Consecutive surrogate keys for new rows, without a global window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.sources.scratch import materialize

# monotonically_increasing_id() starts each partition at a multiple of this value.
ROWS_PER_PARTITION = 2**33


def assign_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], first_id: int
) -> DataFrame:
    """Assign consecutive IDs from ``first_id``, sorted by ``order_by``, which must be a unique key.

    Rows are numbered within each partition after a distributed sort. The result is materialized so
    that losing an executor can't change the IDs. Per-partition offsets then make them consecutive.
    """
    row_index = F.monotonically_increasing_id() % ROWS_PER_PARTITION
    indexed = df.orderBy(*order_by).withColumns(
        {"_part": F.spark_partition_id(), id_col: row_index}
    )
    indexed = materialize(indexed)
    if len(indexed.inputFiles()) <= 1:
        return indexed.withColumn(id_col, F.col(id_col) + first_id).drop("_part")

    offsets, next_id = [], first_id
    for partition_id, row_count in sorted(indexed.groupBy("_part").count().collect()):
        offsets += [f"{next_id}L"] * (partition_id + 1 - len(offsets))
        next_id += row_count
    offset_sql = f"get(array({', '.join(offsets)}), _part)"
    return indexed.withColumn(id_col, F.expr(f"{id_col} + {offset_sql}")).drop("_part")
