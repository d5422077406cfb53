"""Column expressions and query plan helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased.

    Returns an empty string if the URL has no ``://``.
    """
    return lower_ascii(F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def unpack_struct(df: DataFrame, struct_column: str, *extra_columns: str) -> DataFrame:
    """Select the struct's fields followed by ``extra_columns``, which replace same-named fields.

    Operators pack the input row into a struct to avoid name collisions with their own columns.
    """
    names = [
        name
        for name in df.schema[struct_column].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col(struct_column)[name].alias(name) for name in names), *extra_columns
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition only if the input has too few partitions to keep the cluster busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism // 2
        else df.repartition(parallelism)
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Hint a broadcast join if a materialized table is small enough, otherwise a sort-merge join.

    With a sort-merge join, adaptive query execution splits any skewed keys on the other side.
    """
    total_bytes = df.agg(F.sum(F.lit(row_bytes).cast("long"))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")
