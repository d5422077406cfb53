import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coachyard.catalog import load_sql
from coachyard.llm import queries
from coachyard.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.support import (
    documents,
    generate_text,
    query_tables,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_folder, collect_sorted


def test_shards_match_sql_on_sample_data_across_many_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    docs = read_sample_table("documents")
    actual = queries.document_shards(spark, sample_folder("sf0.01")).toArrow()
    expected = query_tables(load_sql("shard_places"), documents=docs)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert collect_sorted(actual, "doc_id", "text_crc32", "law", "grown_shard") == [
        (n, zlib.crc32(text.encode()), "bytes", None)
        for n, text in collect_sorted(docs, "doc_id", "text")
    ]


def test_edge_case_rows(spark):
    rows = [(None, "abc"), (1, None), (2, ""), (3, "x"), (3, "x"), (3, "x"), (4, "é€")]
    docs_df = with_clashing_columns(documents(spark, rows))
    sharded_df = assign_shards(docs_df, 3, stored_size("text"), ["doc_id"])
    assert sorted(sharded_df.columns) == sorted([*docs_df.columns, "slot"])
    assert collect_sorted(sharded_df, "shard", "slot", "doc_id", "size", "start") == [
        (0, 0, None, 4, "my start"),
        (0, 1, 1, 1, "my start"),
        (0, 2, 2, 1, "my start"),
        (1, 0, 3, 2, "my start"),
        (1, 1, 3, 2, "my start"),
        (1, 2, 3, 2, "my start"),
        (2, 0, 4, 6, "my start"),
    ]


def test_oversized_document_leaves_adjacent_shards_empty(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b" * 3_000_000), (3, "c")])
    sharded_df = assign_shards(docs_df, 5, stored_size("text"), ["doc_id"])
    assert collect_sorted(sharded_df, "doc_id", "shard", "slot") == [
        (1, 0, 0),
        (2, 2, 0),
        (3, 4, 0),
    ]


def test_petabyte_sizes_do_not_overflow(spark):
    sharded_df = assign_shards(spark.range(4), 100_000, F.lit(10**15), ["id"])
    assert collect_sorted(sharded_df, "shard") == [
        (12_500,),
        (37_500,),
        (62_500,),
        (87_500,),
    ]


def test_empty_input(spark):
    assert assign_shards(
        documents(spark, []), 8, stored_size("text"), ["doc_id"]
    ).isEmpty()


def test_written_shards_are_balanced_and_round_trip(spark, tmp_path):
    rows = [(n, generate_text(n, n % 40)) for n in range(500)]
    write_shards(documents(spark, rows[::-1]), str(tmp_path / "shards"), 4)
    shards = [pq.read_table(tmp_path / "shards" / f"shard={n}") for n in range(4)]
    assert [
        row[1:]
        for shard in shards
        for row in collect_sorted(shard, "slot", "doc_id", "text")
    ] == rows
    sizes_by_shard = [shard["size"].to_numpy() for shard in shards]
    target_size = sum(map(sum, sizes_by_shard)) / 4
    assert all(
        abs(sum(sizes) - target_size) <= max(map(max, sizes_by_shard))
        for sizes in sizes_by_shard
    )
