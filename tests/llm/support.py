"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_folder

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = """id row part size start position count content rank identity fingerprint pattern
    draw score label host layout page query vector shard word found keep_id token_ids""".split()


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table, padding rows that are shorter than the schema with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(DOCUMENTS_SCHEMA, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CLASHING_NAMES})


def read_sample_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(Path(sample_folder(scale)) / f"{name}.parquet")


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def query_tables(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(sql))


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate a text of random two- or three-syllable words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((2, 3)))) for _ in range(num_words)
    )
