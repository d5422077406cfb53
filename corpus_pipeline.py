"""From raw documents to a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE OUTPUT

SOURCE contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output of
the previous one, and all but the last preserve the input columns, regardless of their names. Null
text is treated as empty, long text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from coachyard import build_session
from coachyard.llm.bpe import encode_documents
from coachyard.llm.exact_dedup import drop_exact_duplicates
from coachyard.llm.queries import (
    build_default_mixture,
    load_default_tokenizer,
    fit_default_toxicity_model,
)
from coachyard.llm.simhash import drop_near_duplicates
from coachyard.llm.tables import read_table
from coachyard.llm.toxicity import drop_toxic
from coachyard.sources.scratch import drop_materialized, materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.5 or more on a model fit to the labels in ``sf_dir``. Keep empty texts."""
    return drop_toxic(docs, fit_default_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster linked by SimHash Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the target source weights.

    Copies keep their ID. Null is treated as its own source, and texts with no words are dropped.
    """
    return build_default_mixture(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` for every row, including duplicates, with digests to verify the round trip."""
    return encode_documents(docs, load_default_tokenizer(spark), digests=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each result as Parquet to shared storage for the next stage to read."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialized(stage)(spark, docs, sf_dir)
        if previous_df is not source_df:
            drop_materialized(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)
