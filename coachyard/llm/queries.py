"""Queries that apply the corpus operators to a folder of Parquet tables with default parameters.

The folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Each query processes its entire table.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.llm.bpe import Tokenizer, encode_documents
from coachyard.llm.exact_dedup import find_exact_duplicates
from coachyard.llm.html_extraction import extract_main_text
from coachyard.llm.lm_scoring import fit_language_model, score_texts
from coachyard.llm.mixing import Mixture
from coachyard.llm.search import top_k
from coachyard.llm.sharding import assign_shards, stored_size
from coachyard.llm.simhash import find_near_duplicates
from coachyard.llm.tables import broadcast_if_small, read_table, text_or_empty
from coachyard.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from coachyard.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
NUM_SHARDS = 8
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Training skips ``held_out`` labels."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_default_toxicity_model(spark, folder)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, contiguous by id.

    ``law`` names the balancing metric. Adding a shard moves every byte-based boundary, so
    ``grown_shard`` is always null.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
    )
    sharded = assign_shards(docs, NUM_SHARDS, F.col("size"), ["doc_id", "text_crc32"])
    return sharded.selectExpr(
        *docs.columns, "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models fit on all but ``held_out`` rows."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBOURS
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    tokenizer = load_default_tokenizer(spark, tokenizer_folder)
    return encode_documents(docs, tokenizer, digests=True).drop("token_ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the default mixture, and its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixture = build_default_mixture(docs)
    sources = mixture.sources().withColumnRenamed("source", "name")
    sources = broadcast_if_small(sources, F.octet_length("name") + 32)
    decisions = mixture.decisions().join(
        sources, F.col("source").eqNullSafe(F.col("name"))
    )
    return decisions.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(taken_for) AS taken",
        "source",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id among its near duplicates."""
    duplicates = find_near_duplicates(read_table(spark, folder, "documents"))
    return duplicates.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def fit_default_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train on the folder's labelled documents, holding out a fifth for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def load_default_tokenizer(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer. The folder defaults to the ``TOKENIZER_DIR`` env var."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return Tokenizer.load(spark, os.path.join(tokenizer_folder, VOCABULARY_FILE))


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture targeting the input's word count, cycling weights over the sorted sources."""
    return Mixture(docs, SOURCE_WEIGHTS)


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
