"""Corpus pipeline tests. The corpus, including its toxic terms and duplicates, is synthetic."""

from collections import Counter

import corpus_pipeline
from coachyard.llm.queries import load_default_tokenizer
from coachyard.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_text,
    table,
    with_clashing_columns,
    write_tables,
)
from tests.support import collect_sorted

LONG_TEXT = generate_text(999, 50_000)
CLEAN_ROWS = [(n, generate_text(n), "abc"[n % 3]) for n in range(150)]
TOXIC_ROWS = [
    (n, f"zorblat {generate_text(n)} snarg grümpf", "a") for n in range(150, 200)
]
EDGE_CASE_ROWS = [
    (200, generate_text(1).upper(), "b"),
    (201, LONG_TEXT, "c"),
    (202, f"{LONG_TEXT} and more", "c"),
    (203, None, None),
    (204, "", None),
    (None, generate_text(500), None),
    CLEAN_ROWS[2],
]


def write_test_corpus(folder, rows: list[tuple]) -> str:
    labels = [(n, int(n >= 150)) for n in range(200)]
    return write_tables(
        folder,
        documents=table(DOCUMENTS_SCHEMA, rows),
        labels=table(LABELS_SCHEMA, labels),
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    folder = write_test_corpus(tmp_path, CLEAN_ROWS + TOXIC_ROWS + EDGE_CASE_ROWS)
    docs_df = source_df = with_clashing_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    id_counts = [Counter(n for (n,) in collect_sorted(source_df, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        id_counts.append(Counter(n for (n,) in collect_sorted(docs_df, "doc_id")))
    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = id_counts

    assert raw - non_toxic == Counter(range(150, 200))
    assert non_toxic - exact_deduped == Counter([1, 2, 203])
    assert exact_deduped - near_deduped == Counter([202])
    assert mixed == {n: 1 if n in (*range(2, 150, 3), 201) else 3 for n in mixed}
    assert near_deduped.keys() - mixed.keys() <= {*range(2, 150, 3), 201, 204}
    assert encoded == mixed


def test_output_tokens_decode_to_source_texts(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_test_corpus(tmp_path, CLEAN_ROWS + TOXIC_ROWS)
    )
    decoded = collect_sorted(
        result_df.select("doc_id", load_default_tokenizer(spark).decode("token_ids"))
    )
    assert abs(len(decoded) - len(CLEAN_ROWS)) <= 1
    assert set(decoded) <= {(n, text.encode()) for n, text, _ in CLEAN_ROWS}


def test_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_test_corpus(tmp_path, []))
    assert result_df.columns == [
        "doc_id",
        "token_ids",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ]
    assert result_df.isEmpty()
