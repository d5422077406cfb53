"""Toxicity model tests. The toxic terms and the surrounding text are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from coachyard.llm import crf, queries, toxicity
from coachyard.llm.toxicity import (
    score_texts,
    derive_token_tags,
    drop_toxic,
    fit_texts,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    LABELS_SCHEMA,
    documents,
    generate_text,
    read_sample_table,
    table,
    with_clashing_columns,
    write_tables,
)
from tests.support import collect_sorted

INSULTS = ["zorblat", "grümpf", "snarg", "wretchix"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


TEXTS = [insulting(n) if n % 4 == 0 else generate_text(n) for n in range(400)]
TOXIC_LABELS = [int(n % 4 == 0) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*enumerate(TEXTS), (400, None), (401, ""), (0, TEXTS[0]), (None, "x")]
    )
    labels = [
        *enumerate(TOXIC_LABELS),
        (400, 0),
        (401, None),
        (0, 0),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(table(LABELS_SCHEMA, labels))
    return fit_toxicity(with_clashing_columns(docs_df), with_clashing_columns(labels))


def test_marginals_match_brute_force_enumeration():
    weights = (
        np.random.default_rng(0).normal(0, 1, crf.TRANSITION + 1).astype(np.float32)
    )
    weights[crf.TRANSITION] = 1.5
    tokens = crf.tokenize(["a b c d e f g", "", "h", "i j k l"])
    token_marginals, pair_marginals = crf.compute_marginals(
        weights, tokens.slots, crf.text_start_mask(tokens.counts)
    )

    logits = weights[tokens.slots].sum(axis=0, dtype=float) + weights[crf.BIAS]
    for text_slice in (slice(0, 7), slice(7, 8), slice(8, 12)):
        tags = np.array(list(product((0, 1), repeat=len(logits[text_slice]))))
        toxic_pairs = tags[:, 1:] * tags[:, :-1]
        probs = np.exp(tags @ logits[text_slice] + 1.5 * toxic_pairs.sum(axis=1))
        probs /= probs.sum()
        assert token_marginals[text_slice] == pytest.approx(probs @ tags)
        assert pair_marginals[text_slice] == pytest.approx([0, *(probs @ toxic_pairs)])


def test_toxic_near_duplicates_do_not_cause_false_positive_spans():
    toxic_text = "quiet harbour lantern zorblat meadow violin snarg pebble orchard"
    texts = [*TEXTS, *(f"{toxic_text} {n}" for n in range(150))]
    fitted_model = fit_texts(texts, np.array([*TOXIC_LABELS, *[1] * 150]), 0.3)
    [result] = score_texts(fitted_model, [toxic_text]).to_pylist()
    assert [toxic_text[span["start"] : span["end"]] for span in result["spans"]] == [
        "zorblat",
        "snarg",
    ]


def test_token_tags_derived_from_document_labels_match_insults():
    tags = derive_token_tags(
        [crf.tokenize([text]).slots for text in TEXTS], np.array(TOXIC_LABELS)
    )
    assert [tag.tolist() for tag in tags] == [
        [w in INSULTS for w in t.split()] for t in TEXTS
    ]


def test_learns_phrases_from_annotated_spans():
    texts = [
        f"{generate_text(n, 20)} go eat gravel {generate_text(-n, 20)}"
        for n in range(60)
    ]
    spans = [[(text.index("go eat"), text.index("gravel") + 6)] for text in texts]
    fitted_model = fit_texts(
        texts + TEXTS[1::4], np.repeat([1, 0], [60, 100]), 0.3, spans + [[]] * 100
    )
    [result] = score_texts(fitted_model, ["bade, Go eat gravel! fika"]).to_pylist()
    assert [(span["start"], span["end"]) for span in result["spans"]] == [(6, 19)]


def test_span_offsets_match_insults(spark, model):
    text = "🚌 bade «GRÜMPF» fika hule snarg, mino"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert row.score > 0.5
    assert [text[span.start : span.end] for span in row.spans] == ["GRÜMPF", "snarg"]


def test_edge_case_rows(spark, model):
    long_text = generate_text(1, 200_000)
    toxic_text = " ".join(map(insulting, range(1000, 1010)))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, toxic_text),
        (4, toxic_text),
        (None, toxic_text),
        (5, long_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (6, f"{long_text} {toxic_text}")])
    )
    scores = collect_sorted(score_toxicity(docs_df, model), "doc_id", "score")
    assert scores[1:4] == [(1, 0), (2, 0), (3, 0)]
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [None, 4, 4, 6]
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_sorted(non_toxic_df, "doc_id", "score") == [
        (n, "my score") for n in (1, 2, 3, 5)
    ]


def test_empty_input(spark, model):
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_model_fitted_without_labels_scores_zero(spark):
    docs_df = documents(spark, [(1, TEXTS[0])])
    untrained_model = fit_toxicity(
        docs_df, spark.createDataFrame(table(LABELS_SCHEMA, []))
    )
    assert score_toxicity(docs_df, untrained_model).first().score == pytest.approx(
        0, abs=1e-9
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_texts", lambda texts, *args: (list(texts), *args)
    )
    docs_df = documents(spark, list(enumerate(TEXTS)))
    labels_df = spark.createDataFrame(
        table(LABELS_SCHEMA, list(enumerate(TOXIC_LABELS)))
    )
    _, sampled_labels, toxic_fraction = fit_toxicity(
        docs_df, labels_df, sample_documents=30
    )
    assert (np.bincount(sampled_labels).tolist(), toxic_fraction) == ([30, 30], 0.25)
    texts, _, _ = fit_toxicity(docs_df, labels_df, sample_chars=10_000)
    assert 19_000 < sum(map(len, texts)) <= 20_000


def test_held_out_precision_and_recall_without_label_leakage(spark, tmp_path):
    labels = read_sample_table("labels", "sf0.1")
    true_labels = dict(collect_sorted(labels, "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in true_labels.items()
    ]
    folder = write_tables(
        tmp_path,
        documents=read_sample_table("documents", "sf0.1"),
        labels=table(LABELS_SCHEMA, flipped_labels),
    )
    rows = collect_sorted(
        queries.toxicity_scores(spark, folder), "doc_id", "held_out", "predicted"
    )
    predictions = {
        doc_id: predicted
        for doc_id, held_out, predicted in rows
        if held_out and doc_id in true_labels
    }
    assert predictions.keys() == held_out_ids
    true_positives = sum(
        true_labels[doc_id] for doc_id, predicted in predictions.items() if predicted
    )
    assert true_positives / sum(predictions.values()) > 0.9
    assert true_positives / sum(true_labels[doc_id] for doc_id in predictions) > 0.9


def test_training_uses_every_text_in_large_sample():
    num_texts = 5_333
    slots = [np.full((crf.FEATURES_PER_TOKEN + 2, 1), n) for n in range(num_texts)]
    tags = [np.array([n % 2 == 0]) for n in range(num_texts)]
    assert np.count_nonzero(crf.train(slots, tags)[:num_texts]) == num_texts
