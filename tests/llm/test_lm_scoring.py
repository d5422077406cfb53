import math
import random
import zlib
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest

from coachyard.catalog import load_sql
from coachyard.llm import lm_scoring, maxent, queries
from coachyard.llm.lm_scoring import fit_language_model, score_texts
from tests.llm.support import (
    documents,
    generate_text,
    query_tables,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_folder, collect_sorted


def generate_patterned_text(seed: int) -> str:
    """Generate three-word phrases whose first word determines the third, regardless of the second."""
    rng = random.Random(seed)
    pairs = rng.choices([("either", "or"), ("neither", "nor"), ("both", "and")], k=10)
    return " ".join(f"{a} {generate_text(rng.random(), 1)} {b}" for a, b in pairs)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, [(n, generate_patterned_text(n)) for n in range(20_000)])
    return fit_language_model(docs_df, frequent_words=400, width=8)


def test_sample_matches_sql_and_model_beats_unigram_on_held_out_texts(spark):
    docs = read_sample_table("documents")
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    expected = query_tables(load_sql("unigram_scores"), documents=docs, folds=folds)
    scored_df = queries.language_model_scores(spark, sample_folder("sf0.01"))
    assert_same_rows(scored_df.drop("score"), expected)
    gain_df = scored_df.filter("held_out").selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    )
    assert gain_df.first()[0] > 0.05


def test_rare_word_join_gives_exact_counts(spark):
    docs = read_sample_table("documents", "sf0.001")
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": [False] * len(docs)})
    expected = query_tables(load_sql("unigram_scores"), documents=docs, folds=folds)
    docs_df = spark.createDataFrame(docs)
    small_lexicon_model = fit_language_model(docs_df, frequent_words=50)
    assert 0 < len(small_lexicon_model.lexicon.words) <= 50
    scored_df = score_texts(docs_df, small_lexicon_model).drop("score")
    assert_same_rows(scored_df, expected.select(scored_df.columns))


@pytest.mark.parametrize("history", ["", "either", "both bade", "never seen before"])
def test_next_token_probabilities_sum_to_one(model, history):
    counts = dict(collect_sorted(model.vocabulary)) | {"unknown": 0}
    tokens = maxent.tokenize(
        pa.array([f"{history} {word}" for word in counts]), model.lexicon
    )
    gains = maxent.HierarchicalSoftmax(model.lexicon, model.weights).log_gains(
        tokens.ids
    )
    positions = tokens.counts.cumsum() - tokens.counts + len(history.split())
    total = sum(
        (count + 1) * math.exp(gain)
        for count, gain in zip(counts.values(), gains[positions])
    )
    assert total / (model.tokens + model.types + 1) == pytest.approx(1, abs=1e-5)


def test_score_depends_on_word_order_and_skip_grams(spark, model):
    texts = [
        "either bade or both fika and",
        "either bade and both fika or",
        "or and bade fika both either",
    ]
    rows = collect_sorted(score_texts(documents(spark, list(enumerate(texts))), model))
    correct_score, mismatched_score, scrambled_score = (row[-1] for row in rows)
    assert correct_score > mismatched_score + 1 > scrambled_score + 1
    assert [row[-2] for row in rows] == pytest.approx([rows[0][-2]] * 3)


def compute_score_margins(
    spark, phrases: list[str], negatives: list[str], **fit_kwargs
) -> list[float]:
    """Return each training phrase's score margin over its negative example.

    The training corpus also contains 5,000 synthetic filler words of higher frequency.
    """
    filler_words = [f"w{n}" for n in range(5000)]
    texts = [
        " ".join(random.Random(n).sample(filler_words, len(filler_words)))
        for n in range(90)
    ]
    texts = [f"{text} {phrase}" for text, phrase in zip(texts, cycle(phrases))]
    fitted_model = fit_language_model(
        documents(spark, list(enumerate(texts))), **fit_kwargs
    )
    eval_df = documents(spark, list(enumerate([*phrases, *negatives])))
    gains = [
        score - base_score
        for *_, base_score, score in collect_sorted(score_texts(eval_df, fitted_model))
    ]
    return [
        positive - negative for positive, negative in zip(gains, gains[len(phrases) :])
    ]


def test_context_distinguishes_infrequent_words_with_same_suffix(spark):
    assert (
        min(
            compute_score_margins(
                spark, ["w1 baker", "w2 maker"], ["w1 maker", "w2 baker"]
            )
        )
        > 0.02
    )


def test_infrequent_words_with_same_suffix_are_distinct_histories():
    word_counts = pa.table(
        {"word": [f"w{n}er" for n in range(6000)], "count": range(6000, 0, -1)}
    )
    lexicon = maxent.build_lexicon(word_counts, [], width=24)
    softmax = maxent.HierarchicalSoftmax(lexicon, np.zeros((2**15, 24), np.float32))
    positive_ids, negative_ids = (
        maxent.tokenize(pa.array([f"w4999er {a}", f"w5999er {b}"]), lexicon).ids
        for a, b in [("w1er", "w2er"), ("w2er", "w1er")]
    )
    for _ in range(100):
        softmax.learn(positive_ids, 0.1)
    assert all(
        (softmax.log_gains(positive_ids) > softmax.log_gains(negative_ids) + 1)[1::3]
    )


@pytest.mark.parametrize("width", [7, 8])
def test_batch_update_is_independent_of_text_order(width):
    lexicon = maxent.build_lexicon(
        pa.table({"word": list("abc"), "count": [5] * 3}), [], width
    )

    def fit_weights(*texts: str) -> np.ndarray:
        softmax = maxent.HierarchicalSoftmax(
            lexicon, np.zeros((2**15, width), np.float32)
        )
        softmax.learn(maxent.tokenize(pa.array(texts), lexicon).ids, 0.1)
        return softmax.weights

    assert fit_weights("a b", "a c").any()
    assert np.allclose(fit_weights("a b", "a c"), fit_weights("a c", "a b"), atol=1e-6)


@pytest.mark.parametrize("bits", [1, 12, 18, 40])
def test_gradients_are_summed_once_per_shared_row(bits):
    rng = np.random.default_rng(bits)
    rows = -rng.zipf(1.3, (7, 2048)) % 2**bits
    gradients = rng.normal(size=(2048, 5))
    shared_rows, shared_counts, positions = maxent._find_shared_rows(rows, bits)
    unique_rows, counts = np.unique(rows, return_counts=True)
    assert [*zip(shared_rows, shared_counts)] == [
        *zip(unique_rows[counts > 1], counts[counts > 1])
    ]
    totals = np.ones((len(shared_rows), 5))
    maxent._add_segment_sums(
        totals, gradients[positions % len(gradients)], shared_counts
    )
    assert np.allclose(
        totals, [1 + (rows == row).sum(axis=0) @ gradients for row in shared_rows]
    )


def build_uniform_lexicon(num_words: int, width: int) -> maxent.Lexicon:
    word_counts = pa.table(
        {"word": [f"w{n}" for n in range(num_words)], "count": [5] * num_words}
    )
    return maxent.build_lexicon(word_counts, [], width)


def make_softmax_spy(
    num_words: int, reads: list[np.ndarray]
) -> maxent.HierarchicalSoftmax:
    """Return an untrained model that records the row indices of every weight read in `reads`."""

    class RecordingArray(np.ndarray):
        def take(self, rows, *args, **kwargs):
            reads.append(rows.copy())
            return np.asarray(self).take(rows, *args, **kwargs)

    return maxent.HierarchicalSoftmax(
        build_uniform_lexicon(num_words, 8),
        np.zeros((2**15, 8), np.float32).view(RecordingArray),
    )


def test_training_reads_weights_one_feature_at_a_time():
    reads = []
    ids = np.random.default_rng(1).integers(2, 10, 3 * maxent.BATCH_TOKENS)
    make_softmax_spy(8, reads).learn(ids, 0.1)
    assert max(rows.size for rows in reads) == maxent.BATCH_TOKENS


def test_weight_update_reads_each_shared_row_once():
    reads = []
    ids = np.full(maxent.BATCH_TOKENS, maxent.FIRST_WORD)
    softmax = make_softmax_spy(8, reads)
    softmax.learn(ids, 0.1)
    forward_pass_reads = (
        len([*softmax._levels(ids[:1])]) * maxent.NUM_FEATURES * len(ids)
    )
    assert (
        sum(rows.size for rows in reads) - forward_pass_reads
        == softmax.weights.any(axis=1).sum()
    )


def test_rare_word_base_probabilities_match_smoothed_counts():
    frequent_counts = pa.table({"word": list("abc"), "count": [90, 70, 50]})
    lexicon = maxent.build_lexicon(
        frequent_counts, [(1, 1003), (2, 301), (3, 2), (7, 95)], width=4
    )
    ids = np.array([maxent.END, *range(maxent.FIRST_WORD, lexicon.bounds[-1])])
    probabilities = np.ones(len(ids))
    smoothed_counts = lexicon.counts_of(ids) + 1
    for level in maxent.HierarchicalSoftmax(
        lexicon, np.zeros((2, 4), np.float32)
    )._levels(ids):
        probabilities *= np.where(
            level.classes < 0, 1, level.base[level.classes, level.parts]
        )
    assert probabilities == pytest.approx(
        smoothed_counts / smoothed_counts.sum(), rel=1e-6
    )


def test_scoring_groups_weight_reads_by_class():
    reads = []
    ids = np.random.default_rng(1).integers(2, 10, 64 * maxent.BATCH_TOKENS)
    make_softmax_spy(8, reads).log_gains(ids)
    # The root class contains all words, so every batch reads its rows. Deeper classes contain few.
    _, read_counts = np.unique(
        np.concatenate([np.unique(rows) for rows in reads]), return_counts=True
    )
    assert np.quantile(read_counts, 0.25) <= 32


@pytest.mark.parametrize("width", [7, 8])
def test_weight_update_adds_damped_gradient_sum_to_each_row(width):
    lexicon = build_uniform_lexicon(500, width)
    rng = np.random.default_rng(width)
    ids = rng.zipf(1.2, maxent.BATCH_TOKENS) % lexicon.unknown
    expected = rng.normal(0, 0.1, (2**15, width))
    softmax = maxent.HierarchicalSoftmax(lexicon, expected.astype(np.float32))
    unique_ids, inverse_indices = np.unique(ids, return_inverse=True)
    levels = list(softmax._levels(unique_ids))
    features = maxent._hash_features(
        softmax._histories(ids, inverse_indices, levels), np.arange(len(ids))
    )
    for _, rows, (base, classes), outcomes in softmax._batches(
        levels, features, inverse_indices, [0]
    ):
        unnormalized_probs = np.exp(expected[rows].sum(axis=0)) * base[classes]
        gradients = -unnormalized_probs / unnormalized_probs.sum(axis=1, keepdims=True)
        gradients.flat[outcomes] += 1
        learning_rates = 0.1 / (1 + 0.1 * (np.bincount(rows.ravel())[rows] - 1))
        np.add.at(expected, rows, learning_rates[..., None] * gradients)
    softmax.learn(ids, 0.1)
    assert np.allclose(softmax.weights, expected, atol=1e-5)


def test_individual_scores_match_batched_scores_across_blocks():
    lexicon = build_uniform_lexicon(500, 8)
    rng = np.random.default_rng(1)
    softmax = maxent.HierarchicalSoftmax(
        lexicon, rng.normal(size=(2**15, 8)).astype(np.float32)
    )
    sizes = [0, 1, 2, maxent.BLOCK_TOKENS, 0, 3, 5000]
    texts = [
        np.append(rng.integers(2, lexicon.unknown, size), maxent.END) for size in sizes
    ]
    individual_gains = np.concatenate([softmax.log_gains(text) for text in texts])
    assert np.allclose(softmax.log_gains(np.concatenate(texts)), individual_gains)


def test_words_outside_lexicon_are_distinct_outcomes_and_histories(spark):
    phrases = ["baker taker", "maker waker"]
    negatives = ["baker waker", "maker taker"]
    assert (
        min(compute_score_margins(spark, phrases, negatives, frequent_words=5001))
        > 0.02
    )


def test_probabilities_sum_to_one_with_individual_rare_word_ids(model):
    lexicon = model.lexicon
    rare_ids = dict(collect_sorted(model.rare_ids))
    counts = dict(collect_sorted(model.vocabulary))
    assert lexicon.counts_of(np.array([*rare_ids.values()])).tolist() == [
        counts[w] for w in rare_ids
    ]
    ids = np.array(
        [maxent.END, *range(maxent.FIRST_WORD, lexicon.unknown + 1), *rare_ids.values()]
    )
    either_id, end_id = maxent.tokenize(pa.array(["either"]), lexicon).ids
    texts = np.array([(either_id, token_id, end_id) for token_id in ids]).ravel()
    gains = maxent.HierarchicalSoftmax(lexicon, model.weights).log_gains(texts)[1::3]
    total = (lexicon.counts_of(ids) + 1) @ np.exp(gains)
    assert total / (model.tokens + model.types + 1) == pytest.approx(1, abs=1e-5)


def test_rare_words_are_encoded_without_explode(spark, model):
    rare_ids = dict(collect_sorted(model.rare_ids))
    texts_df = documents(
        spark, [(1, " ".join([*rare_ids, "unseen", *rare_ids]))]
    ).select("text")
    encoded_df = lm_scoring._encoded(texts_df, model.lexicon, model.rare_ids)
    assert "Generate" not in encoded_df._jdf.queryExecution().executedPlan().toString()
    ids, _ = lm_scoring._unpack_token_ids(
        *encoded_df.toArrow().combine_chunks().to_batches()
    )
    assert ids.tolist() == [
        *rare_ids.values(),
        model.lexicon.unknown,
        *rare_ids.values(),
        maxent.END,
    ]


def test_edge_case_rows(spark):
    training_rows = [
        (1, "A b"),
        (1, "A b"),
        (None, " a\t\vÉ\u00a0x\n"),
        (2, None),
        (3, ""),
    ]
    fitted_model = fit_language_model(
        with_clashing_columns(documents(spark, training_rows))
    )
    assert (fitted_model.tokens, fitted_model.types) == (11, 4)
    docs_df = documents(spark, [*training_rows, (4, "é\u00a0x"), (5, "b " * 500_000)])
    rows = collect_sorted(score_texts(with_clashing_columns(docs_df), fitted_model))
    logp_a, logp_b, logp_non_ascii, logp_end, logp_unknown = (
        math.log10(count / 16) for count in (4, 3, 2, 6, 1)
    )
    assert [row[:4] for row in rows] == [
        (None, 3, 3, pytest.approx(logp_a + logp_non_ascii + logp_end)),
        (1, 3, 3, pytest.approx(logp_a + logp_b + logp_end)),
        (1, 3, 3, pytest.approx(logp_a + logp_b + logp_end)),
        (2, 1, 1, pytest.approx(logp_end)),
        (3, 1, 1, pytest.approx(logp_end)),
        (4, 2, 1, pytest.approx(logp_unknown + logp_end)),
        (5, 500_001, 500_001, pytest.approx(500_000 * logp_b + logp_end)),
    ]
    assert all(-math.inf < row[4] < 0 for row in rows)


def test_empty_input(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert collect_sorted(score_texts(documents(spark, [(1, "a b")]), empty_model)) == [
        (1, 3, 0, 0, 0)
    ]
    assert score_texts(documents(spark, []), empty_model).isEmpty()
