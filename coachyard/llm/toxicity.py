"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token-level tags. When only document-level labels are available, the tags are
derived by marking the words and stems that best explain each toxic document's label.
Forward-backward marginals give the toxic spans. Their per-document sum and maximum are calibrated
into a score using held-out documents.

Training uses a bounded sample. Scoring is a single scan over all texts and needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachyard.llm import crf
from coachyard.llm.batches import to_list_array, iter_text_chunks
from coachyard.llm.calibration import fit_logistic, sigmoid
from coachyard.llm.tables import ensure_min_partitions, text_or_empty
from coachyard.sources.scratch import materialize, scratch_scope

SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHARS = 12_000_000
NUM_FOLDS = 3
CHUNK_BYTES = 1 << 19
# Minimum number of toxic texts containing a cue, and its minimum lift over clean texts.
MIN_CUE_TEXTS, MIN_CUE_LIFT = 3, 8.0
# A token is tagged toxic if its attribution exceeds MIN_BLAME times the maximum in its text.
MIN_BLAME, BLAME_PASSES = 0.1, 4
PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)


class ToxicityModel(NamedTuple):
    """CRF weights, plus the calibration intercept and slopes that map marginals to a score."""

    weights: np.ndarray
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chars: int = SAMPLE_CHARS,
) -> ToxicityModel:
    """Fit a model to documents labeled 1 (toxic) or 0 in ``labels``, using only their text.

    For each label, up to ``sample_documents`` whole texts totaling at most ``sample_chars``
    characters are sampled by id hash. Null ids and labels are ignored, an id with both labels
    counts as toxic, and identical texts are deduplicated. Unless both classes are present, the
    model predicts the fraction of toxic labels, or 0 if there are none.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    labeled = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "id", "label"
    )
    labeled = (
        labeled.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    with scratch_scope():
        labeled = labeled.join(texts.select("id").distinct(), "id")
        labeled = materialize(labeled.withColumn("draw", F.xxhash64("id")))
        toxic_rate = labeled.agg(F.avg("label")).first()[0] or 0.0
        clean, toxic = (
            labeled.filter(F.col("label") == label)
            .orderBy("draw")
            .limit(sample_documents)
            for label in (0, 1)
        )
        candidates = texts.join(F.broadcast(clean.union(toxic)), "id")
        candidates = candidates.groupBy("label", "text").agg(
            F.min("draw").alias("draw")
        )
        # Sort oversized texts last so they only use the remaining character budget.
        is_oversized = F.length("text") > sample_chars // 20
        window = Window.partitionBy("label").orderBy(
            is_oversized, "draw", F.xxhash64("text")
        )
        candidates = candidates.withColumn(
            "chars", F.sum(F.length("text") + 1).over(window)
        )
        candidates = candidates.filter(F.col("chars") <= sample_chars)
        sample = materialize(candidates).orderBy("label", "chars")
        sample_labels = sample.select("label").toArrow()["label"].to_numpy()
        return fit_texts(
            (row.text for row in sample.toLocalIterator()), sample_labels, toxic_rate
        )


def fit_texts(
    texts: Iterable[str],
    labels: np.ndarray,
    toxic_rate: float,
    spans: Sequence[Sequence[tuple[int, int]]] | None = None,
) -> ToxicityModel:
    """Fit a model to local texts. ``spans`` gives each text's toxic offsets, if annotated."""
    slots, tags = [], []
    for index, text in enumerate(texts):
        tokens = crf.tokenize([text])
        slots.append(tokens.slots)
        tags.append(np.zeros(len(tokens.starts), bool))
        for start, end in spans[index] if spans else ():
            tags[-1] |= (tokens.starts < end) & (tokens.ends > start)
    selected = np.arange(len(labels)) if spans else _select_novel_texts(slots, labels)

    fold_weights = []
    doc_features = np.zeros((len(labels), 3))
    for fold in range(NUM_FOLDS):
        held_out = selected[fold::NUM_FOLDS]
        train = np.setdiff1d(selected, held_out)
        features = [slots[i] for i in train]
        targets = (
            [tags[i] for i in train]
            if spans
            else derive_token_tags(features, labels[train])
        )
        fold_weights.append(crf.train(features, targets))
        for batch in map(list, batched(held_out, 100)):
            token_counts = np.array([len(tags[i]) for i in batch])
            features = np.hstack([slots[i] for i in batch])
            marginals, _ = crf.compute_marginals(
                fold_weights[-1], features, crf.text_start_mask(token_counts)
            )
            doc_features[batch] = _calibration_features(marginals, token_counts)

    calibration = fit_logistic(
        doc_features[selected], labels[selected], np.ones(len(selected))
    )
    prior = np.clip(toxic_rate, 1e-12, 1 - 1e-12)
    calibration[0] += np.log(prior / (1 - prior))
    return ToxicityModel(np.mean(fold_weights, axis=0), calibration)


def derive_token_tags(
    slots: Sequence[np.ndarray], labels: np.ndarray
) -> list[np.ndarray]:
    """Derive token-level tags from document-level labels.

    Cues are words and prefixes that are far more common in toxic texts. Expectation-maximization
    then attributes each toxic label to the cues in that text, which filters out benign words that
    merely co-occur with toxic ones.
    """
    cues = [features[: crf.FEATURES_PER_TOKEN] for features in slots]
    doc_freq = np.zeros((2, 2**crf.TABLE_BITS), np.float32)
    for text_cues, label in zip(cues, labels):
        # Fancy-indexed addition counts a repeated slot only once.
        doc_freq[label][text_cues] += 1
    clean_freq, toxic_freq = doc_freq
    clean_count, toxic_count = np.bincount(labels, minlength=2).tolist()
    has_lift = (
        toxic_freq * clean_count >= MIN_CUE_LIFT * (clean_freq + 0.5) * toxic_count
    )
    smoothed_freq = clean_freq + toxic_freq + MIN_CUE_TEXTS
    attribution = np.where(
        has_lift & (toxic_freq >= MIN_CUE_TEXTS), toxic_freq / smoothed_freq, 0
    )

    candidates = [
        np.unique(text_cues[attribution[text_cues] > 0])
        for text_cues, label in zip(cues, labels)
        if label
    ]
    for _ in range(BLAME_PASSES):
        expected_counts = np.zeros_like(attribution)
        for text_cues in candidates:
            expected_counts[text_cues] += (
                attribution[text_cues] / attribution[text_cues].sum()
            )
        attribution = expected_counts / smoothed_freq

    tags = []
    for text_cues, label in zip(cues, labels):
        token_scores = (
            attribution[text_cues].sum(axis=0)
            if label
            else np.zeros(text_cues.shape[1])
        )
        tags.append(token_scores > MIN_BLAME * token_scores.max(initial=0))
    return tags


def score_texts(model: ToxicityModel, texts: Sequence[str]) -> pa.StructArray:
    """Return the toxicity score and toxic spans for each text in a local batch."""
    tokens = crf.tokenize(texts)
    is_text_start = crf.text_start_mask(tokens.counts)
    marginals, _ = crf.compute_marginals(model.weights, tokens.slots, is_text_start)
    intercept, *slopes = model.calibration
    scores = sigmoid(
        intercept + _calibration_features(marginals, tokens.counts) @ slopes
    ) * (tokens.counts > 0)

    toxic_indices = np.flatnonzero(marginals >= 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | is_text_start[
        toxic_indices
    ]
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    max_probs = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    )
    spans = pa.StructArray.from_arrays(
        [tokens.starts[first], tokens.ends[last], max_probs],
        ["start", "end", "probability"],
    )
    spans_per_text = np.diff(
        np.searchsorted(first, np.cumsum(tokens.counts)), prepend=0
    )
    return pa.StructArray.from_arrays(
        [scores, to_list_array(spans, spans_per_text)], ["score", "spans"]
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, toxicity ``score`` from 0 to 1, and toxic ``spans``.

    A span is a run of tokens that each have a toxic probability of at least 0.5. ``start`` and
    ``end`` are 0-based code point offsets, with ``end`` exclusive. Texts are never truncated; null
    or empty texts score 0. Identical texts get identical scores, and duplicate rows and rows with
    null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    prediction = _predict_toxicity(docs.sparkSession, model, text_column)
    texts = ensure_min_partitions(docs.select(id_column, text_column))
    return texts.select(id_column, prediction.alias("found")).select(
        id_column, "found.*"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below the threshold, preserving all columns."""
    return docs.filter(
        _predict_toxicity(docs.sparkSession, model, text_column)["score"] < threshold
    )


def _select_novel_texts(slots: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return indices of texts where at least a third of the word trigrams are new for their label.

    Near duplicates of a toxic text must count only once, or all its rare words would become cues.
    """
    selected = []
    for label in np.unique(labels):
        indices = np.flatnonzero(labels == label)
        trigrams = [np.unique(crf.hash_word_trigrams(slots[i])) for i in indices]
        sizes = np.array([len(hashes) for hashes in trigrams])
        _, first_seen = np.unique(np.concatenate(trigrams), return_index=True)
        trigram_to_text = np.searchsorted(np.cumsum(sizes), first_seen, side="right")
        selected.extend(
            indices[3 * np.bincount(trigram_to_text, minlength=len(indices)) >= sizes]
        )
    return np.array(selected, np.intp)


def _predict_toxicity(
    spark: SparkSession, model: ToxicityModel, text_column: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for chunk in iter_text_chunks(record_batches, CHUNK_BYTES):
            yield score_texts(
                ToxicityModel(*broadcast_model.value), chunk["text"].to_pylist()
            )

    return predict(text_or_empty(text_column))


def _calibration_features(toxic: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return log-scaled features per text: sum of marginals, that sum minus the max, and length.

    Marginals are squared first so that many small probabilities don't add up in long texts.
    """
    token_to_text = np.repeat(np.arange(len(token_counts)), token_counts)
    squares = toxic**2
    sums = np.bincount(token_to_text, squares, len(token_counts))
    maxima = np.zeros(len(token_counts))
    np.maximum.at(maxima, token_to_text, squares)
    return np.log(
        np.column_stack([0.05 + sums, 0.05 + sums - maxima, 20 + token_counts])
    )
