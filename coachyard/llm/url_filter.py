"""Rule-based URL filtering, with character language models as the fallback for unmatched URLs.

Two variable-order character Markov models are trained, one on rule-allowed URLs and one on
rule-blocked URLs. Witten-Bell smoothing weights each context by its observed counts and backs off
to shorter contexts. A URL's score is the difference of its two log-likelihoods per character.
A fifth of the labelled URLs are held out from training to calibrate that score to a probability.

All URL and n-gram processing uses DataFrame expressions, and both models remain DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachyard.llm.calibration import fit_logistic
from coachyard.llm.tables import (
    broadcast_if_small,
    lower_ascii,
    text_or_empty,
    url_host,
    url_path,
)
from coachyard.sources.scratch import materialize, materialized

ALLOW = "allow"
BLOCK = "block"
VERDICTS = (ALLOW, BLOCK)
START, END = "\x02", "\x03"
CALIBRATION_FOLDS = 5


class UrlRule(NamedTuple):
    """Matches a lower-case host and all its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@materialized
def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    context_chars: int = 4,
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict`` and model scores.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is
    blocked when its ``block_probability`` (the calibrated ``log_ratio``) exceeds ``threshold``.
    The probability is 0.5 if the rules label too few URLs of either class for calibration.

    URLs are never truncated. A URL that is null or lacks ``://`` gets an empty host and path and
    is classified by the models. Duplicate rows and rows with null ids are preserved, and each
    counts in training. Other columns are ignored, and empty input produces empty output.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict must be one of {VERDICTS}")
    without_scheme = F.regexp_replace(text_or_empty(url_column), "^[A-Za-z]*://", "")
    urls = pages.select(
        F.col(id_column).alias("id"),
        url_host(url_column).alias("host"),
        url_path(url_column).alias("path"),
        lower_ascii(without_scheme).alias("text"),
    )
    derived_columns = {
        "ruling": _match_longest_rule(rules),
        "calibrates": F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0,
        "row": F.monotonically_increasing_id(),
    }
    urls = materialize(urls.withColumns(derived_columns))

    ngrams = urls.withColumn(
        "gram", F.explode(_char_ngrams(F.col("text"), context_chars))
    )
    label = F.when(~F.col("calibrates"), F.col("ruling.verdict")).alias("label")
    model = materialize(
        compute_ngram_log_ratios(ngrams.select("gram", label), context_chars)
    )
    log_ratios = ngrams.join(broadcast_if_small(model, 32 + 4 * context_chars), "gram")
    log_ratios = log_ratios.groupBy("row").agg(F.avg("log_ratio").alias("log_ratio"))
    scored = materialize(urls.drop("text").join(log_ratios, "row"))

    intercept, slope = _fit_calibration(
        scored.filter("calibrates AND ruling IS NOT NULL")
    )
    probability = 1 / (1 + F.exp(-(intercept + slope * F.col("log_ratio"))))
    prediction = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", prediction).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def compute_ngram_log_ratios(ngrams: DataFrame, context_chars: int) -> DataFrame:
    """Compute ln(P_block / P_allow) of each distinct ``gram``'s last character given its context.

    Rows with a null ``label`` are scored but excluded from the training counts.
    """
    counts = ngrams.groupBy("gram").agg(
        *(F.count_if(F.col("label") == verdict).alias(verdict) for verdict in VERDICTS)
    )
    suffixes = materialize(counts).selectExpr(
        "*", f"explode(sequence(0, {context_chars})) AS depth"
    )
    suffixes = suffixes.withColumn("suffix", F.expr("right(gram, depth + 1)"))
    suffix_counts = suffixes.groupBy("suffix").agg(
        *(F.sum(name).alias(name) for name in VERDICTS)
    )

    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy(F.expr("left(suffix, length(suffix) - 1)"))

    def smooth_counts(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        num_types = F.greatest(
            F.count_if(F.col(verdict) > 0).over(context_window), F.lit(1)
        )
        discounted = F.col(verdict) / (total + num_types)
        backoff = num_types / (total + num_types)
        return F.struct(discounted.alias("own"), backoff.alias("yielded")).alias(
            verdict
        )

    uniform = (1 / F.count("*").over(context_window)).alias("uniform")
    estimates = suffix_counts.select("suffix", uniform, *map(smooth_counts, VERDICTS))
    steps = suffixes.select("gram", "depth", "suffix").join(estimates, "suffix")
    steps = steps.groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("depth", "uniform", *VERDICTS))).alias(
            "steps"
        )
    )

    def interpolate(verdict: str) -> Column:
        return F.aggregate(
            "steps",
            F.col("steps")[0]["uniform"],
            lambda acc, step: step[verdict]["own"] + step[verdict]["yielded"] * acc,
        )

    return steps.select(
        "gram", F.log(interpolate(BLOCK) / interpolate(ALLOW)).alias("log_ratio")
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null."""
    matches = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matches.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _char_ngrams(text: Column, context_chars: int) -> Column:
    """Return the overlapping character n-grams of a text padded with start and end markers."""
    padded = F.concat(F.lit(START * context_chars), text, F.lit(END))
    return F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{context_chars + 1}}}))."), 1
    )


def _fit_calibration(labelled: DataFrame) -> list[float]:
    """Fit a logistic regression to a histogram of the log ratios.

    The size of the collected histogram is bounded by the range of the ratios, not the row count.
    """
    bins = labelled.groupBy(
        F.round("log_ratio", 2), F.col("ruling.verdict") == BLOCK
    ).count()
    ratios, blocked, counts = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    return fit_logistic(ratios, blocked, counts).tolist()
