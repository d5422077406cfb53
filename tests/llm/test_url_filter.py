"""URL filter tests. All hosts and paths are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from coachyard.catalog import load_sql
from coachyard.llm import queries
from coachyard.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    compute_ngram_log_ratios,
    judge_urls,
)
from tests.llm.support import (
    PAGES_SCHEMA,
    generate_text,
    query_tables,
    read_sample_table,
    table,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_same_rows, make_df, collect_sorted

MATCHED_URL_CASES = [
    (
        "HTTP://WWW.Example.NET/en/1?x=/de/#y",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("ftp://net/", "net", "/", "net/", BLOCK),
    ("x://org/fr/://a.net/", "org", "/fr/://a.net/", "org/fr/", ALLOW),
]
UNMATCHED_URL_CASES = [
    ("http://a.net?/en/", "a.net", ""),
    ("http://internet/", "internet", "/"),
    ("http://É.example.com:80/de/\nx", "É.example.com:80", "/de/\nx"),
    ("example.net/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def pages(spark, urls: list[str | None]):
    return spark.createDataFrame(table(PAGES_SCHEMA, list(enumerate(urls))))


def test_url_parsing_and_rule_matching(spark):
    urls = [case[0] for case in MATCHED_URL_CASES + UNMATCHED_URL_CASES]
    classified_df = judge_urls(
        with_clashing_columns(pages(spark, urls)), queries.URL_RULES
    )
    rows = [
        row[1:]
        for row in collect_sorted(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ]
    assert rows[: len(MATCHED_URL_CASES)] == [case[1:] for case in MATCHED_URL_CASES]
    assert [row[:3] for row in rows[len(MATCHED_URL_CASES) :]] == [
        (*case[1:], None) for case in UNMATCHED_URL_CASES
    ]
    assert {row[3] for row in rows} == {ALLOW, BLOCK}


def test_matches_sql_on_sample_data_without_python_udfs(
    spark, tmp_path, monkeypatch, capsys
):
    def init_with_explain(writer: DataFrameWriter, df) -> None:
        df.explain()
        original_init(writer, df)

    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    edge_cases = table(
        PAGES_SCHEMA,
        [
            (-1 - n, case[0])
            for n, case in enumerate(MATCHED_URL_CASES + UNMATCHED_URL_CASES)
        ],
    )
    pages_table = pa.concat_tables(
        [read_sample_table("pages").cast(PAGES_SCHEMA), edge_cases]
    )
    classified_df = queries.url_verdicts(
        spark, write_tables(tmp_path, pages=pages_table)
    )
    expected = query_tables(load_sql("url_rulings"), pages=pages_table)
    assert_same_rows(classified_df.select(*expected.column_names), expected)
    plans = capsys.readouterr().out
    assert "Generate" in plans and not re.search("Python|Pandas|Arrow|RDD", plans)


def test_ngram_log_ratios_match_reference_witten_bell(spark):
    labelled_texts = [("abracadabra", ALLOW), ("barbarabar", BLOCK), ("cabxra", None)]
    ngrams = [
        (text[n : n + 3], label)
        for text, label in labelled_texts
        for n in range(len(text) - 2)
    ]
    next_char_counts = defaultdict(Counter)
    for ngram, label in ngrams:
        for start in range(3):
            next_char_counts[label, ngram[start:-1]][ngram[-1]] += 1

    def estimate_prob(label: str, ngram: str) -> float:
        backoff_prob = (
            estimate_prob(label, ngram[1:])
            if ngram[1:]
            else 1 / len({g[-1] for g, _ in ngrams})
        )
        counts = next_char_counts[label, ngram[:-1]]
        if not counts:
            return backoff_prob
        return (counts[ngram[-1]] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    expected = {
        ngram: math.log(estimate_prob(BLOCK, ngram) / estimate_prob(ALLOW, ngram))
        for ngram, _ in ngrams
    }
    result_df = compute_ngram_log_ratios(
        make_df(spark, "gram label", ngrams), context_chars=2
    )
    assert dict(collect_sorted(result_df)) == pytest.approx(expected)


def test_unmatched_urls_are_classified_by_ngram_model(spark):
    def make_spam_url(n: int, domain: str) -> str:
        return f"http://win{n}-casino.{domain}/bonus/free-spins-{n * 7}?aff={n}"

    def make_essay_url(n: int, domain: str) -> str:
        return (
            f"https://library.{domain}/essays/{generate_text(n, 3).replace(' ', '_')}"
        )

    training_urls = [
        url
        for n in range(150)
        for url in (make_spam_url(n, "bad"), make_essay_url(n, "good"))
    ]
    unmatched_urls = [
        url
        for n in range(500, 520)
        for url in (make_spam_url(n, "other"), make_essay_url(n, "other"))
    ]
    classified_df = judge_urls(
        pages(spark, training_urls + unmatched_urls),
        [UrlRule(BLOCK, "bad"), UrlRule(ALLOW, "good")],
    )
    unmatched_rows = collect_sorted(
        classified_df.filter("rule IS NULL"), "page_id", "verdict"
    )
    assert [verdict for _, verdict in unmatched_rows] == [BLOCK, ALLOW] * 20


def test_duplicate_rows_long_url_and_conflicting_rules(spark):
    long_url = "http://b.example/" + "x" * 300_000
    rows = [(1, "http://a.example/"), (1, "http://a.example/"), (None, long_url)]
    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "a.example")]
    classified_df = judge_urls(spark.createDataFrame(table(PAGES_SCHEMA, rows)), rules)
    assert collect_sorted(classified_df, "page_id", "verdict", "block_probability") == [
        (None, ALLOW, 0.5),
        (1, BLOCK, 0.5),
        (1, BLOCK, 0.5),
    ]


def test_empty_input_without_rules(spark):
    assert judge_urls(pages(spark, []), []).isEmpty()
