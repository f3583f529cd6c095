"""Tests for URL rules and the fallback Markov models. All URLs are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablewash.frames import create_local_dataframe
from tablewash.llm import queries, queries_sql
from tablewash.llm.markov import count_ngrams, fit_models, mean_log_ratio
from tablewash.llm.settings import URL_RULES
from tablewash.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    classify_urls,
)
from tests.helpers import assert_matches_sql, assert_rows_equal, collect_records


def make_pages(spark, urls):
    return create_local_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    ).coalesce(2)


def test_rules_match_sql(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df.select("page_id", "host", "path", "rule"),
        queries_sql.URL_RULES_APPLIED,
        data_dir,
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for page in collect_records(verdicts_df):
        assert page["verdict"] == verdict_by_rule.get(
            page["rule"], BLOCK if page["block_chance"] > 0.5 else ALLOW
        )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, None),
        "x://É.net/fr/://com/": ("É.net", "/fr/://com/", "net/fr/", BLOCK),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert_rows_equal(
        apply_url_rules(make_pages(spark, cases), URL_RULES).drop("page_id", "url"),
        cases.values(),
    )


def test_likelihoods_match_reference_witten_bell_and_pruned_models_stay_normalized(
    spark,
):
    training_rows = [("abab/é", 0), ("abc", 0), ("", 0), ("ccab", 1), ("ccab", 1)]
    counts = count_ngrams(
        create_local_dataframe(spark, training_rows, "text string, label int"), 2
    )

    def mean_log_likelihood(text: str, label: int) -> float:
        def extract_ngrams(value: str) -> list[bytes]:
            padded = b"\xff\xff" + value.encode() + b"\xfe"
            return [padded[end - 3 : end] for end in range(3, len(padded) + 1)]

        counts_by_context = defaultdict(Counter)
        for ngram in (
            ngram
            for row_text, row_label in training_rows
            if row_label == label
            for ngram in extract_ngrams(row_text)
        ):
            for start in range(3):
                counts_by_context[ngram[start:2]][ngram[2]] += 1
        total = 0.0
        for ngram in extract_ngrams(text):
            probability = 1 / 256
            for byte_counts in filter(
                None, (counts_by_context[ngram[start:2]] for start in (2, 1, 0))
            ):
                probability = (
                    byte_counts[ngram[2]] + len(byte_counts) * probability
                ) / (byte_counts.total() + len(byte_counts))
            total += math.log(probability) / len(extract_ngrams(text))
        return total

    query_texts = ["abc", "", "zzé", "ccabab"]
    log_ratios = mean_log_ratio(
        pa.array(query_texts), fit_models(counts, 2, min_share=0)
    )
    assert log_ratios.to_pylist() == pytest.approx(
        [
            mean_log_likelihood(text, 1) - mean_log_likelihood(text, 0)
            for text in query_texts
        ]
    )
    for model in fit_models(counts, 2, min_share=0.15):
        assert np.exp(
            model.log_chances(int.from_bytes(b"ab\0") + np.arange(256))
        ).sum() == pytest.approx(1)


def test_unmatched_urls_are_classified_like_similar_matched_urls(spark):
    rng = Random(1)
    words_by_verdict = {
        BLOCK: ["casino", "pills", "bets", "xxx"],
        ALLOW: ["library", "science", "museum", "news"],
    }
    verdict_by_url = {
        f"http://{'-'.join(rng.sample(words, 2))}.{domain}/{rng.choice(words)}/{rng.randrange(9999)}": verdict
        for verdict, words in words_by_verdict.items()
        for domain in [{BLOCK: "invalid", ALLOW: "test"}[verdict]] * 150
        + ["example"] * 50
    }
    verdicts_df = classify_urls(
        make_pages(spark, verdict_by_url),
        [UrlRule(BLOCK, "invalid"), UrlRule(ALLOW, "test")],
    )
    assert_rows_equal(verdicts_df.select("url", "verdict"), verdict_by_url.items())


def test_handles_edge_case_pages(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "http://a.com/"),
        (2, "http://a.com/"),
        (3, "http://a.org/" + "é" * 600_000),
    ]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string"
    ).selectExpr("*", "1 AS host", "2 AS verdict", "3 text")
    verdicts_df = classify_urls(pages_df, URL_RULES).select(
        "page_id", "verdict", "block_chance"
    )
    assert_rows_equal(verdicts_df, [(page_id, ALLOW, 0.5) for page_id, _ in rows])
    assert collect_records(classify_urls(pages_df.limit(0), [])) == []
