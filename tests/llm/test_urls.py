"""Tests for URL filtering. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import clutter_is_intact, add_conflicting_columns, generate_words
from topupflow.llm.markov import MarkovPair
from topupflow.llm.plans import URL_RULES
from topupflow.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    apply_rules,
    fit_platt_scaling,
    filter_urls,
)
from topupflow.operators import reuse

RULES = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]


def create_pages_df(spark, urls):
    return reuse.create_local_dataframe(
        spark, list(enumerate(urls)), "page_id bigint, url string"
    )


def url(seed, domain, language):
    return f"https://{generate_words(seed, 1, language)[0]}.{domain}/{'-'.join(generate_words(-seed, 3, language))}"


def reference_log_probability(text, training_texts, order, min_count):
    """Return the mean log probability per character, using a direct implementation of Witten-Bell smoothing."""
    transition_counts = defaultdict(Counter)
    for training_text in training_texts:
        padded = "\x02" * order + training_text + "\x03"
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                transition_counts[padded[pos - length : pos]][padded[pos]] += 1
    padded = "\x02" * order + text + "\x03"
    log_prob = 0.0
    for pos in range(order, len(padded)):
        prob = 1 / 256
        for length in range(order + 1):
            counts = transition_counts[padded[pos - length : pos]]
            if counts.total() >= min_count:
                prob = (counts[padded[pos]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_prob += math.log(prob)
    return log_prob / (len(text) + 1)


@pytest.fixture(scope="module")
def model(spark):
    urls = [
        url(seed, *site)
        for seed in range(1, 200)
        for site in (("good.test", "north"), ("bad.test", "south"))
    ]
    return UrlModel.fit(apply_rules(create_pages_df(spark, urls), RULES))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.COM/en/A?x=/y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "://NET/fr/\nline": ("net", "/fr/\nline", "net/fr/", BLOCK),
        "x://ÄB.org/": ("Äb.org", "/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert {
        row.url: row[2:]
        for row in apply_rules(create_pages_df(spark, cases), URL_RULES).collect()
    } == cases


def test_scores_match_reference_with_broadcast_and_shuffle_joins(spark):
    allowed_texts = ["abab😀", "abc", "abc", "b\nca"]
    rejected_texts = ["cc😀a", "ccb", "", "cabcc"]
    texts = ["abab", "cc😀", "unseen", "a\n", "c" * 600]
    examples = [
        (text, text in rejected_texts) for text in allowed_texts + rejected_texts
    ]
    markov_pair = MarkovPair.fit(
        reuse.create_local_dataframe(spark, examples, "text string, rejected boolean"),
        2,
        2,
    )
    expected = {
        text: reference_log_probability(text, rejected_texts, 2, 2)
        - reference_log_probability(text, allowed_texts, 2, 2)
        for text in texts
    }
    input_df = reuse.create_local_dataframe(
        spark, list(zip(texts, texts)), "key string, text string"
    )
    assert dict(markov_pair.score(input_df).collect()) == pytest.approx(expected)
    for num_common_ngrams in (1, 400):
        assert dict(
            markov_pair.score(input_df, num_common_ngrams).collect()
        ) == pytest.approx(expected)


def test_platt_scaling_recovers_known_coefficients():
    probabilities = {
        score / 10: 1 / (1 + math.exp(1 - 3 * score / 10)) for score in range(-20, 21)
    }
    histogram = [
        (score, is_blocked, 1e5 * (prob if is_blocked else 1 - prob))
        for score, prob in probabilities.items()
        for is_blocked in (0, 1)
    ]
    assert fit_platt_scaling(histogram) == pytest.approx((3, -1), abs=0.01)
    assert fit_platt_scaling([]) == fit_platt_scaling([(0.5, True, 9)]) == (1, 0)
    assert 0 < fit_platt_scaling([(-5, False, 10**9), (5, True, 10**9)])[0] < 10


def test_model_classifies_urls_without_a_matching_rule(spark, model):
    urls = [
        url(seed, "new.test", ("north", "south")[seed % 2])
        for seed in range(1000, 1100)
    ]
    classified_rows = sorted(
        filter_urls(
            create_pages_df(spark, [*urls, url(7, "good.test", "south")]), RULES, model
        ).collect()
    )
    assert [row.verdict for row in classified_rows] == [ALLOW, BLOCK] * 50 + [ALLOW]
    assert classified_rows[-1].block_chance > 0.5


def test_handles_null_empty_long_and_hot_urls(spark, model):
    hot_url = url(5, "new.test", "south")
    long_url = "https://new.test/" + "-".join(generate_words("long", 30_000))
    pages_df = add_conflicting_columns(
        create_pages_df(spark, [None, "", long_url, *[hot_url] * 600]),
        "host",
        "Verdict",
        "score",
        "text",
    )
    classified_rows = sorted(
        filter_urls(pages_df, RULES, model).collect(), key=lambda row: row.page_id
    )
    assert [row.verdict for row in classified_rows] == [ALLOW] * 3 + [BLOCK] * 600
    assert [row.score is None for row in classified_rows[:4]] == [
        True,
        True,
        False,
        False,
    ]
    assert all(map(clutter_is_intact, classified_rows))


@pytest.mark.parametrize("urls", [[], ["http://bad.test/a", "http://new.test/a"]])
def test_falls_back_to_rules_when_training_data_lacks_a_class(spark, urls):
    classified_rows = sorted(filter_urls(create_pages_df(spark, urls), RULES).collect())
    assert [(row.verdict, row.score) for row in classified_rows] == [
        (BLOCK, None),
        (ALLOW, None),
    ][: len(urls)]


def test_physical_plan_has_no_python_udfs(spark, model):
    classified_df = filter_urls(
        spark.range(9).select(F.concat(F.lit("http://a/"), "id").alias("url")),
        RULES,
        model,
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
