import math
import random
from collections import Counter, defaultdict

import pytest

from tabflow.llm.corpus import URL_RULES
from tabflow.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tests.llm import samples
from tests.llm.samples import sort_rows, assign_doc_ids, collect_sorted_rows
from tests.support import frame

# Maps each URL to its expected (host, path, rule, verdict). All URLs are fictitious.
URL_PARSE_CASES = {
    "https://A.Example.ORG/es/1?x=/": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12#/es/": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "ftp://org/": ("org", "/", "org/", ALLOW),
    "http://É.example.com/de/\n://x": ("É.example.com", "/de/\n://x", "com/de/", BLOCK),
    "http://example.com/fr/": ("example.com", "/fr/", "com/fr/", ALLOW),
    "http://example.org": ("example.org", "", None, None),
    "http://example.org?/es/": ("example.org", "", None, None),
    "http://example.borg/": ("example.borg", "/", None, None),
    "http://example.org:80/": ("example.org:80", "/", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    return frame(spark, "page_id long, url string", assign_doc_ids(urls))


def log_likelihood(url, examples, order, min_count):
    """Return the per-character log-likelihood under a Witten-Bell model that backs off from rare contexts."""

    def iter_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        for end in range(order, len(padded)):
            yield [padded[end - length : end] for length in range(order + 1)], padded[
                end
            ]

    ngram_counts = defaultdict(Counter)
    for contexts, symbol in (
        ngram for example in examples for ngram in iter_ngrams(example)
    ):
        for context in contexts:
            ngram_counts[context][symbol] += 1
    log_prob = 0
    for contexts, symbol in iter_ngrams(url):
        prob = 1 / 256
        for counts in (
            ngram_counts[context]
            for context in contexts
            if ngram_counts[context].total() >= min_count
        ):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_prob += math.log(prob)
    return log_prob / (len(url) + 1)


def assert_scores_match_reference(spark):
    allowed = ["http://news.test/a", "http://news.test/😀b", "new"]
    blocked = ["http://bets.test/a", "betbetbet"]
    examples = (
        [(url, ALLOW) for url in allowed * 2]
        + [(url, BLOCK) for url in blocked]
        + [("x", None)]
    )
    model = fit_url_model(
        frame(spark, "url string, verdict string", examples), 3, 2, held_out=0
    )
    urls = ["http://news.test/😀", "http://bets.test/", "zzz", ""]
    scores = dict(
        classify_urls(pages(spark, urls), [], model).select("url", "score").collect()
    )
    expected = {
        url: log_likelihood(url, allowed, 3, 2) - log_likelihood(url, blocked, 3, 2)
        for url in urls
    }
    assert scores == pytest.approx(expected)


def test_scores_match_reference_model(spark):
    assert_scores_match_reference(spark)


def test_scores_match_reference_model_without_broadcast_joins(spark, large_data_plans):
    assert_scores_match_reference(spark)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    long_url = f"http://example.net/{'é' * 200_000}"
    cases = URL_PARSE_CASES | {long_url: ("example.net", long_url[18:], None, None)}
    pages_df = samples.add_passthrough_columns(
        pages(spark, [*cases, *cases]), "verdict", "host"
    )
    rows = classify_urls(pages_df, URL_RULES).collect()
    samples.assert_passthrough_columns_preserved(rows)
    assert len(rows) == 2 * len(cases)
    for row in rows:
        host, path, rule, verdict = cases[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (
            verdict or (ALLOW if row.allow_probability >= 0.5 else BLOCK)
        )


def test_model_trained_on_rule_labels_generalizes_to_unmatched_hosts(spark):
    rng = random.Random(1)
    topics = {
        ALLOW: ["science", "history", "recipe", "garden"],
        BLOCK: ["casino", "pills", "bonus", "jackpot"],
    }

    def make_urls(host, verdict, count):
        return [
            f"https://{host}/{'-'.join(rng.choices(topics[verdict], k=4))}/{n}"
            for n in range(count)
        ]

    unmatched_urls = {
        url: verdict for verdict in topics for url in make_urls("new.test", verdict, 30)
    }
    pages_df = pages(
        spark,
        [
            *make_urls("good.test", ALLOW, 300),
            *make_urls("bad.test", BLOCK, 60),
            *unmatched_urls,
        ],
    )
    classified_df = classify_urls(
        pages_df, [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    )
    assert collect_sorted_rows(
        classified_df.filter("rule IS NULL"), "url", "verdict"
    ) == sort_rows(unmatched_urls.items())


def test_only_rules_block_when_training_data_lacks_a_class(spark):
    classified_df = classify_urls(
        pages(spark, ["http://example.com/de/", "http://example.net/"]), URL_RULES
    )
    assert collect_sorted_rows(
        classified_df, "page_id", "allow_probability", "verdict"
    ) == [(0, 0.5, BLOCK), (1, 0.5, ALLOW)]
    assert classify_urls(pages(spark, []), URL_RULES).collect() == []
