"""Test URL rules and compare the n-gram language models with a reference implementation. All URLs are synthetic."""

import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from emberlake.llm.recipe import URL_RULES
from emberlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    fit_url_model,
    ngrams,
)
from tests.building import (
    get_executed_plan,
    collect_as_map,
    records,
    get_plan_metrics,
    table,
)
from tests.llm.texts import prose

PAGES_SCHEMA = {"url": "string", "verdict": "string"}


def make_labelled_urls(seeds: range) -> list[tuple[str, str]]:
    rows = []
    for seed in seeds:
        rng, (site, topic) = random.Random(seed), (
            word.strip(".,") for word in prose(seed, 2).split()
        )
        if seed % 3:
            rows.append((f"https://{site}.example/{topic}/{rng.randrange(99)}", ALLOW))
        else:
            rows.append(
                (
                    f"https://{rng.choice(['win', 'xxx'])}-{site}.example/?id={rng.randbytes(4).hex()}",
                    BLOCK,
                )
            )
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.NET/en/a?b": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/#x": ("myexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=://org/fr/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "://É.ORG/fr/\n": ("É.org", "/fr/\n", "org/fr/", ALLOW),
        "http://planet/": ("planet", "/", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = table(spark, PAGES_SCHEMA, [(url, "stale") for url in cases])
    assert (
        collect_as_map(
            apply_rules(pages, URL_RULES), "url", "host", "path", "rule", "verdict"
        )
        == cases
    )


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [UrlRule("b.c", "/", ALLOW), UrlRule("c", "/xy", BLOCK)]
    pages = table(spark, PAGES_SCHEMA, [("http://b.c/xy", None)])
    assert [
        apply_rules(pages, rule_list).first().verdict
        for rule_list in (rules, rules[::-1], [])
    ] == [ALLOW, BLOCK, None]


def witten_bell_score(training_urls: list[str], url: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)

    def extract_contexts(text: str):
        padded = "^" * order + text + "$"
        return [
            ([padded[pos - n : pos] for n in range(order + 1)], padded[pos])
            for pos in range(order, len(padded))
        ]

    for contexts, character in (
        pair
        for training_url in training_urls
        for pair in extract_contexts(training_url)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    log_likelihood = 0.0
    for contexts, character in extract_contexts(url):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context] for context in contexts)
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += log(probability)
    return log_likelihood / (len(url) + 1)


def test_log_ratio_matches_reference_implementation(spark):
    rows = make_labelled_urls(range(60)) * 2
    test_urls = [*(url for url, _ in make_labelled_urls(range(58, 64))), "", "ZZ"]
    model = fit_url_model(
        table(spark, PAGES_SCHEMA, rows).repartition(3), order=3, min_share=0
    )
    allowed, blocked = (
        [url for url, verdict in rows if verdict == label] for label in (ALLOW, BLOCK)
    )
    expected = {
        url: witten_bell_score(blocked, url, 3) - witten_bell_score(allowed, url, 3)
        for url in test_urls
    }
    assert collect_as_map(
        model.score(table(spark, PAGES_SCHEMA, zip(test_urls))), "url", "log_ratio"
    ) == pytest.approx(expected)


def test_learns_rare_words_despite_host_skew(spark):
    allowed = ["https://news.example/world/today"] * 10_000 + [
        "https://a.example/garden"
    ] * 2
    blocked = ["https://spam.example/offer/today"] * 10_000 + [
        "https://a.example/sword"
    ] * 2
    rows = [(url, ALLOW) for url in allowed] + [(url, BLOCK) for url in blocked]
    cases = {"https://b.example/sword": BLOCK, "https://b.example/garden": ALLOW}
    verdicts_df = filter_urls(
        table(spark, PAGES_SCHEMA, zip(cases)),
        [],
        model=fit_url_model(table(spark, PAGES_SCHEMA, rows)),
    )
    expected = {
        url: witten_bell_score(blocked, url, 6) - witten_bell_score(allowed, url, 6)
        for url in cases
    }
    ratios = collect_as_map(verdicts_df, "url", "log_ratio")
    assert ratios == pytest.approx(expected)
    assert {
        url: BLOCK if ratio > 0 else ALLOW for url, ratio in ratios.items()
    } == cases


@pytest.mark.parametrize("min_share", [0.01, 1])
def test_joined_and_broadcast_ngrams_produce_same_scores(
    spark, like_a_cluster, min_share
):
    rows = make_labelled_urls(range(60))
    test_urls = [*(url for url, _ in make_labelled_urls(range(50, 70))), "", "x" * 9]
    model = fit_url_model(table(spark, PAGES_SCHEMA, rows), min_share=min_share)
    allowed, blocked = (
        [url for url, verdict in rows if verdict == label] for label in (ALLOW, BLOCK)
    )
    expected = {
        url: witten_bell_score(blocked, url, 6) - witten_bell_score(allowed, url, 6)
        for url in test_urls
    }
    assert collect_as_map(
        model.score(table(spark, PAGES_SCHEMA, zip(test_urls))), "url", "log_ratio"
    ) == pytest.approx(expected)


def test_models_are_unpruned_normalised_and_classify_unseen_urls(spark):
    rows = make_labelled_urls(range(900))
    model = fit_url_model(table(spark, PAGES_SCHEMA, rows), min_share=0.002)
    allowed_ngrams = np.unique(
        list(
            ngrams(
                [url.encode() for url, verdict in rows if verdict == ALLOW], model.order
            )
        )
    )
    assert model.contexts.selectExpr("sum(size(accepted))").first()[0] == len(
        allowed_ngrams
    )
    *_, longest_ngrams = ngrams([b"https://ba"], model.order)
    first_ngram = int(longest_ngrams[-1]) >> 8 << 8
    log_probs_df = model.log_probabilities(
        spark.range(first_ngram, first_ngram + 256).toDF("gram")
    )
    assert tuple(
        log_probs_df.selectExpr("sum(exp(accepted))", "sum(exp(rejected))").first()
    ) == pytest.approx((1, 1))
    unseen = dict(make_labelled_urls(range(1_000, 1_200)))
    assert (
        collect_as_map(
            filter_urls(table(spark, PAGES_SCHEMA, zip(unseen)), [], model=model),
            "url",
            "verdict",
        )
        == unseen
    )


def test_context_lookup_keeps_one_row_per_ngram(spark, like_a_cluster):
    model = fit_url_model(table(spark, PAGES_SCHEMA, make_labelled_urls(range(9))))
    *_, longest_ngrams = ngrams(
        [url.encode() for url, _ in make_labelled_urls(range(300))], model.order
    )
    unique_ngrams = np.unique(longest_ngrams).tolist()
    log_probs_df = model.log_probabilities(
        table(spark, {"gram": "bigint"}, zip(unique_ngrams))
    )
    assert max(get_plan_metrics(log_probs_df, "shuffleRecordsWritten")) == len(
        unique_ngrams
    )
    assert "Aggregate" not in get_executed_plan(log_probs_df)


@pytest.mark.parametrize("order", [0, 4])
def test_fits_and_scores_null_empty_and_duplicate_urls(spark, order):
    allowed = [None, "", "http://a.example/", "http://a.example/"]
    blocked = ["x", "http://b.example/x"]
    rows = (
        [(url, ALLOW) for url in allowed]
        + [(url, BLOCK) for url in blocked]
        + [("unruled", None)]
    )
    pages = table(spark, PAGES_SCHEMA, rows)
    scored = records(fit_url_model(pages, order=order).score(pages))
    assert Counter((row["url"], row["verdict"]) for row in scored) == Counter(rows)
    allowed_filled = [url or "" for url in allowed]
    for row in scored:
        url = row["url"] or ""
        assert row["log_ratio"] == pytest.approx(
            witten_bell_score(blocked, url, order)
            - witten_bell_score(allowed_filled, url, order)
        )


def test_handles_edge_case_rows_with_insufficient_training_data(spark):
    urls = [
        None,
        "",
        "http://a.example/" + "é" * 500_000,
        "http://x.net/",
        "http://x.net/",
    ]
    pages = table(spark, PAGES_SCHEMA, zip(urls)).selectExpr(
        "*", "1 AS host", "2 AS log_ratio", "3 AS label"
    )
    actual = Counter(
        map(
            tuple,
            filter_urls(pages, URL_RULES)
            .select("verdict", "block_probability", "label")
            .collect(),
        )
    )
    assert actual == {(ALLOW, 0.5, 3): 3, (BLOCK, 0.5, 3): 2}


def test_empty_input_returns_no_rows(spark):
    assert records(filter_urls(table(spark, PAGES_SCHEMA, []), URL_RULES)) == []
