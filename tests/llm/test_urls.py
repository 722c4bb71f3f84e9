"""Tests for URL allow/block rules and shrinkage of host reputations towards domain and suffix priors."""

from urllib.parse import urlsplit

import numpy as np
import pytest

from flowsentry.llm.jobs import URL_RULES, url_verdicts
from flowsentry.llm.urls import UrlRule, compute_host_reputations, evaluate_urls
from flowsentry.operators.frames import create_local_df
from tests.llm.corpus import documents, sort_rows, results, read_rows

OUTCOMES_SCHEMA = "url string, is_bad boolean"


def make_urls_df(spark, urls):
    return documents(spark, [(None, url) for url in urls]).withColumnRenamed(
        "text", "url"
    )


def test_report_covers_every_page(spark, data_dir):
    actual = results(
        url_verdicts(spark, data_dir), "page_id", "host", "path", "rule", "verdict"
    )
    pages = read_rows(data_dir, "pages", "page_id", "url")
    assert [row[:3] for row in actual] == sort_rows(
        (page_id, *urlsplit(url)[1:3]) for page_id, url in pages
    )
    assert {row[3:] for row in actual} >= {
        ("com/", "allow"),
        ("example.com/en/", "block"),
        (None, "allow"),
    }


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    long_path = "/es/" + "x" * 100_000
    expected = [
        (
            "http://WWW.Example.com/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://example.net:80/fr/", "example.net:80", "/fr/", None, "allow"),
        ("://É.NET/fr/\nx#", "É.net", "/fr/\nx", "net/fr/", "block"),
        (f"ftp://net{long_path}", "net", long_path, "net/es/", "block"),
        *[("http://tie.test/", "tie.test", "/", "tie.test/", "block")] * 2,
        *((url, "", "", None, "allow") for url in (None, "", "example.net/es/")),
    ]
    rules = [*URL_RULES, UrlRule("allow", "tie.test"), UrlRule("block", "tie.test")]
    evaluated_df = evaluate_urls(
        make_urls_df(spark, [row[0] for row in expected]),
        create_local_df(spark, [], OUTCOMES_SCHEMA),
        rules,
    )
    assert results(evaluated_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        expected
    )


def test_unmatched_hosts_fall_back_to_domain_smoothed_reputation(spark):
    def make_outcomes(host: str, n_bad: int, n_good: int) -> list[tuple]:
        return [(f"http://{host}/{i}", i < n_bad) for i in range(n_bad + n_good)]

    outcomes = [
        (None, True),
        ("http://new.site0.test/", None),
        *make_outcomes("unlucky.site0.test", 1, 0),
    ]
    outcomes += make_outcomes("hacked.site1.test", 60, 0)
    for host in "abcde":
        outcomes += make_outcomes(f"{host}.spam.co.uk", 19, 1)
        for site in range(12):
            outcomes += make_outcomes(f"{host}.site{site}.test", 1, 19) + make_outcomes(
                f"{host}.site{site}.co.uk", 1, 19
            )
    expected = {
        "a.spam.co.uk": "block",
        "me@new.spam.co.uk:8080": "block",
        "hacked.site1.test": "block",
        "unlucky.site0.test": "allow",
        "new.site1.test": "allow",
        "new.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = make_urls_df(spark, [f"http://{host}/" for host in expected])
    evaluated_df = evaluate_urls(
        pages_df, create_local_df(spark, outcomes, OUTCOMES_SCHEMA)
    )
    assert dict(results(evaluated_df, "host", "verdict")) == expected


def test_prior_is_recovered_and_lower_bound_has_nominal_coverage(spark):
    rng = np.random.default_rng(14)
    bad_rates = rng.beta(3, 7, 2000)
    rows = [
        (f"x://{i}.a.test", bool(draw < rate))
        for i, rate in enumerate(bad_rates)
        for draw in rng.random(12)
    ]
    reputations = compute_host_reputations(
        create_local_df(spark, rows, OUTCOMES_SCHEMA)
    ).toPandas()
    true_rates = bad_rates[reputations.host.str.removesuffix(".a.test").astype(int)]
    assert (
        reputations.alpha + reputations.beta - reputations.n_labelled
    ).to_numpy() == pytest.approx(10, rel=0.2)
    assert (reputations.bad_share_floor <= true_rates).mean() == pytest.approx(
        0.95, abs=0.03
    )
    assert ((reputations.bad_share - true_rates) ** 2).mean() < 0.7 * (
        (reputations.n_bad / reputations.n_labelled - true_rates) ** 2
    ).mean()


def test_empty_input(spark):
    assert (
        evaluate_urls(
            make_urls_df(spark, []), create_local_df(spark, [], OUTCOMES_SCHEMA)
        ).collect()
        == []
    )
