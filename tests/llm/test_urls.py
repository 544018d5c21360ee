from __future__ import annotations

import re

import numpy as np
import pytest

from reviewlake.llm import urls
from reviewlake.session import create_local_dataframe
from tests.llm import corpus


def brute_force_url_match(url: str | None) -> tuple:
    _, separator, rest = (url or "").partition("://")
    host, path = (
        re.match(r"([^/?#]*)([^?#]*)", rest).groups() if separator else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in urls.CRAWL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max((rule.name for rule in matching_rules), key=len, default=None),
    )


def pages(spark, page_urls):
    return create_local_dataframe(spark, [(url,) for url in page_urls], "url string")


def create_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", i < k)
        for host, (k, n) in host_counts.items()
        for i in range(n)
    ]
    rows += [("http://a.net/", None), (None, False)]
    return create_local_dataframe(spark, rows, "url string, good boolean")


def test_sample_pages_use_longest_matching_rule(spark, sample_dir):
    results = {
        row.page_id: row for row in urls.page_verdicts(spark, sample_dir).collect()
    }
    expected = {
        r["page_id"]: brute_force_url_match(r["url"])
        for r in corpus.read_rows(sample_dir, "pages")
    }
    assert {page_id: row[1:4] for page_id, row in results.items()} == expected
    verdicts = {rule.name: rule.verdict for rule in urls.CRAWL_RULES}
    assert all(
        row.verdict == verdicts[row.rule] for row in results.values() if row.rule
    )


def test_handles_edge_case_inputs(spark):
    page_urls = [
        *[
            None,
            "",
            "no-scheme.org/x",
            "://",
            "http://example.org",
            "http://example.org?/es/",
        ],
        *["HTTP://WWW.Example.ORG/es/1#x", "http://notexample.org/es/"],
        *["http://org/", "a://É.com/de/"],
        *[
            "http://example.org:80/es/",
            "http://a.com/fr/?u=http://b.org/",
            "http://a.com/De/\n",
        ],
        *["http://example.org/en/12"] * 2,
        "http://" + "a." * 50_000 + "com/de/" + "x" * 100_000,
    ]
    pages_df = corpus.add_conflicting_columns(
        pages(spark, page_urls), "host", "site", "alpha", "Verdict"
    )
    results = urls.classify_urls(
        pages_df, create_outcomes_df(spark, {}), urls.CRAWL_RULES
    ).collect()
    assert len(results) == len(page_urls)
    for row in results:
        assert (row.host, row.path, row.rule) == brute_force_url_match(row.url)
        assert row.rule or row.verdict == ("allow" if row.host else "block")
        assert row.site == row.alpha == "mine"
    assert (
        urls.classify_urls(pages_df.limit(0), create_outcomes_df(spark, {})).count()
        == 0
    )


def test_host_estimates_shrink_towards_parent_domains(spark):
    host_counts = {f"h{h}.good{d}.com": (18, 20) for d in range(8) for h in range(3)}
    host_counts |= {f"h{h}.farm.co.uk": (1, 20) for h in range(3)}
    host_counts |= {f"h{h}.shop{d}.co.uk": (19, 20) for d in range(4) for h in range(2)}
    host_counts |= {f"www.spam{d}.top": (0, 10) for d in range(8)}
    host_counts |= {
        "unlucky.good0.com": (0, 1),
        "hacked.good1.com": (2, 100),
        "alone.com": (0, 30),
    }
    expected = {
        "unlucky.good0.com": "allow",
        "hacked.good1.com": "block",
        "h0.good1.com": "allow",
        "alone.com": "block",
        "user@new.farm.co.uk:8080": "block",
        "new.co.uk": "allow",
        "new.top": "block",
        "10.0.0.1": "allow",
    }
    pages_df = pages(spark, [f"http://{host}/" for host in expected])
    result_df = urls.classify_urls(pages_df, create_outcomes_df(spark, host_counts))
    assert {row.host: row.verdict for row in result_df.collect()} == expected


def test_posteriors_reduce_mse_and_have_calibrated_bounds(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{h}.d{d}.com": rng.beta(20 * mean, 20 * (1 - mean))
        for d, mean in enumerate(rng.beta(4, 2, 60))
        for h in range(6)
    }
    host_counts = {
        host: (rng.binomial(6, rate), 6) for host, rate in true_rates.items()
    }
    pages_df = pages(spark, [f"http://{host}/" for host in true_rates])
    rows = urls.classify_urls(
        pages_df, create_outcomes_df(spark, host_counts)
    ).collect()
    posterior_mse = np.mean(
        [(row.good_rate - true_rates[row.host]) ** 2 for row in rows]
    )
    raw_mse = np.mean(
        [(k / n - true_rates[host]) ** 2 for host, (k, n) in host_counts.items()]
    )
    assert posterior_mse < raw_mse / 2
    coverage = np.mean([true_rates[row.host] <= row.good_rate_bound for row in rows])
    assert coverage == pytest.approx(0.95, abs=0.07)


@pytest.mark.parametrize("level", [0.05, 0.5, 0.95, 0.999])
def test_beta_quantiles_match_closed_form_and_empirical_values(level):
    shape_params = np.array([0.01, 0.5, 1, 3, 200, 1e9])
    ones = np.ones(6)
    assert urls.beta_quantile(shape_params, ones, level) == pytest.approx(
        level ** (1 / shape_params), abs=1e-3
    )
    mirrored = 1 - (1 - level) ** (1 / shape_params)
    assert urls.beta_quantile(ones, shape_params, level) == pytest.approx(
        mirrored, abs=1e-3
    )

    alpha, beta = np.array([[0.5, 3], [0.2, 2.5], [7, 2], [40, 60], [3e8, 1e8]]).T
    empirical = np.quantile(
        np.random.default_rng(0).beta(alpha, beta, (500_000, 5)), level, axis=0
    )
    assert urls.beta_quantile(alpha, beta, level) == pytest.approx(empirical, abs=0.01)
