"""URL rules take precedence, and host reputation is shrunk towards related hosts. All URLs are synthetic."""

import random
from itertools import permutations, product
from math import comb
from statistics import NormalDist

import numpy as np
import pytest

from holdfast.llm.beta import beta_quantile
from holdfast.llm.queries import URL_RULES, url_verdicts
from holdfast.llm.reputation import UrlRule, host_reputation, judge_urls
from tests.llm.corpus import collect_by_id, with_clashing_columns
from tests.support import records, session_setting, make_df


def make_page_outcomes(spark, label_counts: dict[str, tuple[int, int]]):
    """Build pages from per-host (bad, labelled) counts, adding one unlabelled page per host."""
    rows = [
        (f"http://{host}/", is_bad)
        for host, (n_bad, n_labelled) in label_counts.items()
        for is_bad in [None, *[i < n_bad for i in range(n_labelled)]]
    ]
    return make_df(spark, "url string, is_bad boolean", rows)


@pytest.mark.parametrize("probability", [0.001, 0.05, 0.5, 0.95])
def test_beta_quantiles_match_binomial_sums_and_closed_forms(probability):
    def quantile(alpha: float, beta: float) -> float:
        return beta_quantile(probability, np.array([alpha]), np.array([beta]))[0]

    shapes = [(1, 1), (2, 9), (40, 3), (2, 9), (150, 170)]
    for (a, b), x in zip(shapes, beta_quantile(probability, *np.array(shapes).T)):
        cdf = sum(
            comb(a + b - 1, k) * x**k * (1 - x) ** (a + b - 1 - k)
            for k in range(a, a + b)
        )
        assert cdf == pytest.approx(probability, abs=1e-8)
    assert quantile(0.5, 0.5) == pytest.approx(
        np.sin(np.pi * probability / 2) ** 2, abs=1e-9
    )
    assert quantile(1, 0.05) == pytest.approx(1 - (1 - probability) ** 20, abs=1e-9)
    assert quantile(2e9, 8e9) == pytest.approx(
        NormalDist(0.2, 4e-6).inv_cdf(probability), abs=1e-8
    )
    assert quantile(0, 3) == pytest.approx(0, abs=1e-9)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.org/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.COM/de/\n://b.org/": ("É.com", "/de/\n://b.org/", "com/de/", "block"),
        "http://a.com/fr/"
        + "x" * 100_000: ("a.com", "/fr/" + "x" * 100_000, "com/fr/", "allow"),
        "http://a.net/ab": ("a.net", "/ab", "net/ab", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        make_df(spark, "url string", zip([*expected] * 2)),
        "host",
        "rule",
        "is_bad",
        "_salt",
    )
    rules = [*URL_RULES, UrlRule("allow", "a.net"), UrlRule("block", "net", "/ab")]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        rows = records(judge_urls(pages_df, make_page_outcomes(spark, {}), rules))
    assert len(rows) == 2 * len(expected)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected[
            row["url"]
        ]
        assert (row["bad_rate"], row["is_bad"]) == (0.5, "theirs")


def test_hosts_with_few_labels_shrink_towards_domain_rate(spark):
    label_counts = {
        f"h{host}.good{domain}.co.uk": (1, 20)
        for domain in range(6)
        for host in range(6)
    }
    label_counts |= {f"h{host}.spam.co.uk": (19, 20) for host in range(30)}
    label_counts |= {
        "unlucky.good0.co.uk": (1, 1),
        "hacked.good1.co.uk": (190, 200),
        "honest.spam.co.uk": (0, 200),
    }
    expected = {
        "http://unlucky.good0.co.uk/": "allow",
        "http://hacked.good1.co.uk/": "block",
        "http://hacked.good1.co.uk/safe": "allow",
        "http://honest.spam.co.uk/": "allow",
        "http://new.spam.co.uk:8080/": "block",
        "http://unknown.test/": "allow",
    }
    rules = [UrlRule("allow", "co.uk", "/safe")]
    verdicts_df = judge_urls(
        make_df(spark, "url string", zip(expected)),
        make_page_outcomes(spark, label_counts),
        rules,
    )
    assert {row["url"]: row["verdict"] for row in records(verdicts_df)} == expected


def test_shrinkage_reduces_error_and_credible_intervals_cover_true_rates(spark):
    rng = random.Random(0)
    true_rates = {}
    label_counts = {}
    for domain in range(40):
        domain_rate = rng.betavariate(2, 3)
        for host in (f"h{i}.d{domain}.test" for i in range(10)):
            true_rates[host] = rng.betavariate(30 * domain_rate, 30 * (1 - domain_rate))
            label_counts[host] = (
                sum(rng.random() < true_rates[host] for _ in range(6)),
                6,
            )
    actual = collect_by_id(
        host_reputation(make_page_outcomes(spark, label_counts)), "host"
    )

    assert all(
        (row["n_bad"], row["n_labelled"]) == label_counts[host]
        for host, row in actual.items()
    )
    raw_error = sum(
        (n_bad / n_labelled - true_rates[host]) ** 2
        for host, (n_bad, n_labelled) in label_counts.items()
    )
    assert (
        sum((actual[host]["bad_rate"] - rate) ** 2 for host, rate in true_rates.items())
        < raw_error / 3
    )
    n_covered = sum(
        actual[host]["bad_rate_low"] <= rate <= actual[host]["bad_rate_high"]
        for host, rate in true_rates.items()
    )
    assert 0.8 < n_covered / len(true_rates) < 0.97


def test_empty_input_returns_no_verdicts(spark):
    assert (
        records(
            judge_urls(make_df(spark, "url string", []), make_page_outcomes(spark, {}))
        )
        == []
    )


def reference_posteriors(
    nodes: dict[tuple, tuple[float, float]],
) -> dict[tuple, tuple[float, float]]:
    """Return each node's posterior (alpha, alpha + beta), given (bad, labelled) counts keyed by path from the root."""
    if list(nodes) == [()]:
        return {(): (1 + nodes[()][0], 2 + nodes[()][1])}
    within = between = 0.0
    for parent in {path[:-1] for path in nodes}:
        rates = [
            (n_bad / n_pages, n_pages)
            for path, (n_bad, n_pages) in nodes.items()
            if path[:-1] == parent and n_pages > 1
        ]
        if len(rates) > 1:
            within += sum(
                rate * (1 - rate) * n_pages / (n_pages - 1) for rate, n_pages in rates
            )
            between += sum(
                rate_a * (1 - rate_b)
                for (rate_a, _), (rate_b, _) in permutations(rates, 2)
            ) / (len(rates) - 1)
    strength = (
        min(max(within / max(between - within, 1e-12), 1), 200) if between else 10
    )

    effective_counts = {
        path: np.array(counts) * (strength + 1) / (strength + max(counts[1], 1))
        for path, counts in nodes.items()
    }
    parents = reference_posteriors(
        {
            path[:-1]: sum(
                effective_counts[child] for child in nodes if child[:-1] == path[:-1]
            )
            for path in nodes
        }
    )
    leave_one_out = {
        path: parents[path[:-1]] - effective_counts[path] for path in nodes
    }
    return {
        path: strength / (strength + leave_one_out[path][1] + 1) * leave_one_out[path]
        + nodes[path]
        for path in nodes
    }


def test_posteriors_bounds_and_verdicts_match_reference(spark):
    rng, label_counts = random.Random(4), {}
    for suffix, domain, host in product(
        ("net", "co.uk", "info"), "abcd", ("www", "m", "blog")
    ):
        n_labelled, rate = rng.choice([0, 1, 4, 30]), (
            0.9 if domain == "a" or suffix == "info" else 0.2
        )
        label_counts[suffix, domain, host] = (
            sum(rng.random() < rate for _ in range(n_labelled)),
            n_labelled,
        )
    pages_df = make_page_outcomes(
        spark, {".".join(path[::-1]): counts for path, counts in label_counts.items()}
    )
    actual = collect_by_id(judge_urls(pages_df, pages_df), "host")
    for path, (alpha, total) in reference_posteriors(label_counts).items():
        row, sample = actual[".".join(path[::-1])], np.random.default_rng(0).beta(
            alpha, total - alpha, 200_000
        )
        assert row["bad_rate"] == pytest.approx(alpha / total)
        assert np.mean(sample < row["bad_rate_low"]) == pytest.approx(0.05, abs=0.003)
        assert row["verdict"] == (
            "block" if np.quantile(sample, 0.05) > 0.5 else "allow"
        )
    assert {row["verdict"] for row in actual.values()} == {"allow", "block"}


def test_url_verdicts_ignores_clashing_columns_and_does_not_truncate_long_urls(
    spark, tmp_path
):
    path = f"/{'x/' * 50_000}7"
    pages_df = make_df(spark, "page_id long, url string", [(1, f"http://a.net{path}")])
    labels_df = make_df(spark, "doc_id long, quality long, toxic long", [(7, 0, 0)])
    with_clashing_columns(pages_df, "doc_id", "quality").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    with_clashing_columns(labels_df, "url", "is_bad").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    [row] = records(url_verdicts(spark, str(tmp_path)))
    assert row["path"] == path and row["bad_rate"] > 0.5
