"""URL filtering by static rules, falling back to an empirical-Bayes host reputation.

Each host, registered domain and suffix has an unknown bad-page rate, drawn from a beta distribution centred
on its parent's rate. The concentration of that distribution is estimated from the labels at each level.
Counts are aggregated bottom-up, then propagated top-down as a leave-one-out prior for each child. A host
with few labels is thus shrunk towards its siblings, while one with many is scored mostly on its own labels.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.beta import beta_quantile
from holdfast.llm.columns import unique_column_name, with_struct_fields
from holdfast.operators.joins import join_dimension
from holdfast.scratch import materialize, releases_scratch

# Common two-label public suffixes. Any single label also counts as a suffix.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "ne.jp",
    "or.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
    "blogspot.com",
    "github.io",
)

_LEVELS = ("host", "domain", "suffix", "web")

# Minimum, default and maximum prior strength, in pages. The default applies when no two siblings have labels to compare.
_WEAKEST_PRIOR = 1.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 200.0


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_after_scheme(pattern: str) -> Column:
    return F.coalesce(F.regexp_extract("url", f"://{pattern}", 1), F.lit(""))


def _extract_host() -> Column:
    return F.translate(
        _extract_after_scheme("([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def _extract_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> dict[str, Column]:
    """Extract a host's registered domain and suffix, ignoring credentials, port and trailing dot."""
    hostname = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    last_labels = {
        count: F.substring_index(hostname, ".", -count) for count in (1, 2, 3)
    }
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*\])$")
    has_two_label_suffix = last_labels[2].isin(list(suffixes))
    return {
        "domain": F.when(is_ip_address, hostname)
        .when(has_two_label_suffix, last_labels[3])
        .otherwise(last_labels[2]),
        "suffix": F.when(is_ip_address, "")
        .when(has_two_label_suffix, last_labels[2])
        .otherwise(last_labels[1]),
        "web": F.lit(""),
    }


def _prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's concentration (``alpha + beta``) at one level by the method of moments.

    The ratio of label disagreement within a child to that between siblings is ``strength / (strength + 1)``.
    """
    within, between = (
        nodes.filter("pages > 1")
        .selectExpr(
            parent_col,
            "bad / pages AS p",
            "1 - bad / pages AS q",
            "pages / (pages - 1) AS correction",
        )
        .groupBy(parent_col)
        .agg(
            F.expr("sum(p * q * correction) AS within"),
            F.expr("try_divide(sum(p) * sum(q) - sum(p * q), count(*) - 1) AS among"),
        )
        .filter("among IS NOT NULL")
        .agg(F.sum("within"), F.sum("among"))
        .first()
    )
    if not between:
        return _USUAL_PRIOR
    return min(
        max(within / max(between - within, 1e-12), _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _posterior_quantile(probability: float) -> Column:
    def quantile(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(beta_quantile(probability, alpha.to_numpy(), beta.to_numpy()))

    return F.arrow_udf(quantile, "double")("alpha", F.expr("total - alpha"))


@releases_scratch
def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the reputation of each ``host`` in ``outcomes`` (``url``, ``is_bad``). A null ``is_bad`` is unlabelled.

    Returns its ``domain``, ``suffix``, ``n_labelled`` and ``n_bad``, the posterior mean ``bad_rate``, and
    ``bad_rate_low`` and ``bad_rate_high``: one-sided credible bounds (posterior quantiles) at ``confidence``.
    """
    label_counts = F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad")
    hosts = outcomes.groupBy(_extract_host().alias("host")).agg(*label_counts)
    nodes = materialize(
        hosts.withColumns(_extract_domain_and_suffix(F.col("host"), suffixes))
    )

    # Bottom-up pass. Down-weight each child so that it counts as at most one draw from the prior, whatever its size.
    levels = []
    for level, parent_col in enumerate(_LEVELS[1:], 1):
        strength = _prior_strength(nodes, parent_col)
        children = nodes.withColumn(
            "weight", (strength + 1) / (strength + F.greatest("pages", F.lit(1)))
        )
        levels.append((children, parent_col, strength))
        weighted_sums = [
            F.sum(F.col("weight") * F.col(name)).alias(name)
            for name in ("pages", "bad")
        ]
        ancestors = [F.min(name).alias(name) for name in _LEVELS[level + 1 :]]
        nodes = materialize(
            children.groupBy(parent_col).agg(*weighted_sums, *ancestors)
        )

    # Top-down pass, starting from a uniform prior. Uncertainty in a parent weakens its children's prior.
    nodes = nodes.withColumns({"alpha": 1 + F.col("bad"), "total": 2 + F.col("pages")})
    for children, parent_col, strength in reversed(levels):
        parents = materialize(
            nodes.selectExpr(
                parent_col, "alpha AS parent_alpha", "total AS parent_total"
            )
        )
        leave_one_out_alpha = F.expr("parent_alpha - weight * bad")
        leave_one_out_total = F.expr("parent_total - weight * pages")
        shrinkage = strength / (strength + leave_one_out_total + 1)
        posterior = {
            "alpha": shrinkage * leave_one_out_alpha + F.col("bad"),
            "total": shrinkage * leave_one_out_total + F.col("pages"),
        }
        nodes = join_dimension(children, parents, parent_col, "inner").withColumns(
            posterior
        )

    return nodes.select(
        *_LEVELS[:-1],
        F.col("pages").alias("n_labelled"),
        F.col("bad").alias("n_bad"),
        F.expr("alpha / total AS bad_rate"),
        _posterior_quantile(1 - confidence).alias("bad_rate_low"),
        _posterior_quantile(confidence).alias("bad_rate_high"),
    )


@releases_scratch
def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add an allow or block ``verdict`` for each page's ``url``, given labelled ``outcomes`` (``url``, ``is_bad``).

    Also adds ``host`` (after the first ``://``, ASCII-lowercased), ``path``, the matching ``rule``, and the
    host's ``bad_rate`` and ``bad_rate_low``. The longest matching rule applies, and block rules win ties.
    If no rule matches, a page is blocked when ``bad_rate_low`` exceeds ``max_bad_rate``.

    Null URLs and URLs without ``://`` have an empty host and path, and all share one reputation.
    With no labels at all, every host has a rate of 0.5 and is allowed. Duplicate outcomes are all counted,
    and duplicate pages get the same verdict. URLs are never truncated.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    reputation = host_reputation(
        unlabelled.unionByName(outcomes.select("url", "is_bad")), confidence, suffixes
    )

    join_key = unique_column_name()
    rates_col = unique_column_name()
    host_rates = materialize(
        reputation.select(
            F.col("host").alias(join_key),
            F.struct("bad_rate", "bad_rate_low").alias(rates_col),
        )
    )
    host, path, rates = (
        F.col(join_key),
        _extract_after_scheme("[^/?#]*([^?#]*)"),
        F.col(rates_col),
    )

    def build_decision(rule: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    decision = F.coalesce(
        *[
            F.when(
                rule.fits(host, path), build_decision(str(rule), F.lit(rule.verdict))
            )
            for rule in rules_by_priority
        ],
        build_decision(
            None, F.when(rates.bad_rate_low > max_bad_rate, "block").otherwise("allow")
        ),
    )
    new_columns = {
        "host": host,
        "path": path,
        "rule": decision.rule,
        "verdict": decision.verdict,
    }
    new_columns |= {"bad_rate": rates.bad_rate, "bad_rate_low": rates.bad_rate_low}
    scored_pages = join_dimension(
        pages.withColumn(join_key, _extract_host()), host_rates, join_key, "left"
    )
    return with_struct_fields(
        scored_pages,
        F.struct(*[column.alias(name) for name, column in new_columns.items()]),
    ).drop(join_key, rates_col)
