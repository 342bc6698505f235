"""Test URL rules against a reference matcher and host reputation against known rates. All hosts are fictitious."""

import re

import numpy as np
import pytest

from almoner.llm import plans, url_filter
from almoner.llm.url_filter import UrlRule, fit_reputation, classify_urls, score_hosts
from almoner.operators.bounded import create_local_df
from tests.llm.support import (
    generate_text,
    sorted_tuples,
    with_clashing_columns,
    disable_broadcast_joins,
)
from tests.support import apply_column_function, read_table_records


def labelled_pages_df(spark, counts):
    """Build a DataFrame of labelled pages from per-host (bad, total) page counts, plus a few invalid rows."""
    rows = [
        (f"http://{host}/{n}", bool(n < bad))
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    rows += [(None, True), ("no host", True), ("http://a.test/", None)]
    return create_local_df(spark, rows, "url string, is_bad boolean")


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string")


def reference_rule_match(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in plans.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (host, path, rule.name, rule.verdict) if rule else (host, path, None)


def test_hosts_are_split_at_public_suffix(spark):
    expected = {
        "a.b.example.com": ("a.b.example.com", "example.com", "com"),
        "user:pw@shop.example.co.uk.:8080": (
            "shop.example.co.uk",
            "example.co.uk",
            "co.uk",
        ),
        "a.example.com.sg": ("a.example.com.sg", "example.com.sg", "com.sg"),
        "ann.github.io": ("ann.github.io", "ann.github.io", "github.io"),
        "192.0.2.7:80": ("192.0.2.7", "192.0.2.7", ""),
        "[2001:db8::1]": ("[2001:db8::1]", "[2001:db8::1]", ""),
        "localhost": ("localhost",) * 3,
        "": ("",) * 3,
    }
    actual = apply_column_function(spark, url_filter.host_levels, expected)
    assert [tuple(levels.values()) for levels in actual] == list(expected.values())


@pytest.mark.parametrize("probability", [0.05, 0.5, 0.95])
def test_beta_quantiles_match_empirical_quantiles(spark, probability):
    shapes = [
        [1.0, 1.0],
        [2.5, 0.8],
        [0.05, 30.0],
        [3.0, 40.0],
        [20.0, 4.0],
        [900.0, 700.0],
        [60.0, 0.01],
    ]
    expected = [
        np.quantile(np.random.default_rng(0).beta(*shape, 200_000), probability)
        for shape in shapes
    ]
    actual = apply_column_function(
        spark,
        lambda shape: url_filter.beta_quantile(shape[0], shape[1], probability),
        shapes,
        "array<double>",
    )
    assert actual == pytest.approx(expected, abs=0.012)


def test_shrinkage_estimates_have_lower_error_than_observed_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    counts = {}
    for domain in range(120):
        domain_rate = rng.beta(1.5, 3)
        for index in range(8):
            host, total = (
                f"h{index}.d{domain}.{('test', 'example')[domain % 2]}",
                rng.integers(1, 15),
            )
            true_rates[host] = rng.beta(20 * domain_rate, 20 * (1 - domain_rate))
            counts[host] = (rng.binomial(total, true_rates[host]), total)
    reputation = fit_reputation(labelled_pages_df(spark, counts))
    scores = score_hosts(
        create_local_df(spark, zip(true_rates), "host string"), reputation
    ).collect()
    observed_mse = np.mean(
        [(bad / total - true_rates[host]) ** 2 for host, (bad, total) in counts.items()]
    )
    assert (
        np.mean([(row.bad_rate - true_rates[row.host]) ** 2 for row in scores])
        < 0.35 * observed_mse
    )
    assert (
        0.9
        < np.mean([row.bad_rate_floor <= true_rates[row.host] for row in scores])
        < 0.99
    )
    assert (
        10 < reputation.strengths["site"] < 50
        and 2 < reputation.strengths["domain"] < 9
    )


def test_verdicts_use_reputation_unless_overridden_by_rules(spark):
    counts = {f"h{n}.good{n % 10}.test": (n % 4, 20) for n in range(60)}
    counts |= {f"h{n}.farm.test": (19, 20) for n in range(9)}
    counts |= {"unlucky.good1.test": (2, 2), "huge.good2.test": (3000, 3000)}
    expected = {
        "unlucky.good1.test/": ("allow", "site"),
        "huge.good2.test/": ("block", "site"),
        "new.good2.test/": ("allow", "domain"),
        "H1.FARM.test:8080/": ("block", "site"),
        "new.farm.test/": ("block", "domain"),
        "new.farm.test/reviewed/1": ("allow", "domain"),
        "new.test/": ("allow", "suffix"),
        "new.example/": ("allow", "corpus"),
    }
    with disable_broadcast_joins(spark):
        urls_df = pages(
            spark, enumerate(f"http://{host_and_path}" for host_and_path in expected)
        )
        rules = [UrlRule("allow", "farm.test", "/reviewed/")]
        classified_df = classify_urls(
            urls_df, fit_reputation(labelled_pages_df(spark, counts)), rules
        )
        assert [
            (row.verdict, row.rated_by) for row in sorted(classified_df.collect())
        ] == list(expected.values())


def test_classifies_edge_case_urls_without_labels(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "HTTP://A.Example.NET/en/?x",
        "x://example.net/EN/",
    ]
    urls += [
        "x://a.net",
        "x://net/",
        "x://a.net:80/",
        "x://internet/",
        "x://anexample.com/de/",
        "x://É.org/fr/#y",
    ]
    urls += ["x?to=y://a.net/\n/" + "z" * 10**5]
    rows = [*enumerate(urls), (None, urls[4]), (4, urls[4])]
    reputation = fit_reputation(labelled_pages_df(spark, {}))
    classified_df = classify_urls(
        with_clashing_columns(pages(spark, rows), "host", "rule"),
        reputation,
        plans.URL_RULES,
    )
    expected = (
        (page_id, *reference_rule_match(url), "allow")[:5] for page_id, url in rows
    )
    assert sorted_tuples(row[:5] for row in classified_df.collect()) == sorted_tuples(
        expected
    )
    assert classify_urls(pages(spark, []), reputation).count() == 0


def test_large_rule_table_is_applied_via_join(spark):
    rules_df = spark.range(100_000).selectExpr(
        "'block' AS verdict", "concat('h', id, '.test') AS host", "'/' AS path"
    )
    allow_rules_df = create_local_df(
        spark,
        [("allow", "h7.test", "/"), ("allow", "a.h7.test", "/ok")],
        rules_df.schema.toDDL(),
    )
    urls_df = pages(
        spark,
        enumerate(
            [
                "x://a.h7.test/",
                "x://b.a.h7.test/okay",
                "x://h99999.test/",
                "x://h100000.test/",
            ]
        ),
    )
    actual = sorted(
        classify_urls(
            urls_df,
            fit_reputation(labelled_pages_df(spark, {})),
            rules_df.union(allow_rules_df),
        ).collect()
    )
    assert [row.verdict for row in actual] == ["block", "allow", "block", "allow"]
    assert [row.rule for row in actual] == [
        "h7.test/",
        "a.h7.test/ok",
        "h99999.test/",
        None,
    ]


def test_page_labels_use_paragraph_text_and_ignore_hostname(spark):
    expected = {
        f"<p>{generate_text(1, 30)} <b>Online CASINO</b>": True,
        f"<p>{generate_text(0, 50_000)} cheap-pills": True,
        f"<p>{'buy it now ' * 30}</p>": True,
        f"<P class=a>{generate_text(1, 30)}<p>oil spills and alphabets at casino.test</p><footer>casino</footer>": False,
        f"<script>'<p>casino'</script><p>{generate_text(1, 30)}": False,
        "<div>no paragraph</div>": None,
        "": None,
        None: None,
    }
    rows = (
        (f"http://casino.test/{index}", html) for index, html in enumerate(expected)
    )
    labelled_df = url_filter.label_pages_by_content(
        create_local_df(spark, rows, "url string, html string")
    )
    assert [row.is_bad for row in sorted(labelled_df.collect())] == list(
        expected.values()
    )


def test_full_table_matches_reference(spark, data_dir):
    verdicts = {
        row.page_id: row for row in plans.url_verdicts(spark, data_dir).collect()
    }
    for page in read_table_records(data_dir, "pages"):
        row, expected = verdicts.pop(page["page_id"]), reference_rule_match(page["url"])
        assert row[1 : 1 + len(expected)] == expected
        assert row.rule or (row.verdict == "block") == (row.bad_rate_floor > 0.5)
    assert not verdicts


def reference_posterior_means(counts, strengths):
    """Compute each three-label host's posterior mean by message passing over the suffix/domain/site tree."""
    leaves = {
        tuple(reversed(host.split("."))): np.array([bad, total - bad])
        for host, (bad, total) in counts.items()
    }

    def prior_strength(node):
        return strengths[url_filter.LEVELS[-len(node)]]

    def evidence(node):
        children = {
            leaf[: len(node) + 1] for leaf in leaves if leaf[: len(node)] == node
        }
        return leaves[node] if node in leaves else sum(map(message_to_parent, children))

    def message_to_parent(node):
        return (
            evidence(node)
            * (prior_strength(node) + 1)
            / (prior_strength(node) + evidence(node).sum())
        )

    def posterior(node):
        if not node:
            return evidence(node) + 0.5
        leave_one_out = posterior(node[:-1]) - message_to_parent(node)
        return leave_one_out * prior_strength(node) / (
            leave_one_out.sum() + prior_strength(node) + 1
        ) + evidence(node)

    return {
        ".".join(reversed(leaf)): posterior(leaf)[0] / posterior(leaf).sum()
        for leaf in leaves
    }


def test_posterior_means_match_reference(spark):
    rng, counts = np.random.default_rng(0), {}
    for index in range(40):
        total = int(rng.integers(1, 30))
        domain = index % 7
        host = (
            f"site{index}.domain{domain}.{('test', 'example', 'invalid')[domain % 3]}"
        )
        counts[host] = int(rng.binomial(total, rng.beta(1 + domain, 6))), total
    reputation = fit_reputation(labelled_pages_df(spark, counts))
    scores_df = score_hosts(
        create_local_df(spark, zip(counts), "host string"), reputation
    )
    assert dict(scores_df.select("host", "bad_rate").collect()) == pytest.approx(
        reference_posterior_means(counts, reputation.strengths)
    )
