"""Filter URLs with curated allow/block rules, falling back to host reputation. Implemented entirely in Spark SQL.

Reputation is a hierarchical beta-binomial model: a host's bad-page rate has a beta prior centred on its
registered domain, the domain's on its public suffix, and the suffix's on the whole corpus. Prior strengths
are estimated from the data. A host is blocked only when the lower credible bound on its rate is too high,
so two bad pages are not enough to block it, while a new host in a bad domain inherits that domain's reputation.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm import quality
from almoner.llm.expressions import (
    bind,
    null_to_empty,
    make_struct,
    expand_struct,
    url_host,
    url_path,
)
from almoner.llm.frames import salted_left_join
from almoner.operators.bounded import create_local_df
from almoner.operators.joins import join_evenly
from almoner.session import materialize, store

LEVELS = ("site", "domain", "suffix")

# Public suffixes of shared hosting platforms. Every TLD also counts as a suffix, as do the ccTLD second levels below.
PUBLIC_SUFFIXES = ("blogspot.com", "github.io", "wordpress.com")
_COUNTRY_SUFFIX = r"(^|\.)(ac|co|com|edu|gov|net|org)\.[a-z]{2}\z"
# Terms typical of advertising, clickbait and tracking pages.
SPAM_TERMS = (
    "adult bets betting casino cialis jackpot payday pills porn spam viagra xxx".split()
)
_PARAGRAPH = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1|\z)|<p\b[^>]*+>(.*?)(?=</?(?:p|div|body)\b|\z)"

# Bounds on the intraclass correlation, i.e. the fraction of variance that lies between the groups of a level.
_CORRELATION_LIMITS = (0.001, 0.5)
# Cap each group's weight at this many pages when estimating the correlation, so the largest group does not dominate.
_FULL_WEIGHT_PAGES = 20.0
# The closed-form quantile needs a shape parameter above 1/9; clamping to this only makes the bound more conservative.
_MIN_SHAPE = 0.112


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Reputation:
    """Per-level tables of posterior ``alpha`` (bad) and ``beta`` (good), and per-level prior strengths in pages."""

    tables: dict[str, DataFrame]
    strengths: dict[str, float]
    corpus: tuple[float, float]
    public_suffixes: Sequence[str]


def host_levels(
    host: Column, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> Column:
    """Parse a host into a struct of ``site``, registered ``domain`` and public ``suffix``.

    ``site`` is the host without userinfo, port or trailing dot. An IP address is its own domain, with an empty suffix.
    """
    depths = range(
        max((suffix.count(".") + 1 for suffix in public_suffixes), default=1), 1, -1
    )

    def parse_levels(site: Column) -> Column:
        def split_at(depth: int) -> Column:
            domain = F.substring_index(site, ".", -depth - 1)
            suffix = F.substring_index(site, ".", -depth)
            return make_struct(site=site, domain=domain, suffix=suffix)

        ip_match = F.when(
            site.rlike(r"^\[|^[0-9.]+\z"),
            make_struct(site=site, domain=site, suffix=F.lit("")),
        )
        suffix_matches = (
            F.when(
                F.substring_index(site, ".", -depth).isin(*public_suffixes),
                split_at(depth),
            )
            for depth in depths
        )
        return F.coalesce(
            ip_match,
            *suffix_matches,
            F.when(site.rlike(_COUNTRY_SUFFIX), split_at(2)),
            split_at(1),
        )

    return bind(
        F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""),
        parse_levels,
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a beta quantile in closed form, treating the cube roots of two gamma variates as normal (Paulson)."""
    z = NormalDist().inv_cdf(probability)
    if z > 0:
        return 1 - beta_quantile(beta, alpha, 1 - probability)
    var_a = 1 / (9 * alpha)
    var_b = 1 / (9 * F.greatest(beta, F.lit(_MIN_SHAPE)))
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a * mean_a - z * z * var_a
    root = margin / (
        mean_a * mean_b - z * F.sqrt(var_b * margin + var_a * mean_b * mean_b)
    )
    odds = 9 * alpha * var_b * F.pow(root, 3)
    return F.when((mean_a > 0) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _estimate_prior_strength(counts_df: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate a level's prior strength, in pages, by the method of moments over all its groups (Kleinman).

    Solves for the intraclass correlation that explains the variance between sibling groups beyond sampling noise.
    """
    pages = F.col("pages")
    rate = F.col("bad") / pages
    weight = F.least(pages, F.lit(_FULL_WEIGHT_PAGES))
    total_weight = F.sum(weight)
    mean = F.sum(weight * rate) / total_weight

    def expected_sum_of_squares(variance_fraction: Column) -> Column:
        weighted = weight * variance_fraction
        return (
            mean
            * (1 - mean)
            * (F.sum(weighted) - F.sum(weight * weighted) / total_weight)
        )

    parent_stats_df = counts_df.groupBy(*parent_cols).agg(
        (F.sum(weight * rate * rate) - total_weight * mean * mean).alias("spread"),
        expected_sum_of_squares(1 / pages).alias("by_chance"),
        expected_sum_of_squares(F.lit(1.0)).alias("at_most"),
    )
    observed_ss, sampling_ss, max_ss = parent_stats_df.agg(
        F.sum("spread"), F.sum("by_chance"), F.sum("at_most")
    ).first()
    min_correlation, max_correlation = _CORRELATION_LIMITS
    is_identifiable = max_ss is not None and max_ss - sampling_ss > 1e-9
    correlation = (
        (observed_ss - sampling_ss) / (max_ss - sampling_ss)
        if is_identifiable
        else max_correlation
    )
    return 1 / min(max(correlation, min_correlation), max_correlation) - 1


def _prior_from_parent(
    alpha: Column, beta: Column, strength: float
) -> tuple[Column, Column]:
    """Return a child's prior: the parent's mean, with variance from both the parent's uncertainty and its children."""
    scale = strength / (alpha + beta + strength + 1)
    return alpha * scale, beta * scale


def fit_reputation(
    labelled_df: DataFrame, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> Reputation:
    """Fit the model on labelled pages (``url``, boolean ``is_bad``), using every row that has a label and a host.

    Counts are discounted as they are rolled up the hierarchy, so one very large host does not dominate its domain.
    Priors are propagated down with the child's own contribution left out, so no page is counted twice.
    """
    hosts_df = (
        labelled_df.select(url_host(F.col("url")).alias("host"), "is_bad")
        .dropna()
        .filter("host != ''")
    )
    counts_df = hosts_df.groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if("is_bad").alias("bad")
    )
    levels = expand_struct(host_levels(F.col("host"), public_suffixes))
    counts_df = counts_df.select("pages", "bad", F.lit(1.0).alias("say"), levels)
    pages = F.col("pages")
    bad = F.col("bad")
    weight = F.col("say")

    level_counts, strengths = {}, {}
    for depth, level in enumerate(LEVELS):
        totals = F.sum(weight * pages).alias("pages"), F.sum(weight * bad).alias("bad")
        counts_df = store(
            counts_df.groupBy(*LEVELS[depth:]).agg(*totals), f"{level}-outcomes"
        )
        strength = strengths[level] = _estimate_prior_strength(
            counts_df, LEVELS[depth + 1 :]
        )
        counts_df = level_counts[level] = counts_df.withColumn(
            "say", (strength + 1) / (strength + pages)
        )

    corpus = tuple(
        0.5 + (total or 0)
        for total in counts_df.agg(
            F.sum(weight * bad), F.sum(weight * (pages - bad))
        ).first()
    )
    tables, parent = {}, None
    for level in reversed(LEVELS):
        if parent is None:
            counts_df = level_counts[level].withColumns(
                {"alpha": F.lit(corpus[0]), "beta": F.lit(corpus[1])}
            )
        else:
            counts_df = salted_left_join(
                level_counts[level], tables[parent], [parent], [level]
            )
        alpha, beta = _prior_from_parent(
            F.col("alpha") - weight * bad,
            F.col("beta") - weight * (pages - bad),
            strengths[level],
        )
        posteriors_df = counts_df.select(
            level, (alpha + bad).alias("alpha"), (beta + pages - bad).alias("beta")
        )
        tables[level], parent = store(posteriors_df, f"{level}-reputation"), level
    return Reputation(tables, strengths, corpus, public_suffixes)


def score_hosts(
    hosts_df: DataFrame, reputation: Reputation, confidence: float = 0.95
) -> DataFrame:
    """Return each distinct ``host`` with its posterior mean ``bad_rate`` and lower credible bound ``bad_rate_floor``.

    ``rated_by`` names the most specific level that has labelled pages, falling back to ``corpus``.
    """
    levels = expand_struct(host_levels(F.col("host"), reputation.public_suffixes))
    scored_df = hosts_df.select("host").distinct().select("host", levels)
    alpha = F.lit(reputation.corpus[0])
    beta = F.lit(reputation.corpus[1])
    rated_by = F.lit("corpus")
    for level in reversed(LEVELS):
        level_df = reputation.tables[level].toDF(
            level, f"{level}_alpha", f"{level}_beta"
        )
        scored_df = salted_left_join(
            store(scored_df, "hosts"), level_df, [level], ["host"]
        )
        alpha, beta = _prior_from_parent(alpha, beta, reputation.strengths[level])
        alpha = F.coalesce(f"{level}_alpha", alpha)
        beta = F.coalesce(f"{level}_beta", beta)
        rated_by = F.when(F.col(f"{level}_alpha").isNotNull(), level).otherwise(
            rated_by
        )
    posterior_df = scored_df.select(
        "host", alpha.alias("alpha"), beta.alias("beta"), rated_by.alias("rated_by")
    )
    alpha, beta = F.col("alpha"), F.col("beta")
    lower_bound = beta_quantile(alpha, beta, 1 - confidence).alias("bad_rate_floor")
    return posterior_df.select(
        "host", (alpha / (alpha + beta)).alias("bad_rate"), lower_bound, "rated_by"
    )


def _match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the top-priority ``rule`` and its ``verdict`` per matched ``host`` and ``path``, joining on host suffix."""
    rules_df = materialize(
        rules_df.selectExpr(
            "verdict", "host AS suffix", "coalesce(path, '') AS prefix"
        ).dropna()
    )
    max_depth = rules_df.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    candidates_df = join_evenly(
        urls_df.select("host", "path", F.explode(suffixes).alias("suffix")),
        rules_df,
        ["suffix"],
    )
    rule_name = F.concat("suffix", "prefix")
    precedence = F.struct(
        -F.length(rule_name),
        F.col("verdict") != "block",
        rule_name.alias("rule"),
        "verdict",
    )
    matches_df = candidates_df.filter(F.col("path").startswith(F.col("prefix")))
    best_match_df = matches_df.groupBy("host", "path").agg(
        F.min(precedence).alias("first")
    )
    return best_match_df.select("host", "path", "first.rule", "first.verdict")


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``host``, ``path``, matching ``rule``, ``verdict`` and host scores for each row (``page_id``, ``url``).

    The longest matching rule applies, and block takes precedence over allow on ties. If no rule matches,
    a page is blocked when its host's ``bad_rate_floor`` exceeds ``max_bad_rate``. A URL that is null or
    lacks ``://`` gets an empty host and path, and is scored as an unknown host. Duplicate rows are
    preserved, URLs are never truncated, other columns are ignored, and empty input gives empty output.
    Large rule sets can be passed as a DataFrame with the fields of ``UrlRule``.
    """
    urls_df = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    scored_df = salted_left_join(
        urls_df,
        score_hosts(urls_df, reputation, confidence),
        ["host"],
        ["page_id", "path"],
    )
    if not isinstance(rules, DataFrame):
        rules = create_local_df(
            pages.sparkSession,
            map(astuple, rules),
            "verdict string, host string, path string",
        )
    joined_df = join_evenly(
        scored_df,
        store(_match_rules(urls_df, rules), "fitting-rules"),
        ["host", "path"],
        "left",
    )
    verdict = F.coalesce(
        "verdict",
        F.when(F.col("bad_rate_floor") > max_bad_rate, "block").otherwise("allow"),
    )
    classified_df = joined_df.withColumn("verdict", verdict)
    return classified_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "bad_rate",
        "bad_rate_floor",
        "rated_by",
    )


def label_pages_by_content(
    pages: DataFrame,
    policy: quality.Policy = quality.CURRENT_POLICY,
    terms: Sequence[str] = SPAM_TERMS,
) -> DataFrame:
    """Derive heuristic labels for unreviewed pages (``url``, ``html``) from their paragraph text alone.

    ``is_bad`` is true if the text fails the quality policy or contains one of ``terms`` as a whole word.
    The page's own hostname is removed from the text first. The label is null if there is no paragraph text.
    """
    paragraphs = F.array_remove(
        F.regexp_extract_all(null_to_empty(F.col("html")), F.lit(_PARAGRAPH), 2), ""
    )
    plain_text = F.regexp_replace(
        F.array_join(paragraphs, "\n"), r"<[^<>]*+>|&#?\w++;", " "
    )
    texts_df = pages.select(
        "url",
        expand_struct(make_struct(text=F.replace(plain_text, url_host(F.col("url"))))),
    )
    metrics_df = quality.mark_failures(
        texts_df.select(
            "*", expand_struct(quality.compute_text_metrics(F.col("text")))
        ),
        policy.rules,
    )

    def contains_term(lower_text: Column) -> Column:
        # Check for the substring first: it is much faster than the regex and rules out most pages.
        matches = (
            F.when(
                lower_text.contains(term) & lower_text.rlike(rf"\b\Q{term}\E\b"), True
            )
            for term in terms
        )
        return F.coalesce(*matches, F.lit(False))

    is_bad = ~policy.keeps(F.col("failure_bits")) | bind(F.lower("text"), contains_term)
    return metrics_df.select(
        "url", expand_struct(make_struct(is_bad=F.when(F.col("n_words") > 0, is_bad)))
    )
