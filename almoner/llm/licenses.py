"""License detection by the digest of normalized text, using only Spark SQL expressions.

Matching is exact: a whole document, run of paragraphs, paragraph or line must equal a known text,
ignoring the copyright holder's name and whatever ``normalize_license_text`` removes. Text that only
mentions a license, or modifies it, does not match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.lookups import collection_literal
from almoner.llm.expressions import bind, null_to_empty, make_struct, expand_struct
from almoner.llm.frames import create_literal_df, text_hash
from almoner.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    EQUIVALENT_SPELLINGS,
    LICENSES,
    LONG_LICENSE_DIGESTS,
    NOTICE_PREFIXES,
    SPDX_TAG_TEMPLATES,
)
from almoner.operators.bounded import collect_bounded
from almoner.operators.joins import join_evenly
from almoner.operators.rows import union_all
from almoner.session import materialize

AMENDED, UNKNOWN = "amended", "unknown"
# Texts with at least this many alphanumerics are also searched for inside documents; each adds a check per paragraph.
LONG_TEXT_LETTERS, MAX_LONG_TEXTS = 300, 10_000

# Matches a copyright statement, optionally after comment markers, but not a wrapped line starting "copyright notice".
# The match stops at the end of the sentence, except after an initial or when an address or more holders follow.
_COPYRIGHT_PATTERN = (
    r"\n[^\p{L}\p{N}\n]{0,40}?(?:©|\(c\)[ \t]*[0-9]"
    r"|copyright[ \t:]*+(?<=[ \t:]|(?=[(©]))"
    r"(?![\r\n]|(?:notice|holder|owner|law|licen[cs]e|interest|and|or|in|of)s?\b))"
    r"[^\n]*?(?=all rights reserved|licen[cs]ed under|permission is|spdx-|\n|\z"
    r"|(?:;|(?<![ .]\p{L})\.)[ \t]++(?![<(]|https?:|and\b|or\b))"
)
_LIST_MARKER_PATTERN = r"\n[^\p{L}\p{N}\n]*+(?:[0-9]{1,2}[.)]|[a-z]\))(?=[ \t])"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"
# Short licenses with this liability disclaimer allow the holder's name in three places.
_DISCLAIMER_PREFIX = "innoeventshall"
# In alphanumeric characters. A longer name is treated as additional terms, so the text does not match.
_MAX_NAME_LENGTH = 160
_NAME_PATTERN = f".{{1,{_MAX_NAME_LENGTH}}}?"
_HOLDER_REPLACEMENTS = {
    f"(?:neitherthenames?of{_NAME_PATTERN}may|thenames?of{_NAME_PATTERN}maynot)beusedtoendorse": "nonamemaybeusedtoendorse",
    f"softwareisprovidedby{_NAME_PATTERN}asisandany": "softwareisprovidedasisandany",
    f"{_DISCLAIMER_PREFIX}{_NAME_PATTERN}beliable": f"{_DISCLAIMER_PREFIX}anyonebeliable",
}
_ANCHOR_LENGTH = 32


def normalize_license_text(text: Column) -> Column:
    """Lowercase the text, standardize spelling, and strip copyright statements, list markers, punctuation and spaces.

    Only alphanumerics and line breaks remain. Line breaks are kept so that paragraphs and lines can be matched too.
    """
    text = F.concat(F.lit("\n"), F.lower(null_to_empty(text)))
    text = F.regexp_replace(
        F.regexp_replace(text, _COPYRIGHT_PATTERN, "\n"), _LIST_MARKER_PATTERN, "\n"
    )
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(spelling))
    return F.regexp_replace(text, r"[^a-z0-9\n\p{L}]+", "")


def _license_digest(normalized: Column) -> Column:
    """Return a SHA-256 that ignores line breaks, holder names and "all rights reserved" (unless it is the whole text)."""

    def hash_terms(single_line: Column) -> Column:
        anonymized = single_line
        for pattern, replacement in _HOLDER_REPLACEMENTS.items():
            anonymized = F.regexp_replace(anonymized, pattern, replacement)
        terms = F.replace(
            F.when(single_line.contains(_DISCLAIMER_PREFIX), anonymized).otherwise(
                single_line
            ),
            F.lit(_RIGHTS_RESERVED_TEXT),
        )
        return F.sha2(
            F.when(single_line == _RIGHTS_RESERVED_TEXT, single_line).otherwise(terms),
            256,
        )

    return bind(F.replace(normalized, F.lit("\n")), hash_terms)


def canonical_digest(text: Column) -> Column:
    """Return a digest that is equal for texts whose differences do not affect the license terms."""
    return _license_digest(normalize_license_text(text))


def _letters(normalized: Column) -> Column:
    return F.replace(F.replace(normalized, F.lit("\n")), F.lit(_RIGHTS_RESERVED_TEXT))


def _build_excerpt_patterns(catalog: DataFrame) -> Column:
    """Return the ``ending`` of each long catalog text and a regex ``pattern`` matching a span of about its length."""
    tolerance = len(_HOLDER_REPLACEMENTS) * _MAX_NAME_LENGTH
    anchors = catalog.select("opening", "ending", "letters").dropna()

    def build_pattern(opening: str, ending: str, length: int) -> str:
        # Paragraph breaks are encoded as spaces and may occur anywhere.
        body = f".{{{max(length - tolerance, 0)},{2 * length + tolerance}}}?"
        return " *".join(opening) + body + " *".join(ending) + r"(?= |\z)"

    long_texts = collect_bounded(
        anchors.distinct(), MAX_LONG_TEXTS, "long licence texts"
    )
    patterns = [
        {"ending": row.ending, "pattern": build_pattern(*row)} for row in long_texts
    ]
    return collection_literal(
        patterns, "array<struct<ending: string, pattern: string>>"
    )


def _extract_excerpts(normalized: Column, patterns: Column) -> Column:
    """Extract every span from a long text's opening to its ending, provided the span ends at a paragraph boundary."""

    def filter_by_ending(suffixes: Column) -> Column:
        return F.filter(
            patterns,
            lambda entry: F.exists(
                suffixes, lambda suffix: entry["ending"].endswith(suffix)
            ),
        )

    def extract(paragraphs: Column) -> Column:
        suffixes = F.transform(
            F.array_remove(F.split(paragraphs, " "), ""),
            lambda paragraph: F.right(paragraph, F.lit(_ANCHOR_LENGTH)),
        )
        candidates = bind(suffixes, filter_by_ending)
        excerpts = F.flatten(
            F.transform(
                candidates,
                lambda entry: F.regexp_extract_all(paragraphs, entry["pattern"], 0),
            )
        )
        return F.transform(excerpts, lambda excerpt: F.replace(excerpt, F.lit(" ")))

    return bind(
        F.replace(F.replace(normalized, F.lit("\n\n"), F.lit(" ")), F.lit("\n")),
        extract,
    )


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id``, ``category``, ``titled`` and ``text`` for each notice and standard text, titled or not."""
    rows = (
        {
            "license_id": license_id,
            "category": category,
            "texts": texts,
            "names": [license_id, *aliases],
        }
        for license_id, (category, texts, aliases) in LICENSES.items()
    )
    schema = "license_id: string, category: string, texts: array<string>, names: array<string>"

    def cross_concat(prefixes: Column, suffixes: Column, separator: str) -> Column:
        by_prefix = F.transform(
            prefixes,
            lambda prefix: F.transform(
                suffixes, lambda suffix: F.concat_ws(separator, prefix, suffix)
            ),
        )
        return F.flatten(by_prefix)

    names = cross_concat(F.col("names"), F.lit(["", "License"]), " ")
    titled = cross_concat(
        cross_concat(F.lit(["", "The"]), names, " "), F.col("texts"), "\n"
    )
    untitled = F.concat("texts", cross_concat(F.lit(NOTICE_PREFIXES), names, " "))
    variants = F.explode(
        F.create_map(F.lit(True), titled, F.lit(False), untitled)
    ).alias("titled", "texts")
    licenses = create_literal_df(spark, rows, schema).select(
        "license_id", "category", variants
    )
    return licenses.select(
        "license_id", "category", "titled", F.explode("texts").alias("text")
    )


def _catalog_with_digests(catalog: DataFrame) -> DataFrame:
    """Compute a catalog's ``digest``, plus the ``opening``, ``ending`` and ``letters`` used to extract long texts."""
    if "digest" in catalog.columns:
        return catalog
    # A titled text contains its untitled variant, so only the untitled one needs to be searched for.
    is_searchable = ~F.col("titled") if "titled" in catalog.columns else F.lit(True)

    def build_fingerprint(normalized: Column) -> Column:
        alphanumerics = F.when(
            is_searchable & (F.length(normalized) >= LONG_TEXT_LETTERS),
            _letters(normalized),
        )
        anchors = {
            "opening": F.left(alphanumerics, F.lit(_ANCHOR_LENGTH)),
            "ending": F.right(alphanumerics, F.lit(_ANCHOR_LENGTH)),
        }
        return make_struct(
            digest=_license_digest(normalized),
            letters=F.length(alphanumerics),
            **anchors,
        )

    return catalog.select(
        "license_id",
        "category",
        expand_struct(bind(normalize_license_text(F.col("text")), build_fingerprint)),
    )


def standard_digests(spark: SparkSession) -> DataFrame:
    """Return ``license_id``, ``category`` and ``digest`` for the standard texts, notices and long licenses."""
    schema = "license_id: string, category: string, letters: int, opening: string, ending: string, digest: string"
    column_names = [field.split(":")[0].strip() for field in schema.split(",")]
    long_licenses = create_literal_df(
        spark,
        (dict(zip(column_names, entry)) for entry in LONG_LICENSE_DIGESTS),
        schema,
    )
    return _catalog_with_digests(standard_licenses(spark)).unionByName(long_licenses)


def _with_license_tags(digests: DataFrame) -> DataFrame:
    """Extend a catalog with the digests of the SPDX tags for its licenses."""
    tags = F.array(
        *(F.format_string(template, "license_id") for template in SPDX_TAG_TEMPLATES)
    )
    tag_texts = (
        digests.select("license_id", "category")
        .distinct()
        .withColumn("text", F.explode(tags))
    )
    return union_all([digests, _catalog_with_digests(tag_texts)])


def _has_additional_terms(matches: Column, doc_length: Column) -> Column:
    """Check whether a document contains a long license text plus unmatched text that is no longer than it."""

    def is_longest(match: Column) -> Column:
        return ~F.exists(
            matches,
            lambda other: (other["id"] == match["id"])
            & (other["letters"] > match["letters"]),
        )

    unmatched_length = doc_length - F.aggregate(
        F.filter(matches, is_longest),
        F.lit(0),
        lambda acc, match: acc + match["letters"],
    )
    max_match_length = F.array_max(matches["letters"])
    return (
        (max_match_length >= LONG_TEXT_LETTERS)
        & unmatched_length.between(1, max_match_length)
    ).eqNullSafe(True)


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect the ``catalog`` licenses (``license_id``, ``category``, ``digest`` or ``text``) in each document.

    Returns ``doc_id``, the full text's ``canonical_digest``, ``is_license_text`` (whether that digest is in
    the catalog), the sorted ``licenses``, and the most restrictive ``category``, or ``unknown``. "All rights
    reserved" determines the category only if no other license matches. ``has_rider`` flags a long license
    accompanied by shorter unrecognized text; since that may change its terms, the category is ``amended``.

    Null and empty texts match nothing, and texts of any length are scanned in full. Rows are deduplicated
    on id and text, other columns are ignored, and empty input gives empty output.
    """
    digests = _with_license_tags(
        standard_digests(docs.sparkSession)
        if catalog is None
        else _catalog_with_digests(catalog)
    )
    digests = materialize(
        digests.filter(F.col("digest") != _license_digest(F.lit("")))
        .dropna(subset="license_id")
        .distinct()
    )
    patterns = _build_excerpt_patterns(digests)

    def split_into_parts(normalized: Column) -> Column:
        # The full text comes first; deduplicating avoids hashing it again when it is a single paragraph.
        fragments = (
            _extract_excerpts(normalized, patterns),
            F.split(normalized, "\n\n"),
            F.split(normalized, "\n"),
        )
        return F.array_distinct(F.concat(F.array(normalized), *fragments))

    def build_fingerprint(part: Column) -> Column:
        return make_struct(
            digest=_license_digest(part), letters=F.length(_letters(part))
        )

    fingerprints = F.transform(
        bind(normalize_license_text(F.col("text")), split_into_parts), build_fingerprint
    )
    is_full_text = F.col("part") == 0
    is_match = F.col("license_id").isNotNull()
    restrictiveness = F.coalesce(
        F.nullif(
            F.array_position(F.lit(list(CATEGORIES)), F.col("category")), F.lit(0)
        ),
        F.lit(99),
    )
    category_priority = F.struct(
        F.col("license_id") != ALL_RIGHTS_RESERVED, restrictiveness, "category"
    )
    keyed_docs = docs.select("doc_id", text_hash(), "text")
    hashed_parts = keyed_docs.select(
        "doc_id", "text_hash", F.posexplode(fingerprints).alias("part", "own")
    ).select("*", "own.*")
    matches = F.collect_set(
        F.when(is_match, make_struct(id=F.col("license_id"), letters=F.col("letters")))
    )
    return (
        join_evenly(
            hashed_parts.drop("own"),
            digests.select("license_id", "category", "digest"),
            ["digest"],
            "left",
        )
        .filter(is_full_text | is_match)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_digest"),
            F.bool_or(is_full_text & is_match).alias("is_license_text"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
            F.coalesce(
                F.max(F.when(is_match, category_priority))["category"], F.lit(UNKNOWN)
            ).alias("category"),
            _has_additional_terms(matches, F.max("letters")).alias("has_rider"),
        )
        .withColumn(
            "category", F.when(F.col("has_rider"), AMENDED).otherwise(F.col("category"))
        )
        .drop("text_hash")
    )
