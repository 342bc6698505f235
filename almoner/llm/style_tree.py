"""Main-text extraction from web pages using site style trees (based on Yi, Liu and Li, 2003).

All pages of a host are merged into one tree: containers map to the same node if they have the same
position and their parents share a node. A node with the same style and content across pages is boilerplate.
Node importance is measured by entropy and weighted by markup hints, which are the only signal for
hosts with few pages. Branches that score far below the article are pruned.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.llm.expressions import bind, null_to_empty, make_struct, url_host
from almoner.llm.frames import salted_left_join, with_group_aggregates
from almoner.llm.page_outline import Container, Outline, make_outline_parser
from almoner.llm.page_pruning import Page
from almoner.operators import joins
from almoner.session import store

# Prune a branch if its weighted importance is below this fraction of that of the page's highest-scoring container.
THRESHOLD = 0.7
# Presentation is weighted by 1 - ATTENUATION ** n_styles, so it counts more relative to content as styles increase.
ATTENUATION = 0.9

_PAGE_BATCH_SIZE = 256
# Estimated broadcast size per layout and per node.
_LAYOUT_BYTES, _NODE_BYTES = 48, 8
_OUTLINE_SCHEMA = (
    "site long, layout long, nodes array<long>, styles array<long>, parents array<int>, labels array<string>, "
    "marks array<tinyint>, titled array<boolean>, holders array<int>, texts array<string>, link_shares array<float>"
)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def _compute_node_ids(host: str, containers: list[Container]) -> list[int]:
    """Return each container's node id in the site tree. Those without a class or id are identified by their siblings."""
    child_labels: list[list[str]] = [[] for _ in containers]
    for container in containers[1:]:
        child_labels[container.parent].append(container.label)
    child_hashes = [_hash(" ".join(labels)) for labels in child_labels]
    node_ids, occurrences = [_hash(host)], Counter()
    for container in containers[1:]:
        node_key = (
            node_ids[container.parent],
            container.label,
            "." in container.label or child_hashes[container.parent],
        )
        node_ids.append(_hash(f"{node_key} {occurrences[node_key]}"))
        occurrences[node_key] += 1
    return node_ids


def _describe(host: str, outline: Outline) -> dict:
    """Convert a page outline to a row of per-container and per-block arrays."""
    containers = outline.containers
    node_ids = _compute_node_ids(host, containers)
    container_indices, texts, link_densities = (
        zip(*outline.blocks) if outline.blocks else ((), (), ())
    )
    return {
        "site": node_ids[0],
        "layout": _hash(str(node_ids)),
        "nodes": node_ids,
        "styles": [_hash(" ".join(container.style)) for container in containers],
        "parents": [container.parent for container in containers],
        "labels": [container.label for container in containers],
        "marks": [container.mark for container in containers],
        "titled": [container.has_title for container in containers],
        "holders": container_indices,
        "texts": texts,
        "link_shares": link_densities,
    }


def _map_pages(
    df: DataFrame, make_mapper: Callable[[], Callable[[dict], dict]], output_ddl: str
) -> DataFrame:
    """Map each row with a function built once per partition, returning ``page_id``, ``url`` and its output columns."""
    fields = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        map_row = make_mapper()
        for batch in batches:
            for offset in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
                chunk = batch.slice(offset, _PAGE_BATCH_SIZE)
                rows = chunk.drop_columns(["page_id", "url"]).to_pylist()
                result = pa.RecordBatch.from_pylist(
                    list(map(map_row, rows)), arrow_schema
                )
                yield result.add_column(0, "url", chunk["url"]).add_column(
                    0, "page_id", chunk["page_id"]
                )

    return df.mapInArrow(
        map_batches, StructType([*df.select("page_id", "url").schema, *fields])
    )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page (``page_id``, ``url``, ``html``) once into arrays of containers and text blocks."""

    def make_page_parser() -> Callable[[dict], dict]:
        parse_outline = make_outline_parser()
        return lambda page: _describe(page["host"], parse_outline(page["html"]))

    html = F.make_valid_utf8(null_to_empty(F.col("html")))
    # Treat a page without a host as its own site.
    host = F.coalesce(
        F.nullif(url_host(F.col("url")), F.lit("")),
        F.concat(F.lit("/"), F.xxhash64(html)),
    )
    return _map_pages(
        pages.select("page_id", "url", host.alias("host"), html.alias("html")),
        make_page_parser,
        _OUTLINE_SCHEMA,
    )


def build_site_style_trees(outlines: DataFrame) -> DataFrame:
    """Aggregate all pages into one row per ``site`` and ``node``, with importance scores from 0 to 1.

    ``presentation`` is the entropy of the node's styles, and ``content`` is one minus the entropy of its
    blocks' distribution across pages. Both use the site's page count plus one as the log base, so a few
    pages count as weak evidence. Variation in either style or content raises a node's ``importance``.
    """

    def make_style_feature(node: Column, style: Column) -> Column:
        return make_struct(
            node=node, is_style=F.lit(True), feature=style, chars=F.lit(0)
        )

    def make_block_feature(container_index: Column, text: Column) -> Column:
        node = F.col("nodes")[container_index]
        return make_struct(
            node=node,
            is_style=F.lit(False),
            feature=F.xxhash64(text),
            chars=F.length(text),
        )

    def deduplicate_sorted(features: Column) -> Column:
        return F.filter(
            features, lambda feature, i: ~feature.eqNullSafe(F.get(features, i - 1))
        )

    features = F.sort_array(
        F.concat(
            F.zip_with("nodes", "styles", make_style_feature),
            F.zip_with("holders", "texts", make_block_feature),
        )
    )
    page_features = outlines.select(
        "site", F.inline(bind(features, deduplicate_sorted))
    )
    page_count = F.col("count")
    is_style = F.col("is_style")
    nodes = (
        page_features.groupBy(*page_features.columns)
        .count()
        .groupBy("site", "node")
        .agg(
            F.count_if(is_style).alias("n_styles"),
            F.sum(F.when(is_style, page_count)).alias("n_pages"),
            F.sum(F.when(is_style, page_count * F.log(page_count))).alias("style_logs"),
            F.try_divide(
                F.sum(F.col("chars") * page_count * F.log(page_count)),
                F.sum(F.col("chars") * page_count),
            ).alias("spread"),
        )
    )
    nodes = with_group_aggregates(
        store(nodes, "style-nodes"), ["site"], ["node"], site_pages=F.max("n_pages")
    )
    normalizer = F.log1p("site_pages")
    presentation = (
        F.log("n_pages") - F.col("style_logs") / F.col("n_pages")
    ) / normalizer
    content = 1 - F.coalesce(F.col("spread") / normalizer, F.lit(1.0))
    importance = 1 - (1 - content) * (
        1 - (1 - F.pow(F.lit(ATTENUATION), "n_styles")) * presentation
    )
    scores = {
        "presentation": presentation,
        "content": content,
        "importance": importance,
    }
    # Round so that pruning decisions do not depend on floating-point summation order.
    return nodes.select(
        "site",
        "node",
        "n_pages",
        "n_styles",
        *(F.round(v, 6).alias(k) for k, v in scores.items()),
    )


def _layout_importances(outlines: DataFrame, trees: DataFrame) -> DataFrame:
    """Return each distinct ``layout`` with its page count (``n_pages``) and its ``importances`` in node order."""
    layouts = outlines.groupBy("layout", "nodes").agg(F.count("*").alias("n_pages"))
    layouts = layouts.select(
        "layout", "n_pages", F.posexplode("nodes").alias("place", "node")
    )
    scored = salted_left_join(
        layouts, trees.select("node", "importance"), ["node"], ["layout"]
    )
    sorted_scores = F.sort_array(F.collect_list(F.struct("place", "importance")))
    return scored.groupBy("layout", "n_pages").agg(
        sorted_scores["importance"].alias("importances")
    )


def _select_broadcast_layouts(layouts: DataFrame) -> DataFrame:
    """Select the most frequent layouts that fit in half the broadcast limit, summing sizes by log2 page count."""
    log2_bucket = F.floor(F.log2("n_pages"))
    size_bytes = _LAYOUT_BYTES + _NODE_BYTES * F.size("importances")
    bucket_sizes = sorted(
        layouts.groupBy(log2_bucket).agg(F.sum(size_bytes)).collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
        if 2 * total <= joins.BROADCAST_BYTES
    ]
    return layouts.where(log2_bucket.isin(selected_buckets))


def attach_importances(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each page to its layout's ``importances``. Only pages whose layout is too rare to broadcast are shuffled."""
    if joins.fits_broadcast(layouts):
        return outlines.join(F.broadcast(layouts), "layout").drop("n_pages")
    common_layouts = F.broadcast(_select_broadcast_layouts(layouts))
    rare_layout_pages = salted_left_join(
        outlines.join(common_layouts, "layout", "left_anti"),
        layouts,
        ["layout"],
        ["page_id", "url"],
    )
    return (
        outlines.join(common_layouts, "layout")
        .unionByName(rare_layout_pages)
        .drop("n_pages")
    )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are emitted in page order, one per line, with character references decoded and whitespace
    collapsed. Null or empty HTML, or a page without an article, produces empty text. A page without a
    host is scored on its own, duplicate rows are all returned, and other columns are ignored. Importance
    is relative to the page's own article, so an article is kept however often its site repeats it.
    Pages are never truncated by length or depth, and empty input returns an empty DataFrame.
    """
    outlines = store(parse_page_outlines(pages), "outlines")
    layouts = store(
        _layout_importances(outlines, build_site_style_trees(outlines)), "layouts"
    )
    scored = attach_importances(outlines.drop("site", "nodes", "styles"), layouts)

    def prune_page(page: dict) -> dict:
        return {"text": Page(**page).main_text(threshold)}

    return _map_pages(scored.drop("layout"), lambda: prune_page, "text string")
