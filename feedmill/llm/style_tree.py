"""Extract articles by merging each site's pages into a site style tree.

Content repeated across a site is boilerplate. The pages of a host are merged node by node, and each
node is scored by entropy: how much the layout of its children varies between pages, and how much
its text does. Subtrees with no variation are pruned from every page. See Yi, Liu and Li,
"Eliminating noisy information in web pages for data mining", 2003.

Reader comments and rotating ads vary as much as articles do, and a single-page site has nothing to
compare against. Markup hints, such as ``<nav>`` or ``class="comments"``, and link density are
therefore used as well.

The tree is a table with one row per node, so no site is ever collected into a single task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.batches import add_arrow_columns, to_python_list, to_valid_utf8
from feedmill.llm.page_outline import parse_outline
from feedmill.llm.page_pruning import NOISE_THRESHOLD, select_article_nodes
from feedmill.operators.grouping import lookup
from feedmill.workspace import materialize

_OUTLINE_SCHEMA = """nodes array<struct<key: long, parent: int, role: int, part: long>>,
    styles array<long>, blocks array<struct<key: long, text: string, link_chars: long>>"""
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_articles(
    pages_df: DataFrame, noise_threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Extract the main ``text`` from each full ``html``, with ``page_id``, ``url`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document
    order. Null or empty HTML yields an empty string, and malformed HTML is parsed best-effort. A
    page without a host is treated as its own site. Every row gets a result, but duplicate pages
    count once in the site style tree. Other columns are ignored.
    """
    outlines_df = materialize(parse_page_outlines(pages_df), "outlines")
    tree_df = materialize(build_site_style_tree(outlines_df), "style-tree")
    pruned_layouts_df = materialize(
        _prune_layouts(outlines_df, tree_df, noise_threshold), "layouts"
    )
    content_df = outlines_df.selectExpr(
        "struct(page_id, url) AS page", "layout", "blocks"
    )
    article_blocks = F.expr(
        "filter(blocks, block -> array_contains(kept, block.key)).text"
    )
    return (
        lookup(content_df, pruned_layouts_df, "layout", spread_by="page")
        .select("page.*", F.array_join(article_blocks, " ").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def parse_page_outlines(pages_df: DataFrame) -> DataFrame:
    """Parse each page into ``nodes``, ``styles``, ``blocks`` and a ``layout`` hash of its nodes."""

    def parse_batch(hosts_and_pages: pa.Array) -> list:
        pairs = (record.split(" ", 1) for record in to_python_list(hosts_and_pages))
        return list(zip(*(parse_outline(host, html) for host, html in pairs)))

    host = F.nullif(
        F.lower(F.regexp_extract(to_valid_utf8("url"), _HOST_PATTERN, 1)), F.lit("")
    )
    site = F.coalesce(host, F.md5(to_valid_utf8("html")))
    site_and_html = F.concat_ws(" ", site, to_valid_utf8("html"))
    outlines_df = add_arrow_columns(
        pages_df.select("page_id", "url", "html"),
        site_and_html,
        parse_batch,
        _OUTLINE_SCHEMA,
    )
    return outlines_df.drop("html").withColumn("layout", F.xxhash64("nodes"))


def build_site_style_tree(outlines_df: DataFrame) -> DataFrame:
    """Aggregate page outlines into one row per node ``key`` of each site.

    - ``pages`` counts the pages containing the node, and ``styles`` counts its distinct styles.
    - ``presentation`` is the entropy of those styles, using the page count as the log base.
    - ``content`` is one minus each block's entropy across pages, weighted by character count.
      Both are 1 when all pages differ, and 0 when all are identical.
    - ``chars`` is the node's own text length per page, and ``link_share`` the fraction in links.
    """
    content_expr = """array_distinct(transform(blocks, block -> struct(
        block.key, xxhash64(block.text) AS value, bigint(length(block.text)) AS chars,
        block.link_chars)))"""
    style_expr = """zip_with(nodes.key, styles, (key, style) ->
        struct(key AS key, style AS value, 0L AS chars, 0L AS link_chars))"""
    distinct_pages_df = outlines_df.selectExpr(
        f"concat({style_expr}, {content_expr}) AS features"
    ).distinct()
    frequency = F.col("uses")
    chars = F.col("chars")
    is_style = F.col("chars") == 0
    return (
        distinct_pages_df.selectExpr("inline(features)")
        .groupBy("key", "value")
        .agg(
            F.count("*").alias("uses"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
        .groupBy("key")
        .agg(
            F.sum(F.when(is_style, frequency)).alias("pages"),
            F.count_if(is_style).alias("styles"),
            F.sum(F.when(is_style, frequency * F.log(frequency))).alias(
                "style_sameness"
            ),
            F.try_divide(F.sum(chars * F.log(frequency)), F.sum(chars)).alias(
                "text_sameness"
            ),
            F.sum(chars).alias("chars"),
            F.try_divide(F.sum("link_chars"), F.sum(chars)).alias("link_share"),
        )
        .select(
            "key",
            "pages",
            "styles",
            _normalized_entropy(F.col("style_sameness") / F.col("pages")).alias(
                "presentation"
            ),
            _normalized_entropy(F.col("text_sameness")).alias("content"),
            (chars / F.col("pages")).alias("chars"),
            F.coalesce("link_share", F.lit(0.0)).alias("link_share"),
        )
    )


def _normalized_entropy(mean_log_frequency: Column) -> Column:
    redundancy = F.coalesce(
        F.try_divide(mean_log_frequency, F.log("pages")), F.lit(0.0)
    )
    return F.greatest(1 - redundancy, F.lit(0.0))


def _prune_layouts(
    outlines_df: DataFrame, tree_df: DataFrame, noise_threshold: float
) -> DataFrame:
    """Compute the ``kept`` node keys once per distinct ``layout`` rather than per page."""

    def prune(layouts: pa.Array) -> pa.Array:
        article_keys = [
            select_article_nodes(nodes.as_py(), noise_threshold) for nodes in layouts
        ]
        return pa.array(article_keys, pa.list_(pa.int64()))

    nodes_df = (
        outlines_df.select("layout", "nodes")
        .distinct()
        .selectExpr("layout", "posexplode(nodes) AS (position, node)")
        .select("layout", "position", "node.*")
    )
    node_metrics_df = lookup(nodes_df, tree_df, "key", spread_by="layout")
    node = F.struct("position", "parent", "role", "part", *tree_df.columns)
    return (
        node_metrics_df.groupBy("layout")
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .select("layout", F.arrow_udf(prune, "array<long>")("nodes").alias("kept"))
    )
