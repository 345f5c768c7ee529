"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree, with a node per layout position. A node is important if
it varies across pages in *presentation* (its sequence of children) or in *content* (its text).
Both are measured as entropies. Subtrees with no important node are treated as site boilerplate and
removed from each page.

Building the tree takes two aggregations over hashes, and scoring takes one more per tree level, so
a host may have any number of pages and layouts.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from ledgermill.functions import named_columns
from ledgermill.llm.html_blocks import Page
from ledgermill.llm.main_text import get_main_text
from ledgermill.llm.spreading import salted_join
from ledgermill.llm.texts import unique_column_name, utf8_bytes, with_computed_columns
from ledgermill.operators.joins import lookup_join
from ledgermill.session import (
    materialize,
    materialize_and_aggregate,
    materialize_with_cleanup,
)

_ATTENUATION = 0.9
# Each page gets its host's full noise list up to this many nodes, and only its own nodes above it.
_SHORT_LIST = 2000
# Unclosed tags can nest arbitrarily deep, so subtrees rooted at this depth are scored in one step.
_SUBTREE_DEPTH = 48
_OBSERVATIONS_SCHEMA = """
    observations array<struct<
        node: bigint, parent: bigint, depth: int, twig: bigint,
        is_style: boolean, feature: bigint, chars: bigint
    >>
"""
_NODE_SCORES_SCHEMA = """
    verdicts array<struct<
        node: bigint, parent: bigint, branch_chars: bigint,
        importance: double, is_meaningful: boolean
    >>
"""


def _host() -> Column:
    pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)"
    return nullif(lower(regexp_extract("url", pattern, 1)), lit(""))


def _parse_page(html: bytes) -> Page:
    return Page(html.decode("utf-8-sig", errors="replace"))


def _normalise_content(text: str) -> bytes:
    """Strip digits so that dates and counters do not make boilerplate vary across pages.

    Blocks with no letters, such as numeric table cells, keep the digits that distinguish them.
    """
    has_letter = any(map(str.isalpha, text))
    return text.encode().translate(None, b"0123456789" if has_letter else b"")


def _extract_observations(html: bytes) -> tuple:
    """Return a page's observations for each node: one style and each distinct text block."""
    page = _parse_page(html)
    positions = {0: (0, None, 0, None)}
    children = defaultdict(list)
    chars = defaultdict(int, {0: page.elements[0].chars})
    for element in page.elements[1:]:
        if element.chars:
            parent = page.elements[element.parent].key
            depth = positions[parent][2] + 1
            subtree_root = (
                element.key if depth == _SUBTREE_DEPTH else positions[parent][3]
            )
            positions[element.key] = element.key, parent, depth, subtree_root
            children[parent].append(element.key)
            chars[element.key] += element.chars
    styles = [(key, True, str(children[key]).encode(), chars[key]) for key in positions]
    text_lengths = {
        (page.elements[index].key, _normalise_content(text)): len(text)
        for index, text in page.blocks
    }
    contents = [(key, False, text, size) for (key, text), size in text_lengths.items()]
    return (
        [
            (*positions[key], is_style, xxh3_64_intdigest(feature) >> 1, size)
            for key, is_style, feature, size in styles + contents
        ],
    )


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Build the style tree for each host in ``pages`` (``url, html``), with one row per node.

    ``presentation`` and ``content`` range from 0 (identical on all ``n_pages`` with the node) to 1
    (different on each). ``own_chars`` and ``branch_chars`` count the node's and its subtree's text.
    """
    host_pages = pages.select(_host().alias("host"), "html").filter("host IS NOT NULL")
    node_columns = ["host", "node", "parent", "depth", "twig"]
    n_pages = "sum(IF(is_style, n, 0))"

    def entropy(weight: str) -> str:
        concentration = (
            f"try_divide(sum({weight} * ln(n)), sum({weight}) * ln({n_pages}))"
        )
        return f"1 - coalesce({concentration}, 0)"

    return (
        with_computed_columns(
            host_pages, _OBSERVATIONS_SCHEMA, _extract_observations, utf8_bytes("html")
        )
        .select("host", inline("observations"))
        .groupBy(*node_columns, "is_style", "feature")
        .agg(*named_columns(n="count(*)", chars="sum(chars)"))
        .groupBy(*node_columns)
        .agg(
            *named_columns(
                n_pages=n_pages,
                n_styles="count_if(is_style)",
                own_chars="sum(IF(is_style, 0, chars))",
                branch_chars="sum(IF(is_style, chars, 0))",
                presentation=entropy("IF(is_style, n, 0)"),
                content=entropy("IF(is_style, 0, chars)"),
            )
        )
    )


def _importance(node: dict | DataFrame) -> float | Column:
    """Compute importance from a node's entropies and its children's ``chars`` and ``weighted`` sums.

    Descendant text outside the scored children is unique to one page, so it has full importance.
    """
    unique_chars = node["branch_chars"] - node["own_chars"] - node["chars"]
    weighted_total = (
        node["weighted"] + node["own_chars"] * node["content"] + unique_chars
    )
    subtree_weight = _ATTENUATION ** node["n_styles"]
    return (1 - subtree_weight) * node[
        "presentation"
    ] + subtree_weight * weighted_total / node["size"]


def _score_subtree(nodes: list[dict], min_importance: float) -> tuple:
    """Compute the same scores as :func:`_score_level` for every node of one subtree."""
    chars = defaultdict(int)
    weighted = defaultdict(float)
    meaningful_keys, scores = set(), []
    for node in sorted(nodes, key=lambda node: (-node["depth"], node["node"])):
        key, parent = node["node"], node["parent"]
        importance = _importance(
            node | {"chars": chars[key], "weighted": weighted[key]}
        )
        chars[parent] += node["branch_chars"]
        weighted[parent] += node["branch_chars"] * importance
        if importance >= min_importance or key in meaningful_keys:
            meaningful_keys |= {key, parent}
        scores.append(
            (key, parent, node["branch_chars"], importance, key in meaningful_keys)
        )
    return (scores,)


def _score_deep_subtrees(nodes: DataFrame, min_importance: float) -> DataFrame:
    subtrees = (
        nodes.filter("twig IS NOT NULL")
        .groupBy("host", "twig")
        .agg(collect_list(struct(*nodes.drop("host").columns)).alias("nodes"))
    )
    score_fn = partial(_score_subtree, min_importance=min_importance)
    return with_computed_columns(
        subtrees, _NODE_SCORES_SCHEMA, score_fn, "nodes"
    ).select("host", inline("verdicts"))


def _score_level(
    level: DataFrame, children: DataFrame | None, min_importance: float
) -> DataFrame:
    """Compute each node's ``importance`` at one depth, and whether its subtree ``is_meaningful``."""
    if children is None:
        level = level.selectExpr(
            "*", "0 AS chars", "0 AS weighted", "false AS is_meaningful"
        )
    else:
        aggregates = named_columns(
            chars="sum(branch_chars)",
            weighted="sum(branch_chars * importance)",
            is_meaningful="bool_or(is_meaningful)",
        )
        child_totals = children.groupBy("host", col("parent").alias("node")).agg(
            *aggregates
        )
        level = level.join(child_totals.hint("merge"), ["host", "node"], "left")
        level = level.fillna({"chars": 0, "weighted": 0, "is_meaningful": False})
    importance = _importance(level)
    return level.select(
        "host",
        "node",
        "parent",
        "branch_chars",
        importance.alias("importance"),
        (col("is_meaningful") | (importance >= min_importance)).alias("is_meaningful"),
    )


def find_site_noise(pages: DataFrame, min_importance: float = 0.45) -> DataFrame:
    """Return ``host, node`` for each node whose entire subtree scores below ``min_importance``.

    Every node that appears on at least two pages is scored, bottom-up.
    """

    def build() -> DataFrame:
        shared_nodes = build_style_tree(pages).filter("n_pages > 1")
        shared_nodes = shared_nodes.selectExpr("*", "greatest(1, branch_chars) AS size")
        nodes, max_depth = materialize_and_aggregate(
            shared_nodes, "coalesce(max(depth), 0)"
        )
        scored_levels = []
        for depth in range(min(max_depth, _SUBTREE_DEPTH), -1, -1):
            if depth == _SUBTREE_DEPTH:
                level = _score_deep_subtrees(nodes, min_importance)
            else:
                children = scored_levels[-1] if scored_levels else None
                level = _score_level(
                    nodes.filter(f"depth = {depth}"), children, min_importance
                )
            scored_levels.append(materialize(level))
        return (
            reduce(DataFrame.union, scored_levels)
            .filter("NOT is_meaningful")
            .select("host", "node")
        )

    return materialize_with_cleanup(pages.sparkSession, build)


def _page_key() -> Column:
    return xxhash64(_host(), "html")


def _node_keys(html: bytes) -> tuple:
    return (list({element.key for element in _parse_page(html).elements}),)


def _noise_per_page(pages: DataFrame, noise: DataFrame, hosts: DataFrame) -> DataFrame:
    """Collect the noise nodes present in each distinct ``page`` of the given hosts."""
    host_pages = pages.select(_host().alias("host"), _page_key().alias("page"), "html")
    selected_pages = lookup_join(host_pages, hosts, ["host"], "left_semi")
    join_key_expr = "xxhash64(host, node) AS place"
    nodes = materialize(
        with_computed_columns(
            selected_pages, "nodes array<bigint>", _node_keys, utf8_bytes("html")
        )
        .selectExpr("host", "page", "explode(nodes) AS node")
        .selectExpr("page", "node", join_key_expr)
        .distinct()
    )
    noise_nodes = salted_join(
        nodes, noise.selectExpr(join_key_expr), "place", spread_by="page"
    )
    return noise_nodes.groupBy("page").agg(*named_columns(noise="collect_list(node)"))


def _extract_page_text(html: bytes, noise: np.ndarray | None) -> tuple:
    return (
        get_main_text(_parse_page(html), () if noise is None else set(noise.tolist())),
    )


def extract_main_text(pages: DataFrame, noise: DataFrame | None = None) -> DataFrame:
    """Add ``text``, the main text extracted from the full HTML, to ``pages`` (``url, html``).

    ``noise`` is the output of :func:`find_site_noise`, computed from ``pages`` by default. Null HTML
    is treated as empty, and pages with no main text get an empty string. If a page's URL is null or
    has no host, or it is its host's only page, only its markup is used. Duplicates get the same text.
    """
    host_col, page_col, noise_col, page_noise_col = (
        unique_column_name(pages, name) for name in ("host", "page", "noise", "own")
    )
    noise = find_site_noise(pages) if noise is None else noise
    large_hosts = (
        noise.groupBy("host").count().filter(col("count") > _SHORT_LIST).select("host")
    )
    large_hosts, n_large_hosts = materialize_and_aggregate(large_hosts, "count(*)")
    small_host_noise = lookup_join(noise, large_hosts, ["host"], "left_anti")
    host_noise = materialize(
        small_host_noise.groupBy("host").agg(*named_columns(noise="collect_list(node)"))
    )
    joined = lookup_join(
        pages.withColumn(host_col, _host()),
        host_noise.toDF(host_col, noise_col),
        [host_col],
        "left",
    )
    if n_large_hosts:
        page_noise = materialize_with_cleanup(
            pages.sparkSession, lambda: _noise_per_page(pages, noise, large_hosts)
        )
        keyed = joined.withColumn(page_col, _page_key())
        joined = lookup_join(
            keyed, page_noise.toDF(page_col, page_noise_col), [page_col], "left"
        )
        joined = joined.withColumn(noise_col, coalesce(noise_col, page_noise_col))
    extracted = with_computed_columns(
        joined, "text string", _extract_page_text, utf8_bytes("html"), noise_col
    )
    return extracted.drop(host_col, page_col, noise_col, page_noise_col)
