"""Main-text extraction with a site style tree (Yi, Liu and Li 2003).

Elements shared by a site's pages are treated as template, and those that vary as content. Each
container is keyed by a hash of its host and path, so merging the page trees is an aggregation that
does not skew even if one host has a third of all pages. Each node of the merged tree has:

- *presentation importance*: the entropy of its child arrangements across pages;
- *content importance*: its *novelty* (one minus the mean entropy of its phrases across pages),
  weighted by its fraction of non-link text;
- *ownership*: the site's share of all occurrences of those phrases at this path. Rotating adverts
  and notices look novel on every page of a small site, but also appear on other sites;
- the fraction of pages on which it is one of a series of similar records, such as reader comments.

These metrics are combined bottom-up, once per distinct page layout, and branches far less important
than the layout's main text are removed (see ``pruning``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yieldmart.llm.frames import read_corpus_table, slice_text_batches, sanitize_text
from yieldmart.llm.html_outline import UNDECLARED
from yieldmart.llm.page_layout import BARE_RECORD, SIGNED_RECORD, PageNode, page_nodes
from yieldmart.llm.pruning import Layout, Node
from yieldmart.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PHRASE_SEPARATOR = re.compile(" [|·•] ")
_SKETCH_SCHEMA = """layout long,
    nodes array<struct<
        node: long, parent: int, kind: int, hint: float, declared: int, is_part: boolean>>,
    features array<struct<node: long, feature: long, chars: long, link_chars: long, record: int>>"""
_CONTENT_SCHEMA = "layout long, texts array<string>"


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and its length ``n_chars``.

    A branch is pruned if its importance is below ``min_importance`` times that of the main text;
    ties for the main text go to the first candidate. If ``trust_markup`` is false, tags, roles and
    class names do not count for or against a branch. Null or empty ``html`` yields empty text, a
    page without a host is treated as its own site, and rows are not deduplicated. Very long pages
    are parsed in full, in linear time. Other columns are ignored, and empty input yields no rows.
    Pages are parsed twice rather than persisted between the two passes.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    site = xxhash64(coalesce(host, sanitize_text("html"))).alias("site")
    pages = pages.select("page_id", "url", site, sanitize_text("html").alias("text"))

    sketches = _parse_pages(
        pages.select("site", "text"), _sketch, _SKETCH_SCHEMA, trust_markup
    )
    sketches = materialize(sketches, "page-sketches")
    tree = materialize(
        compute_node_importance(sketches.select(inline("features"))), "style-tree"
    )

    def prune_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = []
            for nodes in batch["nodes"]:
                fields = (nodes.values.field(name).to_pylist() for name in Node._fields)
                masks.append(Layout(list(map(Node, *fields)), min_importance).kept())
            column = pa.array(masks, pa.list_(pa.bool_()))
            yield pa.record_batch({"layout": batch["layout"], "kept": column})

    # Both joins read plain shuffles, so AQE can split partitions skewed by hot nodes and layouts.
    keep_masks = materialize(
        sketches.select("layout", "nodes")
        .distinct()
        .select("layout", posexplode("nodes").alias("place", "entry"))
        .select("layout", "place", "entry.*")
        .join(tree, "node")
        .groupBy("layout")
        .agg(sort_array(collect_list(struct("place", *Node._fields))).alias("nodes"))
        .mapInArrow(prune_layouts, "layout long, kept array<boolean>"),
        "kept-branches",
    )
    content_texts = F.filter("texts", lambda _, i: col("kept")[i])
    return (
        _parse_pages(pages, _extract_node_texts, _CONTENT_SCHEMA, trust_markup)
        .join(keep_masks, "layout")
        .select("page_id", "url", array_join(content_texts, " ").alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def compute_node_importance(features: DataFrame) -> DataFrame:
    """Build the merged tree: one row per ``node`` with the metrics used by ``pruning.Node``.

    For each page and node, ``features`` has one style row (``chars`` = 0) and one row per distinct
    phrase. Entropies use log base pages + 1, so a single page is not evidence of a template.
    """
    feature_counts = materialize(
        features.groupBy("node", "feature").agg(
            count("*").alias("pages"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
            count_if(col("record") >= BARE_RECORD).alias("records"),
            count_if(col("record") == SIGNED_RECORD).alias("signed"),
        ),
        "feature-uses",
    )
    shared_phrases = materialize(
        feature_counts.where("chars > 0")
        .groupBy("feature")
        .agg(F.sum("pages").alias("all_pages"), count("*").alias("sites"))
        .where("sites > 1"),
        "shared-phrases",
    )
    return (
        feature_counts.join(shared_phrases, "feature", "left")
        .groupBy("node")
        .agg(
            expr("sum(pages) filter (where chars = 0)").alias("pages"),
            expr("count_if(chars = 0)").alias("styles"),
            expr("sum(pages * ln(pages)) filter (where chars = 0)").alias("style_logs"),
            expr("sum(chars * ln(pages))").alias("text_logs"),
            expr("sum(chars / pages)").alias("distinct_chars"),
            expr("sum(chars / coalesce(all_pages, pages))").alias("owned_chars"),
            *(
                F.sum(name).alias(name)
                for name in ("chars", "link_chars", "records", "signed")
            ),
        )
        .selectExpr(
            "node",
            "pages",
            "styles",
            "round((ln(pages) - style_logs / pages) / ln(pages + 1), 9) as presentation",
            "round(1 - text_logs / greatest(chars, 1) / ln(pages + 1), 9) as novelty",
            "link_chars / greatest(chars, 1) as links",
            "float(coalesce(try_divide(owned_chars, distinct_chars), 1)) as ownership",
            "chars / pages as size",
            "records / pages as records",
            "signed / pages as signed",
        )
    )


def _parse_pages(
    pages: DataFrame, extractor: Callable, schema: str, trust_markup: bool
) -> DataFrame:
    """Parse each page, replacing ``site`` and ``text`` with its layout hash and extracted columns."""
    added_fields = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(added_fields))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = []
            for site, html in zip(batch["site"].to_pylist(), batch["text"].to_pylist()):
                nodes = page_nodes(html)
                layout = _build_layout(site, nodes, trust_markup)
                rows.append((_hash(repr(layout)), *extractor(nodes, layout)))
            result = batch.drop_columns(["site", "text"])
            for field, column in zip(row_type, pa.array(rows, row_type).flatten()):
                result = result.append_column(field, column)
            yield result

    return pages.mapInArrow(
        parse, StructType([*pages.drop("site", "text").schema, *added_fields])
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _build_layout(site: int, nodes: list[PageNode], trust_markup: bool) -> list[tuple]:
    """Return each node's id in the site tree and its page-level ``Node`` fields."""
    layout = []
    for node in nodes:
        parent_id = layout[node.parent][0] if layout else site
        element = node.container
        node_id = _hash(f"{parent_id} {node.label} {node.ordinal} {bool(node.blocks)}")
        hints = (
            (element.hint, element.declared)
            if element and trust_markup
            else (0.0, UNDECLARED)
        )
        is_part = bool(
            element and node.alike > 1 and (element.names or element.tag == "section")
        )
        layout.append((node_id, node.parent, node.kind, *hints, is_part))
    return layout


def _phrase_scopes(nodes: list[PageNode], layout: list[tuple]) -> list[int]:
    """Return each node's phrase comparison scope: its path on all sites, or on its own site only.

    Articles are also copied between sites. Parts of a declared article, and similar siblings that
    may be article paragraphs, are therefore compared only within their own site.
    """
    scopes = [0]
    for node, (node_id, _, _, _, declared, _) in zip(nodes[1:], layout[1:]):
        is_local = node.alike > 1 or declared
        scopes.append(node_id if is_local else _hash(node.label, scopes[node.parent]))
    return scopes


def _sketch(nodes: list[PageNode], layout: list[tuple]) -> tuple[list, list]:
    features = []
    for node, (node_id, *_), scope in zip(nodes, layout, _phrase_scopes(nodes, layout)):
        # Style hashes are negative and phrase hashes non-negative, so the two never collide.
        features.append((node_id, ~_hash(repr(node.style())), 0, 0, node.record))
        link_chars = {
            phrase: len(phrase) * block.link_chars // len(block.text)
            for block in node.blocks
            for phrase in _PHRASE_SEPARATOR.split(block.text)
        }
        features += [
            (node_id, _hash(p, scope), len(p), n, 0) for p, n in link_chars.items()
        ]
    return layout, features


def _extract_node_texts(nodes: list[PageNode], _: list[tuple]) -> tuple[list]:
    return ([" ".join(block.text for block in node.blocks) or None for node in nodes],)


def main_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return the main text of every web page, with site boilerplate removed."""
    return extract_main_text(read_corpus_table(spark, location, "pages"))
