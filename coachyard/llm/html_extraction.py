"""Main text extraction from web pages using site style trees.

1. Parse each page into elements, each keyed by a hash of its host and its path from the root,
   with hashes of its style (the sequence of its children) and of its text blocks.
2. Group by that key to merge a host's pages into one tree, and compute each node's entropies from
   style and block counts. These are plain aggregations, so large hosts need no special handling
   and no site's tree is ever collected in one place.
3. Prune each layout once (``style_tree.py``). Pages with the same elements share a layout.
4. Filter each page's text blocks to the elements retained in its layout.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coachyard.llm.batches import iter_text_chunks
from coachyard.llm.dom import ParsedPage
from coachyard.llm.style_tree import Node, kept_nodes, classify_elements
from coachyard.llm.tables import (
    broadcast_if_small,
    ensure_min_partitions,
    text_or_empty,
    url_host,
)
from coachyard.operators.joins import allow_skew_split
from coachyard.sources.scratch import materialize, materialized

CHUNK_BYTES = 2 << 20
ELEMENT_SCHEMA = pa.schema(
    {
        "layout": pa.int64(),
        "place": pa.int32(),
        "parent": pa.int32(),
        "role": pa.int32(),
        "node": pa.int64(),
        "style": pa.int64(),
        "link_chars": pa.int64(),
        "blocks": pa.list_(pa.struct({"block": pa.int64(), "chars": pa.int64()})),
    }
)
BLOCKS_TYPE = pa.list_(pa.struct({"place": pa.int32(), "text": pa.string()}))


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, URL and main ``text`` for each row, with one line per block in page order.

    Character references are decoded, and whitespace within a block is collapsed. Pages are parsed
    in full regardless of length or depth. Null HTML and boilerplate-only pages produce empty text.
    URLs that are null or have no host are grouped as one site. Duplicate rows and null ids are
    preserved; a site of identical pages is scored on markup and text length alone. Branches tied
    on weight are both kept. Other columns are ignored, and empty input returns no rows.
    """
    rows = pages.select(
        F.struct(id_column, url_column),
        url_host(url_column),
        text_or_empty(html_column),
    )
    rows = ensure_min_partitions(rows.toDF("page", "host", "text"))
    layout_masks = _prune_layouts(rows.drop("page"))
    blocks = rows.mapInArrow(
        _extract_blocks,
        f"page struct<{rows.schema['page'].dataType.toDDL()}>, layout bigint,"
        " blocks array<struct<place: int, text: string>>",
    )
    blocks_with_masks = blocks.join(
        broadcast_if_small(layout_masks, F.size("kept") + 48), "layout"
    )
    text = F.array_join(F.expr("filter(blocks, block -> kept[block.place]).text"), "\n")
    return blocks_with_masks.select("page.*", text.alias("text"))


def build_site_style_trees(elements: DataFrame) -> DataFrame:
    """Aggregate page elements into one row per site style tree node.

    For a node on m pages, ``presentation`` is the base-m entropy of its styles. ``content`` is 1
    minus the length-weighted mean entropy of its blocks across those pages. Both default to 1 for
    a node on a single page, since there is nothing to compare it with.
    """
    style_stats = elements.groupBy("node", "style").agg(
        F.count("*").alias("n"), F.sum("link_chars").alias("link_chars")
    )
    style_stats = style_stats.groupBy("node").agg(
        F.sum("n").alias("pages"),
        F.count("*").alias("styles"),
        F.expr("sum(n * ln(n)) / sum(n) AS style_spread"),
        F.sum("link_chars").alias("link_chars"),
    )
    block_stats = elements.select("node", F.inline("blocks")).groupBy("node", "block")
    block_stats = block_stats.agg(
        F.count("*").alias("n"), F.sum("chars").alias("chars")
    ).groupBy("node")
    block_stats = block_stats.agg(
        F.expr("sum(chars * ln(n)) / sum(chars) AS block_spread"),
        F.sum("chars").alias("chars"),
    )
    return style_stats.join(block_stats, "node", "left").selectExpr(
        "node",
        "styles",
        "1 - zeroifnull(try_divide(style_spread, ln(pages))) AS presentation",
        "1 - zeroifnull(try_divide(block_spread, ln(pages))) AS content",
        "zeroifnull(chars) / pages AS chars",
        "link_chars / pages AS link_chars",
    )


@materialized
def _prune_layouts(pages: DataFrame) -> DataFrame:
    """Return a boolean mask, ``kept``, of the elements to retain in each ``layout``."""

    @F.arrow_udf("array<boolean>")
    def compute_keep_masks(layouts: pa.Array) -> pa.Array:
        trees = ([Node(**node) for node in layout.as_py()] for layout in layouts)
        return pa.array(map(kept_nodes, trees), pa.list_(pa.bool_()))

    elements = materialize(
        pages.mapInArrow(_extract_elements, from_arrow_schema(ELEMENT_SCHEMA))
    )
    layouts = elements.select("layout", "place", "parent", "role", "node").distinct()
    nodes = layouts.join(
        allow_skew_split(build_site_style_trees(elements), "node"), "node"
    )
    indexed_node = F.struct("place", F.struct(*Node._fields).alias("node"))
    trees = nodes.groupBy("layout").agg(
        F.sort_array(F.collect_list(indexed_node))["node"].alias("nodes")
    )
    return trees.select("layout", compute_keep_masks("nodes").alias("kept"))


def _extract_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        rows = []
        for page, node_ids, roles, layout_id in _parse_pages(chunk):
            block_lengths: list[dict[int, int]] = [{} for _ in node_ids]
            for index, text in page.blocks:
                block_lengths[index][_hash(text)] = len(text)
            for index, element in enumerate(page.elements):
                layout_fields = (
                    layout_id,
                    index,
                    element.parent,
                    roles[index],
                    node_ids[index],
                )
                style_hash = _hash(" ".join(element.style))
                rows.append(
                    (
                        *layout_fields,
                        style_hash,
                        element.link_chars,
                        list(block_lengths[index].items()),
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(ELEMENT_SCHEMA))
        )


def _extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        layout_ids, blocks = zip(
            *((layout_id, page.blocks) for page, _, _, layout_id in _parse_pages(chunk))
        )
        yield pa.record_batch(
            {
                "page": chunk["page"],
                "layout": layout_ids,
                "blocks": pa.array(blocks, BLOCKS_TYPE),
            }
        )


def _parse_pages(
    pages: pa.RecordBatch,
) -> Iterator[tuple[ParsedPage, list[int], list[int], int]]:
    """Yield each parsed page with its elements' node ids and roles, and its layout id."""
    for host, html in zip(pages["host"].to_pylist(), pages["text"].to_pylist()):
        page = ParsedPage(html)
        node_ids = [_hash(host)]
        roles = classify_elements(page.elements)
        for element in page.elements[1:]:
            node_ids.append(_hash(element.label, seed=node_ids[element.parent]))
        yield page, node_ids, roles, _hash(repr((node_ids, roles)))


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1
