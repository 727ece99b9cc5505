"""Extract the main text of web pages by inducing a wrapper from other pages of the same host."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    to_json,
    trim,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tablefit.llm.articles import extract_article_text
from tablefit.llm.corpus import select_web_pages
from tablefit.llm.dom import Element, Page, PageParser, TextBlock
from tablefit.llm.scratch import materialize
from tablefit.llm.wrappers import (
    MIN_TEMPLATE_PAGES,
    TEMPLATE_SHARE,
    Slot,
    align_shapes,
    compute_node_totals,
    build_outline,
    serialize_shape,
    deserialize_shape,
    walk,
)
from tablefit.operators.lookup import Lookup

COHORT_PAGES = 64

_NODE_TYPE = pa.struct(
    {
        "chars": pa.int64(),
        "link_chars": pa.int64(),
        "repeats": pa.bool_(),
        "texts": pa.list_(pa.int64()),
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.int64(),
        "digest": pa.binary(),
        "shape_id": pa.int64(),
        "shape": pa.string(),
        "nodes": pa.list_(_NODE_TYPE),
        "content": pa.string(),
    }
)
_ALIGNED_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "cohort": pa.int64(),
        "shape_id": pa.int64(),
        "slots": pa.list_(pa.int32()),
        "wrapper": pa.string(),
    }
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or leading ``www.``, or "" if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?(?:www\.)?([^/?#:]*+)"
    return coalesce(regexp_extract(lower(trim(url)), pattern, 1), lit(""))


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (empty if none is found) for each row.

    One wrapper is induced per host, and template content is detected from counts over all of the
    host's distinct pages. Each distinct page shape is aligned once, in cohorts of about `cohort_pages`
    shapes, so that large hosts are distributed across tasks.

    Pages without a usable URL are treated as a single host. Pages with the same host and HTML,
    including duplicate rows, are counted once and get the same text. Template detection needs at least
    three distinct pages; with fewer, extraction falls back to the page's own structure.
    """
    keyed_pages = select_web_pages(pages).withColumns(
        {"host": xxhash64(extract_host(col("url"))), "digest": unhex(sha2("html", 256))}
    )
    parsed = materialize(
        keyed_pages.mapInArrow(_parse_pages, from_arrow_schema(_PARSED_SCHEMA)),
        "outlines",
    )
    shapes = parsed.select("host", "shape_id", "shape").distinct()
    slot_lookup = Lookup.build(
        _assign_slots(shapes, max(cohort_pages, 2)), ["host", "shape_id", "node"]
    )
    distinct_pages = parsed.select("host", "digest", "shape_id", "nodes").distinct()
    nodes = distinct_pages.select(
        "host", "shape_id", posexplode("nodes").alias("node", "held")
    )
    slot_counts = _aggregate_slot_counts(
        slot_lookup.attach(nodes).select("host", "slot", "held.*")
    )

    slot_stats = struct(
        "node", "pages", "chars", "link_chars", "repeats", "constants", "constant_pages"
    )
    by_shape = slot_counts.attach(slot_lookup.table).groupBy("host", "shape_id")
    shape_slots = by_shape.agg(
        to_json(sort_array(collect_list(slot_stats))).alias("slots")
    )
    pages_with_slots = Lookup.build(shape_slots, ["host", "shape_id"]).attach(parsed)
    outlines = pages_with_slots.select("page_id", "url", "shape", "content", "slots")
    return outlines.mapInArrow(
        _extract_article_batches, "page_id long, url string, text string"
    )


def _assign_slots(
    shapes: DataFrame, cohort_size: int, of_wrappers: bool = False
) -> DataFrame:
    """Map each (``host``, ``shape_id``, ``node``) to its ``slot`` in the host-level wrapper.

    A wrapper is induced for each cohort of shapes. The wrappers are then merged recursively until
    each host has only one.
    """

    def align(cohort: pa.Table) -> pa.Table:
        return _align_cohort(cohort, of_wrappers)

    cohort_counts = shapes.groupBy("host").agg(
        ceil(count("*") / cohort_size).alias("n_cohorts")
    )
    large_hosts = Lookup.build(cohort_counts.where("n_cohorts > 1"), ["host"])
    # The cohort is null for hosts that fit in a single cohort.
    bucketed = large_hosts.attach(shapes).withColumn(
        "cohort", pmod(xxhash64("shape_id"), col("n_cohorts"))
    )
    aligned = bucketed.groupBy("host", "cohort").applyInArrow(
        align, from_arrow_schema(_ALIGNED_SCHEMA)
    )
    aligned = materialize(aligned, "alignments")
    node_slots = aligned.select(
        "host", "cohort", "shape_id", posexplode("slots").alias("node", "slot")
    )
    if not large_hosts.is_empty:
        wrappers = aligned.where("wrapper IS NOT NULL").select(
            "host", "cohort", "wrapper"
        )
        host_slots = _assign_slots(
            wrappers.toDF("host", "shape_id", "shape"), cohort_size, of_wrappers=True
        )
        join_keys = ["host", "cohort", "slot"]
        node_slots = node_slots.join(
            host_slots.toDF(*join_keys, "host_slot").hint("merge"), join_keys, "left"
        )
        node_slots = node_slots.withColumn("slot", coalesce("host_slot", "slot"))
    return node_slots.select("host", "shape_id", "node", "slot")


def _aggregate_slot_counts(nodes: DataFrame) -> Lookup:
    """Aggregate node totals, constant texts and their page counts by ``host`` and ``slot``.

    A constant text appears on nearly all of a slot's pages, so each collected list is bounded by
    roughly the number of texts on one page.
    """
    keys = ["host", "slot"]
    sums = (F.sum(name).alias(name) for name in ("chars", "link_chars"))
    totals = nodes.groupBy(keys).agg(
        count("*").alias("pages"), *sums, F.max("repeats").alias("repeats")
    )
    totals = Lookup.build(totals, keys)
    text_counts = (
        nodes.select(*keys, explode("texts").alias("text"))
        .groupBy(*keys, "text")
        .count()
    )
    frequent_texts = totals.attach(
        text_counts.where(col("count") >= MIN_TEMPLATE_PAGES)
    )
    constant_texts = frequent_texts.where(col("count") >= TEMPLATE_SHARE * col("pages"))
    collected = constant_texts.groupBy(keys).agg(
        collect_list(struct("text", "count")).alias("found")
    )
    slot_constants = collected.select(*keys, "found.text", "found.count").toDF(
        *keys, "constants", "constant_pages"
    )
    return Lookup.build(totals.table.join(slot_constants, keys, "left"), keys)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = PageParser()
    for batch in batches:
        rows = [
            row | _serialize_page(parser.read(row["html"])) for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)


def _serialize_page(page: Page) -> dict:
    """Serialize a page into its shape, per-node statistics for slot aggregation, and text content."""
    tree = build_outline(page)
    shape = serialize_shape(tree)
    nodes = list(walk(tree))
    node_indices = {
        block.owner: index for index, node in enumerate(nodes) for block in node.blocks
    }
    blocks = [
        (node_indices[block.owner], block.text, block.link_chars)
        for block in page.blocks
    ]
    node_stats = [
        (
            n.chars,
            n.link_chars,
            n.repeats > 1,
            sorted({_hash_text(b.text) for b in n.blocks}),
        )
        for n in nodes
    ]
    content = json.dumps([[node.repeats for node in nodes], blocks], ensure_ascii=False)
    return {
        "shape_id": _hash_text(shape),
        "shape": shape,
        "nodes": node_stats,
        "content": content,
    }


def _align_cohort(cohort: pa.Table, of_wrappers: bool) -> pa.Table:
    """Align a cohort's shapes and return the slots of each.

    If the host has other cohorts to merge with, the first row also includes the cohort's wrapper.
    """
    # Sort so that the wrapper does not depend on input row order.
    cohort = cohort.sort_by([("shape", "ascending"), ("shape_id", "ascending")])
    wrapper, slots = align_shapes(cohort["shape"].to_pylist(), any_order=of_wrappers)
    wrappers = [wrapper if cohort["cohort"][0].is_valid else None] + [None] * (
        len(cohort) - 1
    )
    return pa.table(
        [cohort["host"], cohort["cohort"], cohort["shape_id"], slots, wrappers],
        schema=_ALIGNED_SCHEMA,
    )


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["shape"], batch["content"], batch["slots"])
        text = pa.array(
            (_extract_page_article(*(value.as_py() for value in row)) for row in rows),
            pa.string(),
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": text}
        )


def _extract_page_article(shape: str, content_json: str, slots_json: str) -> str:
    """Extract the article from a serialized page using the host-level counts for each node's slot."""
    nodes, (repeat_counts, raw_blocks) = list(
        walk(deserialize_shape(shape))
    ), json.loads(content_json)
    elements = [Element(node.label) for node in nodes]
    blocks = []
    for node_index, text, link_chars in raw_blocks:
        blocks.append(TextBlock(elements[node_index], text, link_chars))
        nodes[node_index].blocks.append(blocks[-1])
    for node, n_elements, slot in zip(
        nodes, repeat_counts, json.loads(slots_json), strict=True
    ):
        totals = {
            name: slot[name] for name in ("pages", "chars", "link_chars", "repeats")
        }
        node.repeats, node.slot = n_elements, Slot(node.label, **totals)
        if "constants" in slot:
            page_counts = dict(zip(slot["constants"], slot["constant_pages"]))
            node.slot.texts.update(
                {
                    block.text: page_counts.get(_hash_text(block.text), 0)
                    for block in node.blocks
                }
            )
    for node in reversed(nodes):
        compute_node_totals(node)
    return extract_article_text(blocks, nodes[0])


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)
