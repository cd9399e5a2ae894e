"""Extract the main text of web pages by removing boilerplate repeated across each site.

Templates need no explicit markup: any subtree that recurs on enough pages of a host is treated as
boilerplate. Pages are parsed once; counting and removal run in Spark SQL on the materialized blocks.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    exists,
    explode,
    map_from_entries,
    size,
    struct,
    when,
)

from tillbook.llm.arrays import map_texts
from tillbook.llm.html_blocks import parse_html
from tillbook.llm.tables import sanitize_text
from tillbook.llm.urls import url_host
from tillbook.operators.joins import null_safe_join
from tillbook.sources.scratch import materialize

_PAGE_SCHEMA = (
    "struct<blocks: array<struct<number: int, text: string>>, "
    "subtrees: array<struct<hash: long, first: int, last: int, in_content: boolean>>>"
)
_BLOCK_TYPE = pa.struct({"number": pa.int32(), "text": pa.string()})
_SUBTREE_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "first": pa.int32(),
        "last": pa.int32(),
        "in_content": pa.bool_(),
    }
)
_PAGE_TYPE = pa.struct(
    {"blocks": pa.list_(_BLOCK_TYPE), "subtrees": pa.list_(_SUBTREE_TYPE)}
)


def parsed_page() -> Column:
    """Parse the ``html`` column into a struct of ``blocks`` and ``subtrees``."""
    return map_texts(_parse_pages, _PAGE_SCHEMA, sanitize_text("html"))


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.4,
    min_content_share: float = 0.9,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and count of removed ``template_blocks``.

    A subtree belongs to a host's template if it appears on at least ``min_pages`` and ``min_share``
    of the host's distinct pages. Inside a page's article or main content the threshold is
    ``min_content_share``, since articles also quote each other. Duplicate pages count once, so they
    keep their text. Whitespace is collapsed within blocks, and blocks are separated by a blank line.

    Null or empty HTML produces empty text, and malformed HTML is parsed on a best-effort basis. A
    page whose URL has no host has no template. Each input row produces one output row, even if its
    id is null or duplicated. Other columns are ignored.
    """
    parsed = pages.select("page_id", "url", url_host(), parsed_page().alias("page"))
    parsed = materialize(parsed.select("page_id", "url", "host", "page.*"), "pages")
    templates = _find_templates(parsed, min_pages, min(min_share, min_content_share))

    def is_template_subtree(subtree: Column) -> Column:
        threshold = when(subtree["in_content"], min_content_share).otherwise(min_share)
        return col("shares")[subtree["hash"]] >= threshold

    def is_template_block(block: Column) -> Column:
        return exists(
            "cuts",
            lambda subtree: block["number"].between(subtree["first"], subtree["last"]),
        )

    return (
        null_safe_join(parsed, materialize(templates, "templates"), ["host"], "left")
        # Explode a single-element array so subtrees are filtered once per page, not once per block.
        .withColumn("cuts", explode(array(F.filter("subtrees", is_template_subtree))))
        .withColumn("kept", F.filter("blocks", lambda block: ~is_template_block(block)))
        .select(
            "page_id",
            "url",
            array_join("kept.text", "\n\n").alias("text"),
            (size("blocks") - size("kept")).alias("template_blocks"),
        )
    )


def _find_templates(parsed: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Build a per-host ``shares`` map from frequent subtree hash to the fraction of pages with it.

    Regardless of host size, the map has at most as many entries as the average number of subtrees
    per page divided by ``min_share``.
    """
    distinct_pages = (
        parsed.filter("host != '' AND size(subtrees) > 0")
        .select("host", array_distinct("subtrees.hash").alias("hashes"))
        .distinct()
    )
    frequent_subtrees = (
        distinct_pages.select("host", explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
        .filter(col("count") >= min_pages)
    )
    page_counts = distinct_pages.groupBy("host").agg(count("*").alias("pages"))
    return (
        null_safe_join(frequent_subtrees, page_counts, ["host"])
        .withColumn("share", col("count") / col("pages"))
        .filter(col("share") >= min_share)
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("hash", "share"))).alias("shares"))
    )


def _parse_pages(markup: pa.Array) -> pa.Array:
    return pa.array([parse_html(html) for html in markup.to_pylist()], _PAGE_TYPE)
