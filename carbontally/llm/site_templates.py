"""Extract the main text of web pages by removing boilerplate repeated across their site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    collect_list,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from carbontally.llm.corpus import sanitize_utf8
from carbontally.llm.page_outline import PageOutline
from carbontally.llm.workers import with_computed_columns
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import lookup_join

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_OUTLINE_SCHEMA = """blocks array<string>,
    subtrees array<struct<hash: long, first: int, end: int, like_content: boolean>>"""


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.2,
    content_share: float = 0.8,
) -> DataFrame:
    """Extract each page's main content as text blocks in document order, one per line.

    A subtree is removed as part of a host's template if it appears on at least ``min_pages`` and
    ``min_share`` of the host's distinct pages. Because articles quote each other, a content-like
    subtree must also appear on more than ``min_pages`` and at least ``content_share`` of them.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for each row; other columns are ignored.
    Null or empty HTML produces empty text. Pages without a host have no template. Duplicate pages
    and rows are counted once, so copies do not cause content to be removed as boilerplate. Empty
    input returns an empty DataFrame.
    """

    def parse_outline(html: str) -> tuple:
        outline = PageOutline(html)
        return outline.blocks, outline.subtrees

    parsed = with_computed_columns(
        pages, parse_outline, _OUTLINE_SCHEMA, sanitize_utf8("html")
    )
    outlines = checkpoint(
        parsed.select("page_id", "url", _extract_host(), "blocks", "subtrees")
    )
    meets_content_threshold = (col("pages") > min_pages) & (
        col("share") >= content_share
    )
    # Each host's hash array is bounded by 1 / min_share times its average subtree count per page.
    templates = (
        find_recurring_subtrees(outlines, min_pages)
        .filter(col("share") >= min_share)
        .groupBy("host")
        .agg(
            collect_list("hash").alias("common"),
            collect_list(when(meets_content_threshold, col("hash"))).alias(
                "everywhere"
            ),
        )
    )
    in_template_expr = "array_contains(IF(s.like_content, everywhere, common), s.hash)"
    deleted_expr = f"filter(subtrees, s -> {in_template_expr})"
    remaining_expr = (
        "filter(blocks, (b, n) -> NOT exists(deleted, s -> n >= s.first AND n < s.end))"
    )
    return (
        lookup_join(outlines, checkpoint(templates), ["host"], "left")
        # Bind the deleted subtrees to a lambda argument to evaluate them once, not once per block.
        .withColumn(
            "blocks",
            expr(f"transform(array({deleted_expr}), deleted -> {remaining_expr})[0]"),
        )
        .select("page_id", "url", array_join("blocks", "\n").alias("text"))
        .withColumn("n_chars", char_length("text").cast("bigint"))
    )


def find_recurring_subtrees(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Return the count and ``share`` of distinct ``pages`` per ``host`` and subtree ``hash``."""
    distinct_pages = checkpoint(
        outlines.filter("host IS NOT NULL AND size(subtrees) > 0")
        .selectExpr("host", "array_distinct(subtrees.hash) AS hashes")
        .distinct()
    )
    host_page_counts = distinct_pages.groupBy("host").agg(
        expr("count(*) AS host_pages")
    )
    subtree_counts = (
        distinct_pages.selectExpr("host", "explode(hashes) AS hash")
        .groupBy("host", "hash")
        .agg(expr("count(*) AS pages"))
        .filter(col("pages") >= min_pages)
    )
    return lookup_join(
        subtree_counts, checkpoint(host_page_counts), ["host"]
    ).selectExpr("host", "hash", "pages", "pages / host_pages AS share")


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias("host")
