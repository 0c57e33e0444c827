"""Extract the main text of web pages by removing each site's template (boilerplate).

Element subtrees are hashed (``html_blocks``) and counted per host. A subtree that appears on many
of a host's pages is treated as template and removed, regardless of its markup. Menus and adverts
that vary between pages never recur, so they are detected by their markup and links instead.

Pages are parsed once. Template detection shuffles only hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from cardwarden.llm.columns import apply_row_udf, bind
from cardwarden.llm.html_blocks import (
    ARTICLE,
    BLOCKS_SCHEMA,
    HEADLINED,
    MAIN,
    PAGE,
    read_blocks,
)
from cardwarden.llm.tables import salted_join, materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"

# Minimum share of a page's prose that an article or main zone needs to count as the main content.
_MIN_ZONE_SHARE = 0.1


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for how many of a host's distinct pages must contain a template subtree.

    Articles occasionally share a sentence or heading, so a single paragraph needs a higher share
    than a whole div, list or table. On a large host with several layouts, it is possible that none
    reaches that share, so ``container_pages`` is sufficient on any host. A common headline can
    reach any count on a large enough host, so a paragraph that reaches ``paragraph_pages`` must
    still meet the lower ``container_share``.
    """

    min_pages: int = 4
    container_share: float = 0.25
    paragraph_share: float = 0.7
    container_pages: int = 100
    paragraph_pages: int = 1000


def _select_content_blocks(blocks: Column) -> Column:
    """Select blocks in the innermost zone with enough prose. Only articles keep link blocks."""

    def prose_length(zone: int) -> Column:
        prose = F.filter(
            blocks, lambda block: (block["zone"] >= zone) & ~block["linked"]
        )
        return length(array_join(prose["text"], ""))

    def is_content(zone: int) -> Column:
        has_zone = array_max(blocks["zone"]) >= zone
        return has_zone & (prose_length(zone) >= _MIN_ZONE_SHARE * prose_length(PAGE))

    def filter_by_zone(zone: Column) -> Column:
        return F.filter(
            blocks, lambda b: (b["zone"] >= zone) & ((zone == ARTICLE) | ~b["linked"])
        )

    candidate_zones = (
        when(is_content(zone), zone) for zone in (ARTICLE, HEADLINED, MAIN)
    )
    return bind(coalesce(*candidate_zones, lit(PAGE)), filter_by_zone)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, candidate ``blocks`` and their ``content`` hash."""
    blocks = apply_row_udf(lambda: read_blocks, BLOCKS_SCHEMA, col("html"))
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    return (
        pages.select("page_id", "url", host.alias("host"), blocks.alias("blocks"))
        .withColumn("blocks", _select_content_blocks(col("blocks")))
        .withColumn("content", xxhash64("blocks.text"))
    )


def _explode_subtree_hashes() -> Column:
    hashes = array_compact(array_union("blocks.element", "blocks.container"))
    return explode(hashes).alias("subtree")


def find_templates(
    parsed_pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each ``host`` and ``subtree`` flagged ``as_container``, ``as_paragraph`` or both.

    Pages with identical content count once, so an article with many URLs is not flagged.
    """
    pages_with_host = parsed_pages.filter("host != ''")
    host_counts = pages_with_host.groupBy("host").agg(
        count_distinct("content").alias("host_pages")
    )
    frequent_subtrees = (
        pages_with_host.select("host", "content", _explode_subtree_hashes())
        .groupBy("host", "subtree")
        .agg(count_distinct("content").alias("pages"))
        .filter(col("pages") >= thresholds.min_pages)
    )
    page_count = col("pages")
    page_share = col("pages") / col("host_pages")
    is_common = page_share >= thresholds.container_share
    is_frequent_paragraph = is_common & (page_count >= thresholds.paragraph_pages)
    classified = salted_join(
        frequent_subtrees, host_counts, ["host"], ["subtree"]
    ).select(
        "host",
        "subtree",
        (is_common | (page_count >= thresholds.container_pages)).alias("as_container"),
        (is_frequent_paragraph | (page_share >= thresholds.paragraph_share)).alias(
            "as_paragraph"
        ),
    )
    return classified.filter("as_container or as_paragraph")


def _templates_by_page(keyed_pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect only the templates found on each page, since the number per host is unbounded."""
    subtrees = keyed_pages.select("host", "page", _explode_subtree_hashes())
    matches = salted_join(subtrees, templates, ["host", "subtree"], ["page"])
    return matches.groupBy("host", "page").agg(
        collect_set(when(col("as_container"), col("subtree"))).alias("containers"),
        collect_set(when(col("as_paragraph"), col("subtree"))).alias("paragraphs"),
    )


def _is_template(block: Column) -> Column:
    in_container = array_contains("containers", block["container"])
    return (in_container | array_contains("paragraphs", block["element"])).eqNullSafe(
        True
    )


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``n_template_blocks`` removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. Null HTML or a page without content yields an empty string.
    Pages whose URL is null or has no host belong to no site, so no template is removed from them.
    """
    parsed_pages = materialize(parse_pages(pages), "page-blocks")
    keyed_pages = parsed_pages.withColumn("page", xxhash64("page_id", "url", "content"))
    templates = materialize(find_templates(parsed_pages, thresholds), "site-templates")
    # Materialize first so Spark knows this table's size and shuffles the pages only if it is large.
    page_templates = materialize(
        _templates_by_page(keyed_pages, templates), "page-templates"
    )
    return (
        keyed_pages.join(page_templates, ["host", "page"], "left")
        .withColumn("kept", F.filter("blocks", lambda block: ~_is_template(block)))
        .select(
            "page_id",
            "url",
            array_join("kept.text", "\n\n").alias("text"),
            (size("blocks") - size("kept")).alias("n_template_blocks"),
        )
    )
