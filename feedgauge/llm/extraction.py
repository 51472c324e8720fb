"""Main text extraction for web pages, using a wrapper inferred from all pages of the same host.

The wrapper identifies template text, link-heavy text and where the host's pages usually contain prose. The article is
the innermost element containing most of that prose, together with the preceding headline.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    xxhash64,
)

from feedgauge.llm.batches import Batches, map_batches, map_texts
from feedgauge.llm.markup import CONTAINER_TAGS, Element, parse_page
from feedgauge.llm.wrappers import (
    MIN_PAGES,
    WrapperNode,
    get_element_key,
    match_children,
    build_wrapper,
)
from feedgauge.relational.skew import broadcast_if_small
from feedgauge.scratch import materialize

_WRAPPER_SCHEMA = "host string, wrapper string"
_MAX_BUFFERED_HOSTS = 256
_HOST_SPLITS = 256
_MAX_LINK_SHARE = 0.7
_MAX_LOOSE_SHARE = 0.1
_ARTICLE_BONUS = 3
_ARTICLE_HEADER = re.compile(
    "(article|content|entry|post|story).?header", re.IGNORECASE
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return a materialized table of each ``host`` and its JSON ``wrapper``, inferred from all its pages' ``html``.

    Each task aligns the pages it reads, so pages are never shuffled. Partial wrappers are merged in two stages, by
    salted host and then by host, to handle skew from large hosts. Pages without a host are ignored.
    """

    def build_partial_wrappers(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        return _merge_wrappers_by_host(
            (row["host"], build_wrapper(parse_page(row["text"])))
            for row in rows
            if row["text"]
        )

    def merge_partial_wrappers(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        return _merge_wrappers_by_host(
            (row["host"], WrapperNode.from_json(row["wrapper"])) for row in rows
        )

    host_pages = pages.select(_extract_host(), col("html").alias("text")).where(
        col("host") != ""
    )
    wrappers = map_texts(host_pages, build_partial_wrappers, _WRAPPER_SCHEMA)
    for partition_keys in (
        ["host", pmod(xxhash64("wrapper"), lit(_HOST_SPLITS))],
        ["host"],
    ):
        partitioned = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_batches(partitioned, merge_partial_wrappers, _WRAPPER_SCHEMA)
    return materialize(wrappers, "wrappers")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame,
    broadcast_bytes: int = 1 << 25,
    pages_per_part: int = 2000,
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (newline-joined article blocks) for every row, regardless of its id.

    The text is empty if the HTML is null or empty or the page has no article. Pages without a host or wrapper, and
    subtrees that the wrapper does not cover, fall back to their own structure. Ties go to the first region.

    Wrappers are broadcast if their total size is at most ``broadcast_bytes``. Otherwise a salted join splits large
    hosts into buckets of about ``pages_per_part`` pages. Neither parameter affects the result.
    """

    def extract_batches(batches: Batches) -> Batches:
        load_wrapper = lru_cache(_MAX_BUFFERED_HOSTS)(WrapperNode.from_json)
        for batch in batches:
            rows = zip(
                map(parse_page, batch["text"].to_pylist()), batch["wrapper"].to_pylist()
            )
            texts = [
                extract_page_text(
                    page, load_wrapper(wrapper) if wrapper else build_wrapper(page)
                )
                for page, wrapper in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    id_cols = col("page_id").cast("long"), col("url").cast("string")
    host_pages = pages.select(*id_cols, _extract_host(), col("html").alias("text"))
    if (
        wrappers.agg(F.sum(octet_length(concat("host", "wrapper")))).first()[0] or 0
    ) <= broadcast_bytes:
        joined = host_pages.join(broadcast(wrappers), "host", "left")
    else:
        joined = _salted_join_wrappers(host_pages, wrappers, pages_per_part)
    return map_texts(joined, extract_batches, "page_id long, url string, text string")


def extract_page_text(page: Element, wrapper: WrapperNode) -> str:
    """Extract the article text from a single page."""
    region = _extract_content_region(page, wrapper, page, in_article=False)
    preceding = []
    if region is None:
        return ""
    while (child_idx := _find_dominant_child(region)) is not None:
        preceding += region.children[:child_idx]
        region = region.children[child_idx]
    body = _drop_trailing_records(region)
    if not any(block.has_headline for block in body):
        body = _trim_before_headline(preceding) + body
    return "\n".join(text for block in body for text in block.texts())


def _extract_host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return coalesce(lower(host), lit("")).alias("host")


def _salted_join_wrappers(
    pages: DataFrame, wrappers: DataFrame, pages_per_part: int
) -> DataFrame:
    """Left join pages to wrappers on a salted host key, replicating each wrapper once per salt value.

    Pages without a host are salted too. The salt count lookup only includes hosts that need multiple buckets, so it
    stays small regardless of the number of hosts.
    """
    salt_counts = pages.groupBy("host").agg(
        ceil(count("*") / pages_per_part).alias("parts")
    )
    hot_hosts = broadcast_if_small(
        materialize(salt_counts.where(col("parts") > 1), "large-hosts")
    )
    n_salts = coalesce("parts", lit(1))
    salted = pages.join(hot_hosts, "host", "left").withColumn(
        "part", pmod(xxhash64("page_id", "url", "text"), n_salts)
    )
    replicated = wrappers.join(hot_hosts, "host", "left").withColumn(
        "part", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("parts")
        .join(replicated.drop("parts").hint("merge"), ["host", "part"], "left")
        .drop("part")
    )


def _merge_wrappers_by_host(wrappers: Iterator[tuple[str, WrapperNode]]) -> Batches:
    """Merge a stream of wrappers, buffering a bounded number of hosts. Input sorted by host yields one row per host."""

    def build_batch() -> pa.RecordBatch:
        columns = list(merged), [node.to_json() for node in merged.values()]
        return pa.record_batch(
            [pa.array(column, pa.string()) for column in columns], ["host", "wrapper"]
        )

    merged: dict[str, WrapperNode] = {}
    for host, wrapper in wrappers:
        if host in merged:
            merged[host].absorb(wrapper)
            continue
        if len(merged) == _MAX_BUFFERED_HOSTS:
            yield build_batch()
            merged.clear()
        merged[host] = wrapper
    yield build_batch()


@dataclass(slots=True)
class _Region:
    """A candidate content element and its wrapper node, weighted by how much prose the host typically has there."""

    element: Element
    term: WrapperNode
    children: list[_Region]
    weight: float

    @property
    def kind(self) -> object:
        """Grouping key for sibling entries of the same list. Falls back to the element key if few pages were seen."""
        return (
            id(self.term)
            if self.term.seen >= MIN_PAGES
            else get_element_key(self.element)
        )

    @property
    def is_record(self) -> bool:
        return self.element.name in CONTAINER_TAGS and any(
            child.children for child in self.children
        )

    @property
    def has_headline(self) -> bool:
        return self.element.name == "h1" or any(
            child.has_headline for child in self.children
        )

    def texts(self) -> list[str]:
        return (
            [self.element.text]
            if self.element.text
            else [text for child in self.children for text in child.texts()]
        )


def _extract_content_region(
    element: Element, wrapper: WrapperNode, page: Element, in_article: bool
) -> _Region | None:
    """Build an element's region without boilerplate, template text or link lists. Return None if nothing remains."""
    in_article |= element.name in ("article", "main")
    children = []
    for child, node in zip(element.children, match_children(element, wrapper)):
        if child.text:
            if not node.is_template and (
                node.link_chars <= _MAX_LINK_SHARE * node.chars or element.name == "h1"
            ):
                children.append(
                    _Region(child, node, [], (node.chars - node.link_chars) / node.seen)
                )
        elif not _is_boilerplate(child, page, in_article) and (
            region := _extract_content_region(child, node, page, in_article)
        ):
            children.append(region)
    if not children:
        return None
    has_article_markup = element.name in ("article", "main") or any(
        child.element.name == "h1" for child in children
    )
    return _Region(
        element,
        wrapper,
        children,
        _estimate_prose_weight(children, wrapper)
        * (_ARTICLE_BONUS if has_article_markup else 1),
    )


def _estimate_prose_weight(regions: list[_Region], parent: WrapperNode) -> float:
    """Sum prose weights, scaling paragraphs by their average count. Repeated records, such as comments, count once."""
    weights: dict[object, float] = {}
    for region in regions:
        avg_count = 1 if region.is_record else max(region.term.seen / parent.seen, 1)
        weights[region.kind] = max(
            weights.get(region.kind, 0), region.weight * avg_count
        )
    return sum(weights.values())


def _is_boilerplate(element: Element, page: Element, in_article: bool) -> bool:
    """Return whether an element is boilerplate.

    The name-based flag is overridden if the element contains the headline and either is the article header or holds
    most of the page's prose.
    """
    if not (element.furniture and _has_headline(element)):
        return element.furniture
    is_article_header = (
        in_article
        and "header" in element.label.lower()
        or _ARTICLE_HEADER.search(element.label)
    )
    return not is_article_header and 2 * _count_prose_chars(
        element
    ) <= _count_prose_chars(page)


def _has_headline(element: Element) -> bool:
    return element.name == "h1" or any(map(_has_headline, element.children))


def _count_prose_chars(element: Element) -> int:
    """Count non-link characters, skipping boilerplate subtrees unless they contain a headline."""
    content_children = (
        child
        for child in element.children
        if not child.furniture or _has_headline(child)
    )
    return (
        len(element.text)
        - element.link_chars
        + sum(map(_count_prose_chars, content_children))
    )


def _find_dominant_child(region: _Region) -> int | None:
    """Return the index of the child container holding most of the prose, or None if the region is the article."""
    weights = [child.weight for child in region.children]
    best_idx = weights.index(max(weights))
    best = region.children[best_idx]
    direct_weight = sum(child.weight for child in _get_direct_prose(region))
    is_unique = sum(child.kind == best.kind for child in region.children) == 1
    is_dominant = 2 * best.weight > sum(
        weights
    ) and direct_weight <= _MAX_LOOSE_SHARE * sum(weights)
    can_descend = (
        region.element.name != "article" and best.element.name in CONTAINER_TAGS
    )
    return best_idx if can_descend and is_unique and is_dominant else None


def _get_direct_prose(region: _Region) -> list[_Region]:
    """Return the direct children that are neither containers nor ``h1``/``h2`` headings."""
    return [
        child
        for child in region.children
        if child.element.name not in {*CONTAINER_TAGS, "h1", "h2"}
    ]


def _trim_before_headline(regions: list[_Region]) -> list[_Region]:
    """Return the regions from the last headline onward, falling back to the last ``h2`` and then to an empty list."""
    starts = [i for i, region in enumerate(regions) if region.has_headline]
    starts = starts or [
        i for i, region in enumerate(regions) if region.element.name == "h2"
    ]
    return regions[starts[-1] :] if starts else []


def _drop_trailing_records(region: _Region) -> list[_Region]:
    """Drop containers of repeated records after the article's paragraphs, treating them as comments or teasers."""
    direct_weight = _estimate_prose_weight(_get_direct_prose(region), region.term)

    def is_record_list(container: _Region) -> bool:
        entries = (
            child
            for child in container.children
            if child.element.name in ("div", "article")
        )
        return container.weight < direct_weight and any(
            entry.is_record and entry.term.repeated for entry in entries
        )

    return list(dropwhile(is_record_list, reversed(region.children)))[::-1]
