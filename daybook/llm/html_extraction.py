"""Main-text extraction using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

An article's paragraphs share a tag path and contain more text and punctuation than the blocks of any other
path. Both features are summed per path, smoothed across the paths of a layout container, combined into a score
and compared with the page's top score. Pages are scored independently, so the job is a single scan with no shuffle.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from daybook.llm.batches import Columns, map_slices
from daybook.llm.corpus import read_corpus_table, text_or_empty
from daybook.llm.html_blocks import HEADING_TAGS, Page, TagPath, parse_page
from daybook.llm.words import to_strings

SCORE_THRESHOLD = 0.75
# Fraction of a container's score propagated to its children, other containers in its article and its title.
RELATED_PATH_RATIO = 0.9
# A container repeated this many times is a list entry (e.g. a user comment) unless labeled as article content.
MIN_LISTING_ENTRIES = 3
MAX_LINK_DENSITY = 0.5
# Score multiplier, applied once if a container holds the title and again if it is marked as main content.
HINT_WEIGHT = 4.0

PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？।،؟]")
CONTAINER_TAGS = frozenset(("body", "main", "article", "div", "td", "center"))
BOILERPLATE_TAGS = frozenset(
    ("nav", "menu", "header", "footer", "aside", "form", "dialog", "search")
)
# Class, id and role tokens that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
    "header legal masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Tokens that indicate article content.
CONTENT_NAMES = frozenset(
    "abstract article body content entry intro lead paragraph story summary text".split()
)
# Alongside one of these, a boilerplate token describes the page layout (e.g. "has-sidebar"), not the element.
LAYOUT_NAMES = frozenset(("has", "no", "with", "without"))


@dataclass(slots=True)
class _PathStats:
    """Aggregate statistics for the blocks of one tag path."""

    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    holders: set[int] = field(default_factory=set)


ContainerStats = dict[TagPath, _PathStats]


@dataclass(slots=True)
class _PathContext:
    """A tag path's enclosing container and article, and whether it is inside main content or boilerplate."""

    box: TagPath
    article: TagPath | None = None
    in_main: bool = False
    in_furniture: bool = False


def main_text(html: str, threshold: float = SCORE_THRESHOLD) -> str:
    """Concatenate, in document order, the blocks whose paths score at least ``threshold`` times the top score."""
    page = parse_page(html)
    scores = _score_paths(page)
    min_score = threshold * max(scores.values(), default=0)
    return " ".join(
        block.text for block in page.blocks if scores.get(block.path, -1) >= min_score
    )


def extract_main_text(
    pages: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded and whitespace is collapsed. Null or empty HTML and boilerplate-only
    pages yield an empty string. Malformed markup is repaired. Duplicate rows and rows with null ids or
    URLs are preserved, and other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [main_text(html, threshold) for html in to_strings(batch["html"])]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    projected_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return map_slices(
        projected_pages, extract_batch, "page_id long, url string, text string"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _score_paths(page: Page) -> dict[TagPath, float]:
    """Score each tag path, excluding boilerplate and paths with high link density."""
    path_stats = _aggregate_path_stats(page)
    contexts = _resolve_path_contexts(page, path_stats)
    containers: dict[TagPath, ContainerStats] = defaultdict(dict)
    for path, stats in path_stats.items():
        is_prose = (
            stats.link_chars <= MAX_LINK_DENSITY * stats.chars
            or path.tag == "h1"
            and contexts[path].in_main
        )
        if is_prose and not contexts[path].in_furniture:
            containers[contexts[path].box][path] = stats

    # Exclude the page root as a parent: sharing it does not make two containers related.
    parents = {
        container: contexts[container.parent].box
        for container in containers
        if container.parent and contexts[container.parent].box.parent
    }
    with_title = {
        container
        for container, paths in containers.items()
        if any(path.tag == "h1" for path in paths)
    }
    articles = {
        container: contexts[container].article
        or (parents[container] if parents.get(container) in with_title else container)
        for container in containers
    }
    container_scores = {}
    best_in_article = defaultdict(float)
    best_child_scores = defaultdict(float)
    for container, paths in containers.items():
        num_hints = (container in with_title or articles[container] in with_title) + (
            contexts[container].in_main and _count_repetitions(paths) == 1
        )
        container_scores[container] = _score_container(paths) * HINT_WEIGHT**num_hints
        for best_scores, scope in (
            (best_in_article, articles[container]),
            (best_child_scores, parents.get(container)),
        ):
            best_scores[scope] = max(best_scores[scope], container_scores[container])

    scores = {}
    for container, paths in containers.items():
        is_standalone = _is_standalone_container(
            container, paths, in_article=articles[container] is not container
        )
        related_score = (
            0
            if is_standalone
            else max(
                container_scores.get(parents.get(container), 0),
                best_in_article[articles[container]],
            )
        )
        for path in paths:
            scores[path] = max(
                container_scores[container],
                RELATED_PATH_RATIO
                * max(
                    related_score,
                    best_child_scores[container] if path.tag in HEADING_TAGS else 0,
                ),
            )
    return scores


def _is_standalone_container(
    container: TagPath, paths: ContainerStats, in_article: bool
) -> bool:
    """Return whether a container is a list entry or an isolated paragraph, and so must be scored independently."""
    if container.tag not in ("div", "article") or not any(
        path.tag in ("p", "div") for path in paths
    ):
        return False
    if in_article and not CONTENT_NAMES.isdisjoint(container.names):
        return False
    is_single_block = sum(stats.blocks for stats in paths.values()) == 1
    return (
        _count_repetitions(paths) >= MIN_LISTING_ENTRIES
        or is_single_block
        and bool(container.names)
        and CONTENT_NAMES.isdisjoint(container.names)
    )


def _count_repetitions(paths: ContainerStats) -> int:
    """Count a container's occurrences based on its direct child blocks."""
    child_stats = (
        stats
        for path, stats in paths.items()
        if path.parent and path.parent.tag in CONTAINER_TAGS
    )
    return max((len(stats.holders) for stats in child_stats), default=1)


def _aggregate_path_stats(page: Page) -> dict[TagPath, _PathStats]:
    path_stats = defaultdict(_PathStats)
    for block in page.blocks:
        stats = path_stats[block.path]
        stats.blocks += 1
        stats.chars += len(block.text)
        stats.link_chars += block.link_chars
        stats.marks += len(PUNCTUATION.findall(block.text))
        stats.holders.add(block.holder)
    return path_stats


def _score_container(paths: ContainerStats) -> float:
    """Score a container as the geometric mean of its paths' text and punctuation ratios.

    Each ratio is normalized by the path's number of parent elements, so twenty comments score the same as one.
    """
    text_ratio = sum(
        (stats.chars - stats.link_chars) / len(stats.holders)
        for stats in paths.values()
    )
    punctuation_ratio = sum(
        stats.marks / len(stats.holders) for stats in paths.values()
    )
    return math.sqrt((text_ratio + 1) * (punctuation_ratio + 1))


def _looks_like_boilerplate(path: TagPath) -> bool:
    has_boilerplate_name = not BOILERPLATE_NAMES.isdisjoint(
        path.names
    ) and LAYOUT_NAMES.isdisjoint(path.names)
    return has_boilerplate_name or path.tag in BOILERPLATE_TAGS


def _resolve_path_contexts(
    page: Page, path_stats: dict[TagPath, _PathStats]
) -> dict[TagPath, _PathContext]:
    root, *paths = page.paths
    subtree_chars = defaultdict(
        int, {path: stats.chars for path, stats in path_stats.items()}
    )
    parents = set()
    with_title = set()
    with_main = set()
    boilerplate_ancestors = set()
    for path in reversed(paths):
        parents.add(path.parent)
        subtree_chars[path.parent] += subtree_chars[path]
        for paths_with_tag, tag in ((with_title, "h1"), (with_main, "main")):
            if path.tag == tag or path in paths_with_tag:
                paths_with_tag.update((path, path.parent))
        if path in boilerplate_ancestors or _looks_like_boilerplate(path):
            boilerplate_ancestors.add(path.parent)

    contexts = {root: _PathContext(root)}
    for path in paths:
        parent_context = contexts[path.parent]
        # A form wrapping the whole article is not boilerplate, and neither is the article's own header.
        is_content_wrapper = (
            path in with_main
            or path in with_title
            and (
                parent_context.in_main or 2 * subtree_chars[path] > subtree_chars[root]
            )
        )
        is_page_wrapper = (
            path.tag == "form"
            and path in boilerplate_ancestors
            and subtree_chars[path] == subtree_chars[root]
        )
        is_boilerplate = _looks_like_boilerplate(path) and not (
            is_content_wrapper or is_page_wrapper
        )
        is_paragraph = path.tag in ("div", "td") and not (
            path.names or path in parents or parent_context.box is root
        )
        is_container = (
            parent_context.box is root
            if path.tag == "section"
            else path.tag in CONTAINER_TAGS and not is_paragraph
        )
        contexts[path] = _PathContext(
            box=path if is_container else parent_context.box,
            article=path if path.tag == "article" else parent_context.article,
            in_main=parent_context.in_main or path.tag in ("main", "article"),
            in_furniture=parent_context.in_furniture or is_boilerplate,
        )
    return contexts
