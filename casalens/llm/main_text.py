"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, scaled by a logarithmic factor that penalizes links. Its density sum
is the total density of its children, and peaks where dense paragraphs are siblings. The subtree with the highest
density sum is treated as the article. The minimum density on the path from that subtree to the body is the threshold
for including additional content blocks.

Elements whose markup identifies them as boilerplate count as links, and their text is always excluded.
"""

import math
import re
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casalens.llm.batches import sliced_udf
from casalens.llm.html_tree import HtmlTree, parse_html

# Tags and class/id/role keywords that commonly indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
IGNORED_CLASS_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")

CONTAINER_TAGS = frozenset("article body center div form main section td".split())
LINK_LIST_TAGS = frozenset("div ol section ul".split())
HEADING_TAGS = frozenset("h1 h2 h3".split())
CODE_TAGS = frozenset("code pre".split())

# Minimum fraction of the article's density sum for a continuation block; link text ratio above which a list is a menu.
MIN_PART_SHARE = 0.3
MENU_LINK_SHARE = 0.8

# A comment thread has several posts that start with a short byline. A long enough titled article above it takes priority.
MIN_POSTS = 3
MAX_SIGNATURE_CHARS = 80
MIN_ARTICLE_CHARS = 200

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace `text` (the main text of the full `html` column) and `n_chars` (its length in code points).

    Blocks are joined with a newline, and whitespace within a block is collapsed to a single space. Null, empty and
    boilerplate-only pages yield an empty string. Malformed markup and arbitrary nesting depth are supported, and
    density sum ties go to the first subtree. Rows are processed independently: duplicates are kept, other columns
    pass through, and empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "") for html in batch.to_pylist()], pa.string()
        )

    extracted = pages.withColumn("text", sliced_udf(extract_batch, "string")("html"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    tree = parse_html(html)
    selected = select_content(DensityStats(tree))
    lines = groupby((run for run in tree.runs if selected[run[0]]), itemgetter(1))
    return "\n".join(
        filter(
            None,
            (" ".join("".join(run[2] for run in runs).split()) for _, runs in lines),
        )
    )


class DensityStats:
    """Subtree counts, composite density and density sum for every element of an HTML tree."""

    def __init__(self, tree: HtmlTree):
        self.tree = tree
        own_chars = [0] * len(tree.tags)
        for element, _, text in tree.runs:
            own_chars[element] += len(text.strip())
        self.chars = _subtree_totals(tree, own_chars)
        self.titles = _subtree_totals(tree, [tag == "h1" for tag in tree.tags])
        self.furniture = _flag_boilerplate(tree, self.chars, self.titles)
        is_link = [
            tag == "a" or is_boilerplate
            for tag, is_boilerplate in zip(tree.tags, self.furniture)
        ]
        own_link_chars = [
            chars * in_link
            for chars, in_link in zip(
                own_chars, _propagate_to_descendants(tree, is_link)
            )
        ]
        self.link_chars = _subtree_totals(tree, own_link_chars)
        self.links = _subtree_totals(tree, is_link)
        n_tags = [size - 1 for size in _subtree_totals(tree, [1] * len(tree.tags))]
        page_link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        counts = zip(self.chars, n_tags, self.link_chars, self.links)
        self.density = [
            composite_density(*element_counts, page_link_ratio)
            for element_counts in counts
        ]

        # Treat a container's direct text as an additional child.
        own_counts = zip(tree.tags, own_chars, own_link_chars)
        self.sums = [
            (
                composite_density(chars, 0, link_chars, 0, page_link_ratio)
                if tag in CONTAINER_TAGS
                else 0.0
            )
            for tag, chars, link_chars in own_counts
        ]
        for element in range(1, len(tree.tags)):
            if not self.furniture[element]:
                self.sums[tree.parents[element]] += self.density[element]

    def is_outline(self, element: int) -> bool:
        """Return whether the element is structural (contains an `h1`, or is an `h2` or `section`), however short."""
        return self.titles[element] > 0 or self.tree.tags[element] in ("h2", "section")

    def is_thread(self, element: int) -> bool:
        """Return whether most of the text is in posts: containers whose first child is short and not a heading."""
        tree, children = self.tree, self.tree.children
        first_children = (
            (child, children[child][0])
            for child in children[element]
            if tree.tags[child] != "p" and children[child][1:]
        )
        posts = [
            child
            for child, first in first_children
            if self.chars[first] <= MAX_SIGNATURE_CHARS
            and tree.tags[first] not in HEADING_TAGS
        ]
        return (
            len(posts) >= MIN_POSTS
            and 2 * sum(self.chars[post] for post in posts) > self.chars[element]
        )

    def is_menu(self, element: int) -> bool:
        mostly_links = (
            self.links[element] > 1
            and self.link_chars[element] > MENU_LINK_SHARE * self.chars[element]
        )
        return mostly_links and self.tree.tags[element] in LINK_LIST_TAGS


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled by the log ratio of text and tags to links.

    Returns 0 if there is no text. Other zero counts are treated as 1.
    """
    if not chars:
        return 0.0
    non_link_chars = chars - link_chars or 1
    tags = tags or 1
    link_chars = link_chars or 1
    links = links or 1
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return max(chars / tags * math.log(chars / link_chars * tags / links, base), 0.0)


def select_content(stats: DensityStats) -> list[bool]:
    """Return a mask of the elements whose direct text belongs to the main text."""
    tree = stats.tree
    elements = range(len(stats.tree.tags))
    best = _find_main_element(stats)
    path = tree.path(best)
    # The density sum may peak inside one long paragraph or section, so expand to the enclosing article or container.
    articles = [element for element in path if tree.tags[element] == "article"]
    main = (
        articles[0]
        if articles
        else next(element for element in path if tree.tags[element] in CONTAINER_TAGS)
    )
    threshold = min(stats.density[element] for element in path)
    on_path = set(path)
    extra_blocks = (
        _find_continuation_blocks(stats, main, stats.sums[best])
        | _find_intro_elements(stats, main)
        | _find_sibling_sections(stats, main)
    )

    reachable = [True] * len(elements)
    selected = [main == 0] * len(elements)
    rejected = list(stats.furniture)
    for element in elements[1:]:
        parent = tree.parents[element]
        is_dense = stats.density[element] >= threshold
        reachable[element] = reachable[parent] and (
            is_dense or stats.is_outline(element)
        )
        if element in on_path:
            selected[element] = selected[parent] or element == main
        else:
            rejected[element] |= (
                rejected[parent] or not is_dense and stats.is_menu(element)
            )
            is_candidate = (
                selected[parent] or reachable[element] and element in extra_blocks
            )
            selected[element] = is_candidate and not rejected[element]
    return selected


def _find_main_element(stats: DensityStats) -> int:
    """Return the candidate with the highest density sum, preferring a titled article over a comment thread below it."""
    candidates = _find_candidates(stats)
    best = max(candidates, key=stats.sums.__getitem__)
    if not stats.is_thread(best):
        return best
    ancestors = set(stats.tree.path(best))
    preceding = max(
        (idx for idx in candidates if idx < best and idx not in ancestors),
        key=stats.sums.__getitem__,
        default=best,
    )
    is_long = stats.chars[preceding] - stats.link_chars[preceding] >= MIN_ARTICLE_CHARS
    return (
        preceding
        if is_long
        and (stats.titles[preceding] or _find_intro_elements(stats, preceding))
        else best
    )


def _find_candidates(stats: DensityStats) -> list[int]:
    """Return non-boilerplate elements, restricted to a `main` element or titled `article` if one contains text."""
    tree = stats.tree
    is_content_root = [
        tag == "main" or tag == "article" and n_titles > 0
        for tag, n_titles in zip(tree.tags, stats.titles)
    ]
    non_boilerplate = [
        element
        for element, is_boilerplate in enumerate(stats.furniture)
        if not is_boilerplate
    ]
    in_content_root = _propagate_to_descendants(tree, is_content_root)
    return [
        element
        for element in non_boilerplate
        if in_content_root[element] and stats.sums[element]
    ] or non_boilerplate


def _find_continuation_blocks(
    stats: DensityStats, main: int, best_sum: float
) -> set[int]:
    """Find paragraph containers with the same tag and class as `main` and a comparable density sum.

    This handles articles that are split into several blocks, for example by ads.
    """
    tree = stats.tree
    containers = {
        parent for parent, tag in zip(tree.parents, tree.tags) if tag == "p"
    } - {main}
    candidates = (
        idx
        for idx in containers
        if tree.tags[idx] == tree.tags[main]
        and stats.sums[idx] >= MIN_PART_SHARE * best_sum
    )
    return {
        idx
        for idx in candidates
        if _get_class(tree, idx) == _get_class(tree, main) and not stats.is_thread(idx)
    }


def _find_intro_elements(stats: DensityStats, main: int) -> set[int]:
    """Find the title preceding an untitled `main`, plus any headings and paragraphs in between.

    Searches the siblings of `main`, or of its outermost wrapper that adds no text. A nested `h1` or an `h2` could be
    the site name, so it only counts if `main` does not start with a heading and their shared parent holds less than
    the whole page's text.
    """
    tree = stats.tree
    if stats.titles[main]:
        return set()
    wrapper = min(
        element
        for element in tree.path(main)
        if stats.chars[element] == stats.chars[main]
    )
    parent = tree.parents[wrapper]
    preceding = [
        element
        for element in tree.children[parent]
        if element < wrapper and not stats.furniture[element]
    ]
    lenient = stats.chars[parent] < stats.chars[0] and HEADING_TAGS.isdisjoint(
        tree.tags[main + 1 : main + 2]
    )
    titles = [
        idx
        for idx in preceding
        if tree.tags[idx] == "h1"
        or lenient
        and stats.titles[idx]
        and stats.links[idx] < 2
    ]
    subtitles = [idx for idx in preceding if lenient and tree.tags[idx] == "h2"]
    title = max(titles or subtitles, default=wrapper)
    return {
        idx
        for idx in preceding
        if idx == title or idx > title and tree.tags[idx] in (*HEADING_TAGS, "p")
    }


def _find_sibling_sections(stats: DensityStats, main: int) -> set[int]:
    """Find sibling sections with the same class as `main`, if `main` is a section whose title is outside it."""
    tree = stats.tree
    if (
        tree.tags[main] != "section"
        or stats.titles[main]
        or not stats.titles[tree.parents[main]]
    ):
        return set()
    sections = (
        element
        for element in tree.children[tree.parents[main]]
        if tree.tags[element] == "section"
    )
    return {
        idx
        for idx in sections
        if _get_class(tree, idx) == _get_class(tree, main) and not stats.is_thread(idx)
    }


def _flag_boilerplate(
    tree: HtmlTree, char_counts: list[int], title_counts: list[int]
) -> list[bool]:
    """Return a mask of boilerplate elements and their descendants.

    Form tags and boilerplate attributes are ignored on article wrappers: elements that contain the `main` element,
    or that contain an `h1` and either are an `article` or hold most of the text. Attributes are also ignored inside
    code blocks, where they are used for syntax highlighting. Heading ids are ignored because they are only anchors.
    """
    tags = tree.tags
    is_boilerplate = [tag in BOILERPLATE_TAGS for tag in tags]
    if "header" in tags:
        in_article = _propagate_to_descendants(
            tree, [tag in ("article", "main") for tag in tags]
        )
        for element in (
            idx
            for idx, tag in enumerate(tags)
            if tag == "header" and not in_article[idx]
        ):
            has_sole_title = title_counts[element] == title_counts[0] == 1
            is_boilerplate[element] = not (
                has_sole_title and _is_section_header(tree, char_counts, element)
            )
    in_code = _propagate_to_descendants(
        tree, [tags[parent] in CODE_TAGS for parent in tree.parents]
    )
    main_counts = _subtree_totals(tree, [tag == "main" for tag in tags])
    for element, (tag, attributes) in enumerate(zip(tags, tree.attributes)):
        if (
            tag == "form"
            or attributes
            and not in_code[element]
            and _has_boilerplate_attributes(tag, _parse_attributes(attributes))
        ):
            wraps_article = (
                main_counts[element]
                or title_counts[element]
                and (tag == "article" or 2 * char_counts[element] > char_counts[0])
            )
            is_boilerplate[element] |= not wraps_article
    return _propagate_to_descendants(tree, is_boilerplate)


def _is_section_header(tree: HtmlTree, char_counts: list[int], header: int) -> bool:
    """Return whether a header has only headings and paragraphs and introduces a section smaller than the page."""
    is_text_only = all(
        tree.tags[child] in (*HEADING_TAGS, "p") for child in tree.children[header]
    )
    return (
        is_text_only
        and char_counts[header] < char_counts[tree.parents[header]] < char_counts[0]
    )


def _get_class(tree: HtmlTree, element: int) -> str | None:
    return _parse_attributes(tree.attributes[element]).get("class")


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }


def _has_boilerplate_attributes(tag: str, attributes: dict[str, str]) -> bool:
    checked_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = " ".join(
        attributes.get(attribute, "") for attribute in checked_attributes
    ).split()
    words = {
        word.lower()
        for name in names
        if not name.startswith(IGNORED_CLASS_PREFIXES)
        for word in _NAME_WORD.findall(name)
    }
    return bool(
        words & BOILERPLATE_WORDS
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", ""))
    )


def _subtree_totals(tree: HtmlTree, values: list[int]) -> list[int]:
    totals, parents = list(values), tree.parents
    for element in range(len(totals) - 1, 0, -1):
        totals[parents[element]] += totals[element]
    return totals


def _propagate_to_descendants(tree: HtmlTree, flags: list[bool]) -> list[bool]:
    inherited = list(flags)
    for element, parent in enumerate(tree.parents):
        inherited[element] |= inherited[parent]
    return inherited
