"""A lenient HTML parser that retains the elements, nesting and text needed to compute text density."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Standard HTML elements: void (no content), raw text (content is not parsed as markup) and block-level (start a line).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW = "script style textarea title noscript noframes iframe template".split()
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# Open block elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(RAW)})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)


@dataclass
class HtmlTree:
    """HTML elements in document order, with parents before their children. Element 0 is the body.

    `runs` holds the text nodes in document order as (element index, line number, text) tuples.
    """

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    children: list[list[int]] = field(default_factory=lambda: [[]])
    runs: list[tuple[int, int, str]] = field(default_factory=list)

    def path(self, element: int) -> list[int]:
        """Return `element` and its ancestors, up to and including the body."""
        path = [element]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path


def parse_html(html: str) -> HtmlTree:
    """Parse HTML into a tree in linear time, dropping comments, scripts and styles.

    Missing end tags are inferred, unmatched end tags are ignored, and character references are decoded.
    """
    tree = HtmlTree()
    tags, parents = tree.tags, tree.parents
    nearest_blocks, open_counts, current, line_number = [0], Counter(), 0, 0

    def close_tag(tag: str) -> None:
        nonlocal current, line_number
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = tags[current], parents[current]
            open_counts[closed_tag] -= 1
            line_number += closed_tag in BLOCK_TAGS

    parts = [*_MARKUP.split(html.removeprefix("﻿")), None, None, None, None]
    for text, closing_slash, name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            tree.runs.append((current, line_number, unescape(text)))
        if name is None or (tag := name.lower()) in DOCUMENT_TAGS:
            continue
        is_block = tag in BLOCK_TAGS
        line_number += is_block or tag == "br"
        if closing_slash:
            if open_counts[tag]:
                close_tag(tag)
            continue
        if is_block:
            while (
                block_tag := tags[nearest_blocks[current]]
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                close_tag(block_tag)
        element = len(tags)
        tags.append(tag)
        tree.attributes.append(attributes)
        parents.append(current)
        tree.children.append([])
        tree.children[current].append(element)
        nearest_blocks.append(element if is_block else nearest_blocks[current])
        if tag not in VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            current = element
            open_counts[tag] += 1
    return tree
