"""Extract the main text of web pages by composite text density.

A node's density is its characters per tag, lowered the more of them are link text. The
node whose children's densities have the largest sum holds the article. The smallest
density on the way from it up to the body is the threshold: every subtree of at least that
density adds the node with its largest sum to the result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*+(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = {tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.I) for tag in ("script", "style", "title", "textarea", "noscript", "iframe", "template")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Opening one of these ends an open paragraph; opening a key ends an open element of its kinds.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
HOLDS = frozenset("ul ol dl table".split())

#: Elements, and words in their class, id or role, that mark what is not the article.
ASIDE_TAGS = frozenset("nav header footer aside form button select menu svg object dialog head".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent "
                        "disclaimer disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup "
                        "promo promoted promotion related replies respond share sharing sidebar social sponsor sponsored subscribe "
                        "toolbar widget complementary contentinfo".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Words that mark what readers wrote. Like asides marked by their tag, it is never the article, however long.
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
#: If less than this share of a page's text lies outside asides, the article must be in one of them.
LEAST_OUTSIDE = 0.25


class Node:
    __slots__ = ("tag", "parent", "children", "aside", "final", "text", "outside", "chars", "tags", "link_chars",
                 "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False, final: bool = False):
        self.tag, self.parent, self.aside, self.final, self.children = tag, parent, aside, final, []
        self.chars = self.tags = self.link_chars = self.link_tags = self.text = self.outside = 0
        self.density = self.density_sum = 0.0
        if parent:
            parent.children.append(self)


def names_one_of(words: frozenset[str], name: str) -> bool:
    """Whether a class like ``post-comments`` names one of ``words``; ``has-sidebar`` only speaks of one."""
    parts = re.split(r"[\W_]+", name)
    return parts[0] not in ("has", "with", "no") and not words.isdisjoint(parts)


def parse(page: str) -> tuple[Node, list[Node]]:
    """The tree of a page; children are nodes and pieces of text. Also all nodes, parents first."""
    root = Node("body", None)
    nodes, here, at = [root], root, 0
    while match := MARKUP.search(page, at):
        if match.start() > at:
            here.children.append(page[at:match.start()])
        at, closing, tag = match.end(), match[1], (match[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if closing:
            node = here
            while node is not root and node.tag != tag:
                node = node.parent
            here = node.parent if node is not root else here
            continue
        if tag in RAW:
            at = RAW[tag].search(page, at).end()
            continue
        ends = {"p"} if tag in ENDS_PARAGRAPH else ENDS.get(tag, ())
        node = here
        while ends and node is not root and node.tag not in HOLDS:
            if node.tag in ends:
                here = node.parent
                if tag not in ("tr", "td", "th"):
                    break
            elif node.tag not in INLINE and tag in ENDS_PARAGRAPH:
                break
            node = node.parent
        names = [name for m in NAMES.finditer(match[3] or "") for name in (m[1] or m[2] or m[3] or "").lower().split()]
        node = Node(tag, here, tag in ASIDE_TAGS or any(names_one_of(ASIDE_WORDS, name) for name in names),
                    tag in ASIDE_TAGS and tag != "form" or any(names_one_of(COMMENT_WORDS, name) for name in names))
        nodes.append(node)
        if tag not in VOID and not match[3].endswith("/"):
            here = node
    if at < len(page):
        here.children.append(page[at:])
    return root, nodes


def in_aside(node: Node | None) -> bool:
    while node and not node.aside:
        node = node.parent
    return node is not None


def restore_article(nodes: list[Node]) -> None:
    """Some pages put the article into a form, or into a wrapper named after the sidebar beside it. Without an
    article tag outside asides, and as long as almost no text lies there, the outermost aside with most
    of the text is none."""
    for node in reversed(nodes):
        if node.tag != "a" and not node.final:
            pieces = sum(len(child) - child.count(" ") for child in node.children if isinstance(child, str) and not child.isspace())
            inner = [child for child in node.children if isinstance(child, Node)]
            node.text = pieces + sum(child.text for child in inner)
            node.outside = pieces + sum(child.outside for child in inner if not child.aside)
    if any(node.tag in ARTICLE_TAGS and node.outside and not in_aside(node) for node in nodes):
        return
    root = node = nodes[0]
    while node and root.outside < LEAST_OUTSIDE * root.text:
        node = next((child for child in node.children if isinstance(child, Node) and 2 * child.text > root.text), None)
        if node and node.aside:
            node.aside = False
            root.outside += node.outside


def measure(nodes: list[Node]) -> None:
    """Densities of all nodes, children before parents. Asides count for nothing. Of the tags
    inside a block, links count and mere formatting doesn't."""
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child) - child.count(" ") if not child.isspace() else 0
            elif not child.aside:
                link = child.tag == "a"
                node.chars += child.chars
                node.tags += child.tags + (link or child.tag not in INLINE and child.tag not in VOID)
                node.link_chars += child.chars if link else child.link_chars
                node.link_tags += child.link_tags + link
    body = nodes[0]
    links = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars and not node.aside:
            base = log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + links * node.chars + e)
            per_link = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = max(node.chars / max(node.tags, 1) * log(per_link) / max(base, 1.0), 0.0)
        node.density_sum = sum(child.density for child in node.children if isinstance(child, Node) and child.tag not in INLINE)


def densest(node: Node) -> Node:
    """The node with the largest sum in a subtree, the outermost if several have it."""
    best, todo = node, [node]
    while todo:
        here = todo.pop()
        if here.density_sum > best.density_sum:
            best = here
        todo.extend(child for child in reversed(here.children) if isinstance(child, Node) and not child.aside)
    return best


def main_text(page: str) -> str:
    """The main text of one page; empty if it has none."""
    root, nodes = parse(page)
    restore_article(nodes)
    measure(nodes)
    article = node = densest(root)
    while node is not None:
        article, node = node if node.tag in ARTICLE_TAGS else article, node.parent
    threshold, node = article.density, article
    while node is not None:
        threshold, node = min(threshold, node.density), node.parent
    chosen, todo = {article}, [root]
    while todo:
        node = todo.pop()
        if not node.aside and node.density >= threshold and node.chars:
            chosen.add(densest(node))
            todo.extend(child for child in node.children if isinstance(child, Node))
    pieces: list[str] = []
    todo = [(root, root in chosen)]
    while todo:
        item, inside = todo.pop()
        if isinstance(item, str):
            if inside:
                pieces.append(item)
        elif not item.aside:
            inside = inside or item in chosen
            edge = "" if item.tag in INLINE else "\n"
            todo.append((edge, inside))
            todo.extend((child, inside) for child in reversed(item.children))
            todo.append((edge, inside))
    return " ".join(html.unescape("".join(pieces)).split())


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; null and empty pages have an empty one.

    Character references are decoded, white space is one space, and blocks are joined by one
    space in page order. An input column named like the output is replaced.
    """
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page or "") for page in column], dtype="object")

    return pages.withColumn(text_column, extract(F.col(html_column).cast("string")))
