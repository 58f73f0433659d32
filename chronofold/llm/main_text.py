"""Main text of web pages by the paths that a host's pages agree on.

Each page's containers are scored by how much running text they hold and how little of it
is links. A page votes for the path of its best container: tags and classes from the root
down, without the numbers that differ from page to page. The path with most votes on a host
is then used for all its pages; a page without it uses its own best container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofold.llm.text import join_bounded

#: Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td "
                   "tfoot th thead title tr ul".split())
#: Elements whose content is not part of an article.
ASIDE = frozenset("nav header footer aside form button select textarea input dialog menu template iframe object svg noscript "
                  "head title figure video audio canvas".split()) - {"figure"}
#: Elements whose content is no markup.
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "xmp")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may hold an article.
CONTAINERS = frozenset("article main section div td body".split())
#: Words in a class, id or role that mark what surrounds an article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|sidebar|side|aside|widget|toolbar|header|masthead|footer|foot|comments?|comment-?list|disqus|"
    r"respon[ds]\w*|repl(?:y|ies)|share|sharing|social|related|recommend\w*|pagination|pager|login|signup|search|skip|"
    r"complementary|contentinfo|navigation|alert|alertdialog)(?=$|[\s_-]|\d)", re.I)
_PIECE = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements that end when another of the same group starts.
_CLOSES = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}


@dataclass
class Node:
    """An open element, the container that it lies in or is, and how its text counts."""

    tag: str
    around: bool
    link: bool
    inside: int = 0
    mark: int = -1  # where the element starts whose name alone leaves this one out


@dataclass
class Container:
    parent: int
    tag: str
    label: str


@dataclass
class Page:
    """Blocks of text (with the number of linked characters) and the containers that they lie in.
    Containers are in page order, so each comes after its parent; the first is the page."""

    blocks: list[tuple[str, int, int]] = field(default_factory=list)
    containers: list[Container] = field(default_factory=lambda: [Container(-1, "", "")])

    def path(self, number: int) -> str:
        labels = []
        while number > 0:
            labels.append(self.containers[number].label)
            number = self.containers[number].parent
        return "".join(f"/{x}" for x in reversed(labels))

    def best(self) -> str | None:
        """Path of the article around the container with most running text, the innermost of equals.

        A block counts in full for its nearest container and for less further out, so that a
        wrapper of everything wins only where it has much text of its own.
        """
        n = len(self.containers)
        score, size, linked = [0.0] * n, [0] * n, [0] * n
        for text, inside, links in self.blocks:
            score[inside] += max(0, len(text) - 2 * links)
            size[inside] += len(text)
            linked[inside] += links
        for i in range(n - 1, 0, -1):
            parent = self.containers[i].parent
            score[parent] += 0.8 * score[i]
            size[parent] += size[i]
            linked[parent] += linked[i]
        if max(score) <= 0:
            return None
        return self.path(self._widened(max(range(n), key=lambda i: (score[i], i)), size, linked))

    def _widened(self, at: int, size: list[int], linked: list[int]) -> int:
        """The outermost article around a container, else its main element, else the outermost
        container below the body that adds nothing but running text, such as a title and a lead."""
        above = [at]
        while above[-1] > 0:
            above.append(self.containers[above[-1]].parent)
        for tag in ("article", "main"):
            around = [i for i in above if self.containers[i].tag == tag]
            if around:
                return around[-1]
        for outer in above[1:]:
            if self.containers[outer].tag in ("", "body") or 5 * (linked[outer] - linked[at]) > size[outer] - size[at]:
                break
            at = outer
        return at

    def text(self, path: str | None) -> str:
        """The blocks inside containers of this path; of a page without it, those in its best one."""
        found = self._text(path)
        return (self._text(self.best()) or "") if found is None else found

    def _text(self, path: str | None) -> str | None:
        if path is None:
            return None
        labels = path.split("/")[1:]
        met, chosen = [0], [not labels]  # how many labels of the path lead to a container, -1 off the path
        for c in self.containers[1:]:
            k = met[c.parent]
            met.append(k + 1 if 0 <= k < len(labels) and labels[k] == c.label else -1)
            chosen.append(chosen[c.parent] or met[-1] == len(labels))
        return "\n".join(t for t, inside, _ in self.blocks if chosen[inside]) if any(chosen) else None


def _label(tag: str, names: str) -> str:
    first = re.sub(r"\d+", "", names.split()[0]).strip("-_").replace("/", "") if names.split() else ""
    return f"{tag}.{first}" if first else tag


def parse(html: str | None) -> Page:
    """Read a page. An element that is named like a page's surroundings is read all the same if it
    holds the page's first article or, on a page without articles, nearly all text under a longer name."""
    kept: set[int] = set()
    while True:
        page, wrapper = _read(html, kept)
        if wrapper is None:
            return page
        kept.add(wrapper)


def _read(html: str | None, kept: set[int]) -> tuple[Page, int | None]:
    """Read a page's blocks outside menus, notices, forms, comments and the like.

    References are decoded once; white space in a block becomes one blank. Elements left open
    end with the one around them, as in browsers. Elements that start at a place in ``kept`` are
    read whatever their name. Also returns where an element starts that should be kept as well.
    """
    left_out: dict[int, int] = {}
    partly: set[int] = set()
    first_article = None
    page, stack, parts, linked = Page(), [Node("", False, False)], [], 0
    html = html or ""
    at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                page.blocks.append((text, stack[-1].inside, linked))
            parts.clear()
        linked = 0

    def close(depth: int) -> None:
        if any(n.tag in BLOCKS for n in stack[depth:]):
            flush()
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal linked
        if stack[-1].mark >= 0 and not stack[-1].link:
            left_out[stack[-1].mark] = left_out.get(stack[-1].mark, 0) + len(text.strip())
        if text and not stack[-1].around:
            parts.append(text)
            if stack[-1].link:
                linked += len(text)

    while (sign := html.find("<", at)) >= 0:
        m = _PIECE.match(html, sign)
        if not m:  # a bare sign is text, but for a tag that the page's end cuts off
            cut = html[sign + 1:sign + 2].isalpha() and ">" not in html[sign:]
            add(html[at:sign] if cut else html[at:sign + 1])
            at = len(html) if cut else sign + 1
            continue
        add(html[at:sign])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            else:
                add(" " if tag == "br" else "")
            continue
        if stack[-1].tag in _CLOSES and tag in _CLOSES[stack[-1].tag]:
            close(len(stack) - 1)
        elif tag in BLOCKS:
            # A paragraph ends here even when inline elements in it were left open.
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in BLOCKS), 0)
            if depth and tag in _CLOSES.get(stack[depth].tag, ()):
                close(depth)
            flush()
        found = {k.lower(): a or b or c for k, a, b, c in _NAMED.findall(m[3])} if m[3].strip() else {}
        names = " ".join(filter(None, (found.get("class"), found.get("id"), found.get("role"))))
        above = stack[-1]
        aside = tag in ASIDE or tag in RAW or "hidden" in found or found.get("aria-hidden") == "true"
        named = bool(names) and sign not in kept and tag not in ("html", "body", "article", "main") and bool(AROUND.search(names))
        around = above.around or aside or named
        mark = -1 if aside else above.mark if above.around else sign if named else -1
        if mark == sign and not any(AROUND.fullmatch(name) for name in names.split()):
            partly.add(sign)
        if tag in ("article", "main") and first_article is None and (mark >= 0 or not around):
            first_article = mark
        node = Node(tag, around, above.link or tag == "a", above.inside, mark)
        if tag in CONTAINERS and not around:
            node.inside = len(page.containers)
            page.containers.append(Container(above.inside, tag, _label(tag, found.get("class") or "")))
        if tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        stack.append(node)
    add(html[at:])
    flush()
    if first_article is not None:
        return page, first_article if first_article >= 0 else None
    most = 0.8 * (sum(len(text) for text, _, _ in page.blocks) + sum(left_out.values()))
    return page, next((i for i in partly if left_out.get(i, 0) > most), None)


#: Hosts with an agreed path up to which their table is broadcast (under 100 MB).
MOST_BROADCAST = 500_000


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_chars``, its code points.

    Null, empty and wordless pages have an empty text. Pages without a host vote together.
    Equal votes go to the longer path, then the first by name. Votes are counted where the
    pages are before they are sent, so a host of any size is no burden.
    """
    rows = pages.drop("text", "n_chars").withColumn("_host", F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit(""))))

    @F.pandas_udf("string")
    def best_path(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([parse(x).best() for x in batch], dtype=object)

    @F.pandas_udf("string")
    def text_at(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, paths in batches:
            yield pd.Series([parse(x).text(p) for x, p in zip(htmls, paths)], dtype=object)

    votes = rows.select("_host", best_path(html).alias("_path")).where("_path is not null").groupBy("_host", "_path").count()
    agreed = votes.groupBy("_host").agg(F.max_by("_path", F.struct("count", F.length("_path"), "_path")).alias("_path")).checkpoint()
    joined = join_bounded(rows, agreed, ["_host"], "left", MOST_BROADCAST)
    return joined.withColumn("text", text_at(html, F.col("_path"))).withColumn(
        "n_chars", F.length("text").cast("long")).drop("_host", "_path")


def page_texts(pages: DataFrame) -> DataFrame:
    """Every page's main text."""
    return extract_main_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
