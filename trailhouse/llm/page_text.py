"""Main text of web pages, by wrappers inferred from the pages of each host.

Pages of one host are mostly filled-in templates. Their token streams (block
elements and the text between them) are aligned one after the other into a
wrapper, a regular expression without alternatives. Where streams disagree, the
elements that only some pages have become optional groups, neighbours that
repeat become repeated groups, and differing strings become text slots.

A wrapper holds for each element how much text and how much link text the
host's pages have there. That tells which element holds the articles and which
parts inside it are menus or fixed phrases, also for pages with little text.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.tables import stored
from trailhouse.llm.url_filter import url_part

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""
#: Comments, declarations, elements whose content is no markup, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object)(?=[\s/>])" + ATTRIBUTES + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>" + ATTRIBUTES + ")>",
    re.S | re.I,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Tags inside a line of text; they neither begin nor end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same set closes, up to an element around them.
CLOSED_BY_NEXT = [({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table", "tbody", "thead"})]
CONTAINERS = set("body div section main article td center".split())
HEADINGS = {"h1", "h2"}

FURNITURE_TAGS = set("nav footer aside form dialog button menu".split())
#: Words in the class, id or role of an element that holds no part of an article.
FURNITURE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related replies reply "
    "search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
HEAD_TAGS, HEAD_WORDS = {"header"}, {"header"}
ARTICLE_WORDS = {"article", "articlebody"}

#: Link text from this share on makes a list a menu, if this many pages have it.
MENU_SHARE, MENU_PAGES = 0.9, 3
#: Elements without a name of their own are told apart by their place among their siblings, up to here.
PLACES = 9
#: Elements nested deeper than this belong to the element at this depth.
DEPTH = 100
#: Longest run of elements that is recognised as a repeated group.
GROUP_WIDTH = 4
#: Wrappers that a task holds before it hands them on.
HELD_WRAPPERS = 2000
#: Groups in which the wrappers of one host are aligned before they are aligned with each other.
FIRST_GROUPS = 64

TEXT = "#"


@dataclass(slots=True)
class Part:
    """An element, a repeated group (label ``(a b)``) or a text slot of a wrapper."""

    label: str
    items: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    linked: int = 0
    #: Checksum of a text that all pages have here; None once they differ.
    phrase: int | None = None

    def packed(self) -> list:
        return [self.label, [i.packed() for i in self.items], self.optional, self.repeated, self.pages, self.chars, self.linked, self.phrase]

    @staticmethod
    def unpacked(values: list) -> Part:
        return Part(values[0], [Part.unpacked(v) for v in values[1]], *values[2:])


def label_of(tag: str, attributes: str) -> str:
    """Tag and the letters of its class, id, role and item names, so that numbered names agree."""
    if tag in ("html", "body") or "=" not in attributes:
        return tag
    names = " ".join(m[1].strip("\"'") for m in NAMES.finditer(attributes))
    words = dict.fromkeys(w.lower() for w in NAME_PART.findall(names))
    return f"{tag}.{'-'.join(list(words)[:12])}" if words else tag


def read_page(html: str) -> tuple[Part, list[tuple[tuple[str, ...], str]]]:
    """The page's elements, and its blocks of text with the labels of the elements around them."""
    root = Part("")
    stack, path = [root], ()
    seen: list[dict[str, int]] = [defaultdict(int)]
    blocks: list[tuple[tuple[str, ...], str]] = []
    words: list[str] = []
    too_deep: dict[str, int] = defaultdict(int)
    in_link, linked, at = False, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            stack[-1].items.append(Part(TEXT, chars=len(text), linked=min(linked, len(text)), phrase=crc32(text.encode("utf-8", "replace"))))
            blocks.append((path, text))
        linked = 0

    def close(depth: int) -> None:
        nonlocal path
        del stack[depth:], seen[depth:]
        path = path[: depth - 1]

    def innermost(tags: set[str], within: set[str] = frozenset()) -> int:
        for depth in range(len(stack) - 1, 0, -1):
            tag = stack[depth].label.partition(".")[0].partition(":")[0]
            if tag in tags:
                return depth
            if tag in within:
                break
        return 0

    for token in MARKUP.finditer(html):
        if token.start() > at:
            text = unescape(html[at : token.start()])
            words.append(text)
            linked += len(text) if in_link else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not token["end"]
            elif tag == "br":
                words.append(" ")
            continue
        if not tag:
            continue
        end_block()
        if token["end"]:
            if too_deep[tag]:
                too_deep[tag] -= 1
            elif depth := innermost({tag}):
                close(depth)
            continue
        if depth := innermost({"p"}, CONTAINERS):
            close(depth)
        for tags, around in CLOSED_BY_NEXT:
            if tag in tags and (depth := innermost(tags, around)):
                close(depth)
        if tag in VOID:
            continue
        if len(stack) > DEPTH:
            too_deep[tag] += 1
            continue
        label = label_of(tag, token["attributes"])
        if label == tag and tag in CONTAINERS and tag != "body":
            seen[-1][tag] += 1
            label = f"{tag}:{min(seen[-1][tag], PLACES)}"
        element = Part(label)
        stack[-1].items.append(element)
        stack.append(element)
        seen.append(defaultdict(int))
        path += (label,)
    words.append(unescape(html[at:]))
    end_block()
    return root, blocks


def absorb(part: Part, other: Part) -> Part:
    """Align two parts with one label; the first one takes up the second."""
    part.optional |= other.optional
    part.repeated |= other.repeated
    part.pages += other.pages
    part.chars += other.chars
    part.linked += other.linked
    part.phrase = part.phrase if part.phrase == other.phrase else None
    part.items = aligned(part.items, other.items)
    return part


def folded(items: list[Part], known: set[str] = frozenset()) -> list[Part]:
    """Items with repeated neighbours, and runs in the form of ``known`` groups, as repeated groups."""
    out: list[Part] = []
    for item in items:
        if out and out[-1].label == item.label:
            pages = max(out[-1].pages, item.pages)
            optional = out[-1].optional and item.optional
            absorb(out[-1], item)
            out[-1].repeated, out[-1].optional, out[-1].pages = True, optional, pages
        else:
            out.append(item)
    for width in range(2, GROUP_WIDTH + 1):
        labels, grouped, k = [i.label for i in out], [], 0
        while k < len(out):
            run = labels[k : k + width]
            name = f"({' '.join(run)})"
            if len(run) == width and (run == labels[k + width : k + 2 * width] or name in known):
                group = Part(name, out[k : k + width], pages=out[k].pages)
                k += width
                while labels[k : k + width] == run:
                    for own, other in zip(group.items, out[k : k + width]):
                        absorb(own, other).pages = group.pages
                    group.repeated = True
                    k += width
                grouped.append(group)
            else:
                grouped.append(out[k])
                k += 1
        out = grouped
    return out


def aligned(left: list[Part], right: list[Part]) -> list[Part]:
    """One sequence of parts that fits both: at a mismatch, what comes before the next common part is optional."""
    if len(left) == len(right) and all(a.label == b.label for a, b in zip(left, right)):
        return [absorb(a, b) for a, b in zip(left, right)]
    groups = {i.label for i in (*left, *right) if i.label[:1] == "("}
    if groups:
        left, right = folded(left, groups), folded(right, groups)
    places: tuple[dict, dict] = defaultdict(list), defaultdict(list)
    for side, where in zip((left, right), places):
        for k, item in enumerate(side):
            where[item.label].append(k)

    def ahead(where: dict, label: str, start: int) -> float:
        found = where.get(label, ())
        k = bisect_left(found, start)
        return found[k] - start if k < len(found) else float("inf")

    out: list[Part] = []

    def skip(items: list[Part]) -> None:
        for item in items:
            item.optional = True
            out.append(item)

    i = j = 0
    while i < len(left) and j < len(right):
        if left[i].label == right[j].label:
            out.append(absorb(left[i], right[j]))
            i, j = i + 1, j + 1
            continue
        in_left, in_right = ahead(places[0], right[j].label, i), ahead(places[1], left[i].label, j)
        if in_left == in_right == float("inf"):
            skip([left[i], right[j]])
            i, j = i + 1, j + 1
        elif in_left <= in_right:
            skip(left[i : i + int(in_left)])
            i += int(in_left)
        else:
            skip(right[j : j + int(in_right)])
            j += int(in_right)
    skip(left[i:] + right[j:])
    return folded(out)


def page_wrapper(root: Part) -> Part:
    """The wrapper of a single page: its elements with repeats folded and text summed up."""
    order, waiting = [], [root]
    while waiting:
        part = waiting.pop()
        order.append(part)
        waiting += part.items
    for part in reversed(order):
        if part.items:
            part.chars, part.linked = sum(i.chars for i in part.items), sum(i.linked for i in part.items)
            part.items = folded(part.items)
    return root


def _names(label: str) -> tuple[str, set[str]]:
    tag, _, words = label.partition(".")
    return tag.partition(":")[0], set(words.split("-")) - {""}


def is_article(label: str) -> bool:
    tag, words = _names(label)
    return tag == "article" or bool(words & ARTICLE_WORDS and tag in CONTAINERS)


def _elements(part: Part) -> Iterator[Part]:
    """The elements and text slots directly inside a part, also those in groups."""
    for item in part.items:
        if item.label[:1] == "(":
            yield from _elements(item)
        else:
            yield item


def _holds(part: Part, wanted) -> bool:
    return any(wanted(i.label) or _holds(i, wanted) for i in _elements(part))


@dataclass
class Extraction:
    """Paths of the elements that hold a host's articles, and of parts inside them to leave out."""

    main: set[tuple[str, ...]]
    left_out: set[tuple[str, ...]]

    def text(self, blocks: list[tuple[tuple[str, ...], str]]) -> str | None:
        """The kept blocks, one a line; None when the page has none of the main elements."""
        kept: dict[tuple[str, ...], bool | None] = {}
        for path, _ in blocks:
            if path not in kept:
                starts = [path[:k] for k in range(len(path) + 1)]
                kept[path] = None if self.main.isdisjoint(starts) else self.left_out.isdisjoint(starts)
        if all(k is None for k in kept.values()):
            return None
        return "\n".join(text for path, text in blocks if kept[path])


def is_furniture(part: Part, in_article: bool) -> bool:
    """Whether the names of an element say that it holds no part of an article."""
    tag, words = _names(part.label)
    named = tag in FURNITURE_TAGS or words & FURNITURE_WORDS or (not in_article and (tag in HEAD_TAGS or words & HEAD_WORDS))
    # A name such as "with-sidebar" can also stand on what is around the article.
    return bool(named) and not (tag not in FURNITURE_TAGS and _holds(part, is_article))


def extraction(wrapper: Part) -> Extraction:
    """Where the pages behind a wrapper have their main text.

    Marked articles come first, then a marked main part. Without marks it is
    the innermost element that holds most text outside links, together with
    the heading.
    """
    main: list[tuple[tuple[str, ...], Part]] = []

    def marked(part: Part, path: tuple[str, ...], wanted) -> None:
        for item in _elements(part):
            if item.label != TEXT and not is_furniture(item, False):
                inner = path + (item.label,)
                main.append((inner, item)) if wanted(item.label) else marked(item, inner, wanted)

    marked(wrapper, (), is_article)
    if not main:
        marked(wrapper, (), lambda label: _names(label)[0] == "main" or "main" in _names(label)[1] and _names(label)[0] in CONTAINERS)
    if not main:
        main.append(_fullest(wrapper))

    left_out: set[tuple[str, ...]] = set()

    def inspect(part: Part, path: tuple[str, ...]) -> None:
        container = _names(part.label)[0] in CONTAINERS
        for item in _elements(part):
            inner = path + (item.label,)
            if item.label == TEXT:
                continue
            tag, _ = _names(item.label)
            often = item.pages >= MENU_PAGES and not item.optional
            menu = often and container and item.linked >= MENU_SHARE * item.chars > 0 and tag in CONTAINERS | {"ul", "ol", "table"}
            fixed = often and tag in CONTAINERS and len(item.items) == 1 and item.items[0].label == TEXT and item.items[0].phrase is not None
            if is_furniture(item, True) or menu or (fixed and part.phrase is None and _varies(part)):
                left_out.add(inner)
            else:
                inspect(item, inner)

    for path, part in main:
        inspect(part, path)
    return Extraction({path for path, _ in main}, left_out)


def _varies(part: Part) -> bool:
    """Whether any text in the part differs between pages."""
    return any(i.phrase is None if i.label == TEXT else _varies(i) for i in _elements(part))


def _own_text(part: Part) -> int:
    """Characters outside links and outside elements whose names rule them out."""
    if part.label == TEXT:
        return part.chars - part.linked
    return 0 if is_furniture(part, False) else sum(map(_own_text, _elements(part)))


def _fullest(wrapper: Part) -> tuple[tuple[str, ...], Part]:
    path, part = (), wrapper
    while True:
        sizes = [(_own_text(i), i) for i in _elements(part) if i.label != TEXT]
        total = sum(map(_own_text, _elements(part)))
        if not sizes:
            return path, part
        most, item = max(sizes, key=lambda s: s[0])
        heading = any(_names(i.label)[0] in HEADINGS for i in _elements(part))
        if heading or 2 * most <= total or _names(item.label)[0] not in CONTAINERS | {"html", "table", "tbody", "tr"}:
            return path, part
        path, part = path + (item.label,), item


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Part] = {}

    def packed() -> pa.RecordBatch:
        values = [json.dumps(w.packed()) for w in wrappers.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(values, pa.string())], ["host", "wrapper"])

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = page_wrapper(read_page(html)[0])
            wrappers[host] = absorb(wrappers[host], page) if host in wrappers else page
            if len(wrappers) >= HELD_WRAPPERS:
                yield packed()
                wrappers.clear()
    yield packed()


def _joined(rows: pd.DataFrame) -> Part:
    first, *others = (Part.unpacked(json.loads(w)) for w in sorted(rows["wrapper"]))
    for other in others:
        first = absorb(first, other)
    return first


def _join_some(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(_joined(rows).packed())]})


def _join_rest(rows: pd.DataFrame) -> pd.DataFrame:
    found = extraction(_joined(rows))
    return pd.DataFrame({"host": rows["host"].iloc[:1], "rule": [json.dumps([sorted(found.main), sorted(found.left_out)])]})


def host_rules(pages: DataFrame) -> DataFrame:
    """``host`` and ``rule`` (where its pages have their main text) from ``host`` and ``html`` of all pages.

    Each task aligns the pages it reads, host by host, and hands on one small
    wrapper per host. Those are aligned in groups first, so that a host with a
    large share of all pages never meets in one task.
    """
    wrappers = pages.mapInArrow(_learn, "host string, wrapper string")
    grouped = wrappers.withColumn("part", F.pmod(F.hash("wrapper"), F.lit(FIRST_GROUPS)))
    some = grouped.groupBy("host", "part").applyInPandas(_join_some, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(_join_rest, "host string, rule string")


def page_text(html: str, rule: Extraction | None = None) -> str:
    """Main text of one page by its host's rule, or by its own structure where that finds nothing."""
    root, blocks = read_page(html)
    found = rule.text(blocks) if rule else None
    if found is None:
        found = extraction(page_wrapper(root)).text(blocks)
    return found or ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules: dict[str | None, Extraction | None] = {None: None}
    for batch in batches:
        texts = []
        for html, rule in zip(batch["html"].to_pylist(), batch["rule"].to_pylist()):
            if rule not in rules:
                if len(rules) > HELD_WRAPPERS:
                    rules = {None: None}
                rules[rule] = Extraction(*({tuple(path) for path in paths} for paths in json.loads(rule)))
            texts.append(page_text(html or "", rules[rule]))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Needs these columns and ``html``; others are ignored. The text is the
    article without menus, headers, footers, sidebars, notices, adverts, forms
    and comments: one line per block, white space as single spaces, character
    references decoded. Null, empty and text-free pages have an empty text.
    Pages without a host in their url are read by their own structure alone.
    Repeated rows give repeated results, an empty table an empty one.
    """
    own = pages.select(F.col("page_id").cast("long"), "url", "html", F.lower(url_part("url", 1)).alias("host"))
    rules = stored(host_rules(own.where("host != '' and html is not null").select("host", "html")), "host-rules")
    return own.join(rules, "host", "left").select("page_id", "url", "html", "rule").mapInArrow(_extract, "page_id long, url string, text string")
