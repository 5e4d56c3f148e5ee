"""Main text of web pages, by wrappers inferred for each host.

Pages of one host come from few templates. Their token streams (elements and text blocks) are aligned one after
the other with the wrapper found so far, a regular expression without alternatives: text that differs becomes a
text slot, elements that only some pages have become optional, and runs that repeat what comes just before them
become repeated groups. Every slot counts its characters, those in links, and whether its text ever changes. The
article is the part of the wrapper that holds most of the changing text. Menus, adverts and the like within or
around it are left out by their elements, names, links or unchanging text.

Each task aligns its own pages first, so a host with a third of all pages sends one wrapper per task. These are
merged in two steps, by host and a part of the tasks, then by host.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldroute.llm.common import arrow_batches, arrow_rows, by_size, stored
from fieldroute.llm.url_filter import host

#: Elements whose text no reader sees in the page.
UNSEEN = "script|style|title|noscript|template|svg|math|textarea|iframe|object|canvas|audio|video"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that belong to the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next of their kind begins.
ITEMS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements that never hold an article.
ASIDE = frozenset("nav footer aside form button select menu dialog fieldset".split())
#: Words in the names of elements that aren't part of the article.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
 disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted
 recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Deeper elements count as part of the one at this depth.
DEEPEST = 60
TEXT = "#"


def parsed(page: str) -> list:
    """The body of a page as nested ``[label, children]``; text blocks are ``["#", text, characters in links]``.

    Labels are the element and its names, digits left out; an element without names is told apart by its first child.
    Missing end tags are supplied as browsers do.
    """
    root = ["body", []]
    stack, parts, links, in_link, at = [root], [], 0, 0, 0

    def end_block():
        nonlocal parts, links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            stack[-1][1].append([TEXT, text, min(links, len(text))])
        parts, links = [], 0

    def close(depth: int):
        end_block()
        for node in stack[depth:]:
            if len(node[0].split()) == 1 and node[1] and node[0] in ("div", "section", "td", "table", "center"):
                node[0] += " >" + node[1][0][0].split()[0]
        del stack[depth:]

    def add(text: str):
        nonlocal links
        parts.append(text)
        links += len(text) if in_link else 0

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag in INLINE or tag in VOID:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                parts.append(" ")
            elif tag == "hr":
                end_block()
            continue
        if tag in ("html", "head", "body"):
            end_block()
            continue
        in_link = False
        opened = [node[0].split()[0] for node in stack]
        if token[2]:
            if tag in opened[1:]:
                close(len(opened) - 1 - opened[::-1].index(tag))
            else:
                end_block()
            continue
        if opened[-1] == "p" or opened[-1] in ITEMS.get(tag, "").split():
            close(len(stack) - 1)
            if stack[-1][0].split()[0] in ITEMS.get(tag, "").split():
                close(len(stack) - 1)
        else:
            end_block()
        if len(stack) < DEEPEST:
            names = " ".join(re.sub(r"\d+", "", "".join(n)) for n in _NAMES.findall(token[4]))
            node = [" ".join([tag, *names.split()]), []]
            stack[-1][1].append(node)
            stack.append(node)
    add(page[at:])
    close(1)
    end_block()
    return root


# A wrapper node is [label, optional, repeated, children]; a text slot is ["#", optional, repeated, [pages, characters,
# characters in links, checksum of the text or -1 if it changes]].


def _wrapped(node: list) -> list:
    if node[0] == TEXT:
        return [TEXT, False, False, [1, len(node[1]), node[2], zlib.crc32(node[1].encode("utf-8", "replace"))]]
    return [node[0], False, False, _folded([_wrapped(child) for child in node[1]])]


def _merge(into: list, other: list, same_page: bool) -> None:
    into[1], into[2] = into[1] or other[1], into[2] or other[2]
    if into[0] == TEXT:
        a, b = into[3], other[3]
        into[3] = [max(a[0], b[0]) if same_page else a[0] + b[0], a[1] + b[1], a[2] + b[2], a[3] if a[3] == b[3] else -1]
    else:
        into[3] = _aligned(into[3], other[3], same_page)


def _folded(nodes: list) -> list:
    """Merges runs of up to four nodes that repeat the run before them."""
    out = []
    for node in nodes:
        out.append(node)
        size = 1
        while size <= 4 and 2 * size <= len(out):
            first, again = out[-2 * size:-size], out[-size:]
            if [n[0] for n in first] == [n[0] for n in again]:
                for a, b in zip(first, again):
                    _merge(a, b, True)
                    a[2] = True
                del out[-size:]
                size = 1
            else:
                size += 1
    return out


def _aligned(left: list, right: list, same_page: bool) -> list:
    """Aligns two lists of nodes; what only one of them has becomes optional or, if it repeats what comes before, a repeated group."""
    a, b = [n[0] for n in left], [n[0] for n in right]
    out, i, j = [], 0, 0

    def alone(nodes):
        for node in nodes:
            node[1] = True
            out.append(node)

    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            _merge(left[i], right[j], same_page)
            out.append(left[i])
            i, j = i + 1, j + 1
            continue
        ahead = a.index(b[j], i) - i if b[j] in a[i:] else None
        behind = b.index(a[i], j) - j if a[i] in b[j:] else None
        if behind is None or ahead is not None and ahead <= behind:
            step = ahead or 1
            alone(left[i:i + step])
            i += step
        else:
            alone(right[j:j + behind])
            j += behind
    alone(left[i:])
    alone(right[j:])
    return _folded(out)


def _is_aside(label: str, in_article: bool) -> bool:
    tag, *names = label.split()
    return tag in ASIDE or tag == "header" and not in_article or any(w.lower() in ASIDE_NAMES for n in names if n[0] != ">" for w in _WORDS.findall(n))


def article_parts(wrapper: list) -> list:
    """The wrapper as ``[label, kept, children]``, where the parts of the article are kept."""
    def changing(node, in_article=False) -> int:
        if node[0] == TEXT:
            pages, chars, links, text = node[3]
            return chars - links if text < 0 or pages == 1 else 0
        if _is_aside(node[0], in_article):
            return 0
        return sum(changing(child, in_article or node[0].split()[0] in ("article", "main")) for child in node[3])

    # The article's element: go down while one child holds most of the changing text and no heading stands beside it.
    main = wrapper
    while main[0].split()[0] not in ("article", "main"):
        weights = [changing(child) for child in main[3]]
        inner = [(w, i) for i, (w, child) in enumerate(zip(weights, main[3])) if child[0] != TEXT and not child[2] and any(c[0] != TEXT for c in child[3])]
        best = max(inner, default=(0, 0))
        headed = any(child[0].split()[0] in ("h1", "h2") and w for child, w in zip(main[3], weights))
        if headed or 2 * best[0] <= sum(weights):
            break
        main = main[3][best[1]]
    seen = changing(main, True)

    def marked(node, inside: bool, everywhere: bool) -> list:
        inside, everywhere = inside or node is main, everywhere and not node[1]
        if node[0] == TEXT:
            pages, chars, links, text = node[3]
            template = everywhere and pages >= 10 and text >= 0
            return [TEXT, inside and not (seen and template), []]
        if node is not main and _is_aside(node[0], inside):
            return [node[0], False, []]
        return [node[0], inside, [marked(child, inside, everywhere) for child in node[3]]]

    return marked(wrapper, False, True)


def extracted(page: list, parts: list) -> list[str]:
    """The text blocks of a parsed page that match kept parts, in page order. A child without a match counts like its parent."""
    out = []

    def walk(nodes, known, kept):
        labels, at = [part[0] for part in known], 0
        for node in nodes:
            if node[0] in labels[at:]:
                at = labels.index(node[0], at)
            elif node[0] in labels:
                at = labels.index(node[0])
            part = known[at] if at < len(labels) and labels[at] == node[0] else [node[0], kept and not _is_aside(node[0], kept), []]
            if node[0] != TEXT:
                walk(node[1], part[2], part[1])
            elif part[1]:
                out.append(node[1])

    walk(page[1], parts[2], parts[1])
    return out


_PARTIAL = pa.schema([("host", pa.string()), ("wrapper", pa.string())])


def _page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One wrapper for each host among a task's pages, given out early when there are many hosts."""
    wrappers = {}
    for site, page in arrow_rows(by_size(batches, "html")):
        found = _wrapped(parsed(page or ""))
        if site in wrappers:
            _merge(wrappers[site], found, False)
        else:
            wrappers[site] = found
        if len(wrappers) > 2000:
            yield from ((h, json.dumps(w)) for h, w in wrappers.items())
            wrappers = {}
    yield from ((h, json.dumps(w)) for h, w in wrappers.items())


def _joined_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for site, rows in groupby(arrow_rows(batches), lambda row: row[0]):
        whole = None
        for _, wrapper in rows:
            if whole is None:
                whole = json.loads(wrapper)
            else:
                _merge(whole, json.loads(wrapper), False)
        yield site, json.dumps(whole)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host's pages, as JSON: host and wrapper. Pages without a host share one."""
    form = "host string, wrapper string"
    found = pages.select(F.coalesce(host(F.col("url")), F.lit("")).alias("host"), "html")
    found = found.mapInArrow(lambda b: arrow_batches(_page_wrappers(b), _PARTIAL, 64), form)
    for key in (["host", F.pmod(F.xxhash64("wrapper"), F.lit(64))], ["host"]):
        found = found.repartition(*key).sortWithinPartitions("host", "wrapper").mapInArrow(lambda b: arrow_batches(_joined_wrappers(b), _PARTIAL, 64), form)
    return found


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of every page: its blocks, one a line, with character references decoded.

    ``pages`` has page_id, url and html; other columns are left out. White space within a block becomes one blank. A page
    without html or without an article has an empty text. Repeated rows stay.
    """
    wrappers = stored(host_wrappers(pages)).withColumnRenamed("host", "_host")
    found = pages.select("page_id", "url", "html", F.coalesce(host(F.col("url")), F.lit("")).alias("_page_host"))
    found = found.join(wrappers, F.col("_page_host") == F.col("_host"), "left").select("page_id", "url", "html", "wrapper")
    schema = found.select("page_id", "url", F.lit("").alias("text")).schema

    def texts(batches):
        parts = {}
        for batch in by_size(batches, "html"):
            out = []
            for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper not in parts:
                    parts = parts if len(parts) < 500 else {}
                    parts[wrapper] = article_parts(json.loads(wrapper))
                out.append("\n".join(extracted(parsed(page or ""), parts[wrapper])))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], ["page_id", "url", "text"])

    return found.mapInArrow(texts, schema)
