"""Extract the main text of web pages by deducing each site's template.

A page is a sequence of tokens: tags with their place in the page, and runs of
text.  Tokens that occur equally often on each page of a host share an
occurrence vector and form an equivalence class.  Classes that are on most
pages of the host, hold a tag and keep one order on all pages are its template;
the text in them is the site's, not the page's.  Copies of a page count once, or
the article of an often copied page would pass for the site's.  What is left are
the slots that a page fills.  Slots in menus, adverts, forms and the like are
told by the elements they nest in; where a page marks its article, only slots
inside it count.

Classes nest: inside a marked article the template may place boxes of its own,
whose texts are left out too, but headings, paragraphs, lists and tables there
are the article's slots.  What stands in them stays, even if most articles of
the site have the same heading or end in the same sentence.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampyris.workspace import new_location, write_table

#: A class is part of a template from this many different pages on, if half of the host's different pages have it.
LEAST_PAGES = 3

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never an article's, and words in class, id or role that say the same.
_ASIDE_TAGS = frozenset("nav footer aside form button select head menu dialog".split())
_ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
                         "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo "
                         "promoted related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_MAIN_TAGS = frozenset(("article", "main"))
#: Elements of an article's own text, which are never a box of the template.
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li blockquote pre td th dt dd caption figcaption".split())
#: A host's pages meet its template in this many groups, so that no task gets all pages of a large host.
SPREAD = 16


def _role(tag: str, attributes: str, in_article: bool) -> str:
    """``aside``, ``main`` or nothing for an element."""
    if tag in _ASIDE_TAGS or tag == "header" and not in_article:
        return "aside"
    words = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())} if attributes else ()
    if tag not in ("html", "body") and not _ASIDE_WORDS.isdisjoint(words):
        return "aside"
    return "main" if tag in _MAIN_TAGS or "main" in words else ""


def tokens(page: str):
    """``(path, text, role)`` of every tag (text is None) and every run of text between block tags, in page order.

    The role is that of the elements around: ``aside`` wins over ``main``.
    White space in a run is one space; character references are decoded.
    """
    stack: list[tuple[str, str]] = []  # tag and role, its parents' included
    run, at, path = [], 0, ""

    def text():
        words = " ".join(html.unescape("".join(run)).split())
        run.clear()
        return words

    for m in _TAG.finditer(page):
        run.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            run.append(" ")
        if tag in _INLINE:
            if tag in _VOID or not (m[4] and _role(tag, m[4], True) == "aside" or m[2] and any(t == tag for t, _ in stack)):
                continue
        role = stack[-1][1] if stack else ""
        if words := text():
            yield path, words, role
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is None:
                continue
            del stack[depth:]
        elif tag not in _VOID:
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == tag:
                stack.pop()  # such elements end where the next begins
                role = stack[-1][1] if stack else ""
            own = _role(tag, m[4], role == "main") if role != "aside" else ""
            stack.append((tag, own or role))
        path = "/".join(t for t, _ in stack)
        yield path, None, stack[-1][1] if stack else ""
    run.append(page[at:])
    if words := text():
        yield path, words, stack[-1][1] if stack else ""


def _host(url: str | None) -> str:
    m = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", url or "", re.I)
    return m[1].lower() if m else ""


def _signed(values) -> pa.Array:
    """Hashes as signed numbers; none for an element that has no hash."""
    return pa.array(np.array([v or 0 for v in values], np.uint64).view(np.int64), mask=np.array([v is None for v in values], bool))


def _candidates(found) -> list:
    """The tokens of a page that can be its article's texts: those in marked elements, or all outside of asides."""
    texts = [x for x in found if x[1] is not None and x[2] != "aside"]
    return [x for x in texts if x[2] == "main"] or texts


def _is_prose(path: str, role: str) -> bool:
    return role == "main" and not _PROSE.isdisjoint(path.split("/"))


def _occurrences(batches):
    """One row a page: host, hash of its candidate texts, and its tokens in order with whether they are text and how often they are there."""
    for batch in batches:
        hosts, contents, ends, keys, texts, times = [], [], [0], [], [], []
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
            found = list(tokens(page or ""))
            counts: dict[tuple[str, str | None], int] = {}
            for path, text, role in found:
                if text is None or role != "aside" and not _is_prose(path, role):
                    counts[path, text] = counts.get((path, text), 0) + 1
            hosts.append(_host(url))
            contents.append(xxhash.xxh3_64_intdigest("\n".join(text for _, text, _ in _candidates(found))))
            for (path, text), n in counts.items():
                keys.append(xxhash.xxh3_64_intdigest(f"{path}\0{text}" if text is not None else path))
                texts.append(text is not None)
                times.append(n)
            ends.append(len(keys))
        held = pa.StructArray.from_arrays([_signed(keys), pa.array(texts, pa.bool_()), pa.array(times, pa.int32())], names=["token", "is_text", "times"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), pa.array(hosts, pa.string()), _signed(contents), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held)],
            names=["page_id", "host", "content", "tokens"])


def site_templates(pages: DataFrame) -> DataFrame:
    """``(host, texts)``: hashes of the texts in each host's template; hosts without any have no row."""
    found = (pages.select("page_id", "url", "html")
             .mapInArrow(_occurrences, "page_id long, host string, content long, tokens array<struct<token:long,is_text:boolean,times:int>>")
             .groupBy("host", "content").agg(F.min(F.struct("page_id", "tokens")).alias("page"))
             .select("host", "content", F.posexplode("page.tokens").alias("place", "token"))
             .select("host", "content", "place", "token.*"))
    home = new_location(pages.sparkSession, "site-tokens")
    found = write_table(found, f"{home}/tokens")
    vectors = write_table(
        found.groupBy("host", "token", "is_text").agg(F.bit_xor(F.xxhash64("content", "times")).alias("vector"), F.count(F.lit(1)).alias("pages")),
        f"{home}/vectors")
    most = vectors.groupBy("host").agg(F.max("pages").alias("most"))
    classes = (vectors.groupBy("host", "vector", "pages").agg(
        F.count_if(~F.col("is_text")).alias("tags"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
        .join(most, "host").where((F.col("tags") > 0) & (F.col("pages") >= LEAST_PAGES) & (2 * F.col("pages") >= F.col("most")) & (F.size("texts") > 0)))
    members = vectors.join(classes.select("host", "vector"), ["host", "vector"], "left_semi").select("host", "token", "vector")
    order = F.transform(F.array_sort(F.collect_list(F.struct("place", "token"))), lambda t: t["token"])
    ordered = (found.join(members, ["host", "token"]).groupBy("host", "vector", "content").agg(F.xxhash64(order).alias("order"))
               .groupBy("host", "vector").agg(F.min("order").alias("low"), F.max("order").alias("high")).where("low = high"))
    return (classes.join(ordered, ["host", "vector"], "left_semi")
            .groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts")))


def _slots(batches):
    for batch in batches:
        hosts, ends, texts, keys = [], [0], [], []
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
            hosts.append(_host(url))
            for path, text, role in _candidates(tokens(page or "")):
                texts.append(text)
                keys.append(None if _is_prose(path, role) else xxhash.xxh3_64_intdigest(f"{path}\0{text}"))
            ends.append(len(texts))
        slots = pa.StructArray.from_arrays([pa.array(texts, pa.string()), _signed(keys)], names=["text", "token"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(hosts, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), slots)],
            names=["page_id", "url", "host", "slots"])


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    Blocks are joined by a line break.  Null or empty pages have an empty
    text.  A host of fewer than 3 pages has no template, so its pages are read
    by their elements alone; pages without a url count as one host.
    """
    slots = pages.select("page_id", "url", "html").mapInArrow(
        _slots, "page_id long, url string, host string, slots array<struct<text:string,token:long>>")
    own = F.filter("slots", lambda s: F.col("texts").isNull() | s["token"].isNull() | ~F.array_contains("texts", s["token"]))
    templates = site_templates(pages).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return slots.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int")).join(templates, ["host", "part"], "left").select(
        "page_id", "url", F.array_join(F.transform(own, lambda s: s["text"]), "\n").alias("text"))
