"""Main text of web pages by a site style tree.

Pages of one host are merged into a tree whose nodes are the ways their blocks are presented: the
path of elements and classes.  A node whose content is the same on page after page says little about
any of them.  Its importance is the entropy of its contents over the pages that have it, relative to
the entropy of those pages themselves, and branches of low importance are removed from each page.
Pages with the same blocks are copies and count as one, so that a text is not taken for a repeated notice.
On few pages a repeated text may also be that of a near copy.  There a node is judged only by pages whose
longest text in the article differs, and if the host has too few of them, by those of all hosts.
Elements that by name hold menus, adverts, forms and the like are removed as well.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikitally.llm.common import map_batches
from wikitally.sources.storage import materialize

#: Nodes on fewer differing pages of a host are judged with more care.
MIN_PAGES = 8
#: Nodes of lower importance are removed.
MIN_IMPORTANCE = 0.2

#: Elements without text of the page itself.
DROPPED = frozenset("head script style noscript template nav header footer aside form button select textarea "
                    "iframe svg canvas object menu dialog".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent "
                         "notice notices popup modal newsletter subscribe menu nav navbar navigation breadcrumb "
                         "breadcrumbs sidebar header footer comment comments disqus related share sharing social "
                         "widget pagination pager login".split())
#: Whole names in a class, id or role that mark the same inside an article, where single words may be its own.
INSERTED = frozenset("ad ads advert adverts advertisement advertisements ad-banner ad-box ad-container ad-slot ad-unit "
                     "ad-wrapper adsbygoogle sponsor sponsored sponsored-content promo promo-box banner cookie-banner "
                     "cookie-consent cookie-notice popup modal newsletter newsletter-signup newsletter-form subscribe "
                     "subscribe-box menu nav navbar navigation post-navigation breadcrumb breadcrumbs sidebar comment "
                     "comments comments-area comment-list comment-form disqus disqus_thread related related-posts "
                     "related-articles related-links share share-bar share-buttons share-links sharing sharedaddy social "
                     "social-share social-links social-buttons widget pagination pager login login-form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What opening one of these elements closes.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that keep an open one inside them from being closed.
SCOPES = frozenset("ul ol dl table article section div body main blockquote".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
_IN_ARTICLE = re.compile(r"/(?:article|main)[./]")
#: Headings of an article, such as "References", repeat by nature.
_ARTICLE_HEADING = r"/(article|main)[./](.*/)?h[1-6](\.[^/]*)?$"
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


def _surrounds(name: str, attributes: list[tuple[str, str]], inside: bool) -> bool:
    """Whether the class, id or role of an element says that it is no part of the article.

    Headings and sections often have an id made from their title, which says nothing of the kind.
    """
    if name in ("html", "body", "article", "main") or (inside and name == "header"):
        return False
    titled = name in HEADINGS or name == "section"
    for attribute, value in attributes:
        if attribute == "id" and titled:
            if not inside and name == "section" and value in INSERTED:
                return True
        elif any(w in INSERTED for w in value.split()) if inside else any(w in SURROUNDINGS for w in re.split(r"[\s_-]+", value)):
            return True
    return False


def blocks(page: str) -> list[tuple[str, str]]:
    """(path, text) of every block of text outside the elements that are dropped by name."""
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, str, bool]] = []  # element, path up to it, whether dropped
    text: list[str] = []
    place = 0

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split()) if text else ""
        text.clear()
        if words:
            found.append((next((path for _, path, out in reversed(stack) if not out), ""), words))

    def close(depth: int) -> None:
        if not stack[depth][2]:
            flush()
        del stack[depth:]

    while True:
        mark = _MARKUP.search(page, place)
        dropped = bool(stack) and stack[-1][2]
        if not dropped:
            text.append(page[place:mark.start() if mark else len(page)])
        if not mark:
            flush()
            return found
        place = mark.end()
        if not mark[2]:
            continue
        name = mark[2].lower()
        # Inline elements are only followed inside dropped ones, to find where those end.
        if name in INLINE and not dropped and (mark[1] or not mark[3]):
            if name == "br":
                text.append(" ")
            continue
        if mark[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                close(depth)
            continue
        names = [(m[1].lower(), m[2].strip("\"'").lower()) for m in _NAMES.finditer(mark[3])] if mark[3] else []
        inside = bool(names or name == "header") and any(s[0] in ("article", "main") for s in stack)
        hidden = bool(names) and _surrounds(name, names, inside)
        if name in INLINE and not dropped and (name in VOID or not hidden):
            if name == "br":
                text.append(" ")
            continue
        if name in VOID:
            if name == "hr" and not dropped:
                flush()
            continue
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in CLOSES.get(name, ()):
                close(i)
                break
            if stack[i][0] in SCOPES:
                break
        above, out = (stack[-1][1], stack[-1][2]) if stack else ("", False)
        if name not in INLINE and not out:
            flush()
        own = name + "".join(f".{n}" for _, n in names[:1])
        out = out or hidden or (name in DROPPED and not (name == "header" and inside))
        if name in RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, place)
            if not out:
                text.append(page[place:end.start() if end else len(page)])
                flush()
            place = page.find(">", end.end()) + 1 if end and page.find(">", end.end()) >= 0 else len(page)
            continue
        stack.append((name, f"{above}/{own}", out))


def _page_blocks(pages: DataFrame, url: str, markup: str) -> DataFrame:
    """(host, path, content hash, page hash, article hash) of every node; once for pages with the same blocks.

    The article hash is that of the longest node in an article, headings aside, or of all nodes if the
    page marks no article.
    """
    rows = pages.select(_host(url).alias("host"), F.col(markup).cast("string").alias("html"))

    def prepare():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            host, path, text, whole, article = [], [], [], [], []
            for h, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_path: dict[str, list[str]] = {}
                for p, t in blocks(page or ""):
                    by_path.setdefault(p, []).append(t)
                contents = {p: "\n".join(ts) for p, ts in by_path.items()}
                same = _digest(repr(by_path))
                longest = _digest(max((t for p, t in contents.items()
                                       if _IN_ARTICLE.search(p) and not re.search(_ARTICLE_HEADING, p)), key=len, default="")
                                  or max(contents.values(), key=len, default=""))
                for p, t in contents.items():
                    host.append(h)
                    path.append(p)
                    text.append(_digest(t))
                    whole.append(same)
                    article.append(longest)
            return pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.string()) for x in (host, path)), *(pa.array(x, pa.int64()) for x in (text, whole, article))],
                ["host", "path", "content", "page", "article"])
        return work

    return map_batches(rows, prepare, "host string, path string, content long, page long, article long").distinct()


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^[^/]*//([^/?#]*)", 1))


def unimportant_nodes(pages: DataFrame, url: str = "url", markup: str = "html") -> DataFrame:
    """(host, paths): the presentation nodes of each host whose contents tell its pages apart too little."""
    contents = materialize(_page_blocks(pages, url, markup).groupBy("host", "path", "content", "article")
                           .agg(F.count("*").alias("n")))
    by_content = contents.groupBy("host", "path", "content").agg(
        F.sum("n").alias("n"), F.min("article").alias("least"), F.max("article").alias("most"))
    nodes = by_content.groupBy("host", "path").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"), F.count("*").alias("contents"),
        F.min("least").alias("least"), F.max("most").alias("most"))
    # The pages all differ, so their own entropy is the logarithm of their number.
    entropy = F.log("pages") - F.col("same") / F.col("pages")
    heading = F.col("path").rlike(_ARTICLE_HEADING)
    few = (F.col("pages") > 1) & (F.col("least") != F.col("most")) & ~heading
    low = nodes.where(((F.col("pages") >= MIN_PAGES) | few) & (entropy < MIN_IMPORTANCE * F.log("pages")))

    everywhere = (contents.where(~heading).groupBy("path", "content", "article").agg(F.count("*").alias("_hosts"))
                  .groupBy(F.col("path").alias("_p"), F.col("content").alias("_c")).agg(F.count("*").alias("_articles"))
                  .where(F.col("_articles") >= MIN_PAGES))
    known = (by_content.join(everywhere, (F.col("path") == F.col("_p")) & (F.col("content") == F.col("_c")))
             .groupBy(F.col("host").alias("_h"), F.col("path").alias("_p")).agg(F.count("*").alias("_known")))
    small = (nodes.where(F.col("pages") < MIN_PAGES)
             .join(known, (F.col("host") == F.col("_h")) & (F.col("path") == F.col("_p"))
                   & (F.col("contents") == F.col("_known"))))
    return (low.select("host", "path").unionByName(small.select("host", "path"))
            .groupBy("host").agg(F.sort_array(F.collect_set("path")).alias("paths")))


def main_text(pages: DataFrame, url: str = "url", markup: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text``, the main text of every page.

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined in page order by an empty line.  Null and empty pages, and pages without main text, have an
    empty text.  Pages without a host in their URL are taken as one site.
    """
    nodes = unimportant_nodes(pages, url, markup).select(F.col("host").alias("_site"), F.col("paths").alias("_paths"))
    rows = (pages.select(*keep, F.col(markup).cast("string").alias("_markup"), _host(url).alias("_host"))
            .join(nodes, F.col("_host") == F.col("_site"), "left").select(*keep, "_markup", "_paths"))

    def prepare():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = []
            for page, paths in zip(batch.column(len(keep)).to_pylist(), batch.column(len(keep) + 1).to_pylist(), strict=True):
                low = frozenset(paths or ())
                texts.append("\n\n".join(t for p, t in blocks(page or "") if p not in low))
            return pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string())], [*keep, "text"])
        return work

    return map_batches(rows, prepare, rows.drop("_markup", "_paths").schema.add("text", "string"))
