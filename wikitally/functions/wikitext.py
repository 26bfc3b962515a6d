"""Wiki text as plain text or markdown, in column expressions.

Brackets of one kind may nest to any depth.  They are resolved from the inside out: the depth of a text is
counted in one pass over its brackets, and each turn then replaces the innermost pairs.  Every turn is one
linear scan, and texts take as many as they nest deep.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikitally.functions import _col

#: Text without a pair of double braces or brackets in it.
NO_BRACES = r"(?:[^{}]++|\{(?!\{)|\}(?!\}))*+"
NO_BRACKETS = r"(?:[^\[\]]++|\[(?!\[)|\](?!\]))*+"
#: Lines that begin and end a table, and the text of a table with no other in it.
TABLE = r"(?ms)^[ \t:]*\{\|((?:(?!^[ \t:]*\{\|).)*?)^[ \t]*\|\}"
HEADING = r"(?m)^={1,6}[^\n]*[^=\n][^\n]*=[ \t]*$"
#: Elements whose content is no text of the article.
UNREAD = "gallery|timeline|imagemap|math|score|templatestyles|syntaxhighlight"

#: Named character references that wiki texts use.
ENTITIES = {"nbsp": " ", "thinsp": " ", "ensp": " ", "emsp": " ", "shy": "", "ndash": "–", "mdash": "—", "minus": "−",
            "hellip": "…", "middot": "·", "bull": "•", "times": "×", "deg": "°", "lsquo": "‘", "rsquo": "’",
            "ldquo": "“", "rdquo": "”", "laquo": "«", "raquo": "»", "apos": "'", "quot": '"'}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _between(text: Column, mark: str, change: Callable[[Column], Column]) -> Column:
    """The text with ``change`` applied to what stands between two marks; the marks go."""
    return F.array_join(F.transform(F.split(text, mark), lambda part, i: F.when(i % 2 == 1, change(part)).otherwise(part)), "")


def _depth(text: Column, opening: str, closing: str) -> Column:
    """How deep pairs of brackets nest."""

    def state(now: Column, most: Column) -> Column:
        return F.struct(now.alias("now"), most.alias("most"))

    def step(s: Column, bracket: Column) -> Column:
        now = F.greatest(F.lit(0), s["now"] + F.when(bracket == opening, 1).otherwise(-1))
        return state(now, F.greatest(s["most"], now))

    found = F.regexp_extract_all(text, F.lit(rf"(\Q{opening}\E|\Q{closing}\E)"), 1)
    return F.aggregate(found, state(F.lit(0), F.lit(0)), step, lambda s: s["most"])


def _inside_out(text: Column, opening: str, closing: str, resolve: Callable[[Column], Column]) -> Column:
    """``resolve``, which handles innermost brackets, as often as the text nests deep."""
    return _let(text, lambda whole: F.aggregate(F.array_repeat(F.lit(1), _depth(whole, opening, closing)), whole,
                                                lambda t, _: resolve(t)))


def _character(code: Column) -> Column:
    """The character of a decimal or x-prefixed hexadecimal number; nothing for one that has none."""
    number = F.when(code.startswith("x") | code.startswith("X"), F.conv(F.substr(code, F.lit(2)), 16, 10)).otherwise(code).cast("long")
    valid = number.between(32, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")).otherwise("")


def _decoded(text: Column) -> Column:
    """Character references as characters, except ``&lt;``, ``&gt;`` and ``&amp;``."""
    for name, value in ENTITIES.items():
        text = F.replace(text, F.lit(f"&{name};"), F.lit(value))
    return _between(F.regexp_replace(text, "&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});", "\u0005$1\u0005"), "\u0005", _character)


def _article(text: Column) -> Column:
    """The text without comments, templates, references and what else no reader of the article sees."""
    text = F.regexp_replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), r"(?s)<!--.*?(?:-->|\z)", "")
    text = F.regexp_replace(text, r"(?i)\A\s*#redirect\b[^\n]*", "")
    text = _inside_out(text, "{{", "}}", lambda t: F.regexp_replace(t, rf"\{{\{{{NO_BRACES}\}}\}}", ""))
    text = F.regexp_replace(text, r"(?i)<ref\b[^<>]*/>", "")
    text = F.regexp_replace(text, rf"(?is)<(ref|{UNREAD})\b[^<>]*>.*?</\1\s*>", "")
    return F.regexp_replace(text, r"__[A-Z]+__", "")


def _links(text: Column, inner: str, unnamed: str, outer: str, bare: str) -> Column:
    """Links replaced by the given patterns; files and categories go with all links in their captions."""
    text = F.regexp_replace(text, r"\[((?:https?:|ftp:)?//[^\s\[\]]+)[ \t]+([^\[\]\n]*)\]", outer)
    text = F.regexp_replace(text, r"\[((?:https?:|ftp:)?//[^\s\[\]]+)\]", bare)

    def resolve(t: Column) -> Column:
        t = F.regexp_replace(t, rf"(?i)\[\[\s*(?:file|image|media|category)\s*:{NO_BRACKETS}\]\]", "")
        t = F.regexp_replace(t, r"\[\[:?([^\[\]|]*)\|?\]\]", unnamed)
        return F.regexp_replace(t, rf"\[\[:?([^\[\]|]*)\|({NO_BRACKETS})\]\]", inner)

    return _inside_out(text, "[[", "]]", resolve)


def article_text(wiki_text: Column | str) -> Column:
    """Plain-text lead summary: what stands before the first heading, on one line, with markup removed.

    Links keep their label.  Templates, tables, references, comments, files and categories go.  Redirects,
    and articles that start with a heading, have an empty summary; null stays null.
    """
    text = F.get(F.split(_article(_col(wiki_text)), HEADING, 2), F.lit(0))
    text = _inside_out(text, "{|", "|}", lambda t: F.regexp_replace(t, TABLE, ""))
    text = _links(text, "$2", "$1", "$2", "")
    text = F.regexp_replace(text, r"(?m)^(?:[*#:;]+|-{4,})[ \t]*", "")
    text = F.regexp_replace(F.regexp_replace(text, r"'{2,}", ""), r"(?i)<br\b[^<>]*>", " ")
    text = _decoded(F.regexp_replace(text, r"</?[A-Za-z][^<>]*>", ""))
    for name, value in (("lt", "<"), ("gt", ">"), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(value))
    return F.trim(F.regexp_replace(text, r"[\s ]+", " "))


def _list_line(line: Column) -> Column:
    """A list item with its level as indentation, numbered or not; other lines as they are."""
    marks = F.regexp_extract(line, "^[*#:;]+", 0)
    sign = F.when(marks.endswith("#"), "1. ").when(marks.endswith("*"), "- ").otherwise("")
    item = F.concat(F.repeat(F.lit("   "), F.length(marks) - 1), sign, F.ltrim(F.substr(line, F.length(marks) + 1)))
    return F.when(marks != "", F.when(sign == "", F.ltrim(item)).otherwise(item)).otherwise(line)


def _table(body: Column) -> Column:
    """A markdown table from the lines of a wiki table, its first row as heading; the caption stands before it."""

    def cells(row: Column) -> Column:
        parts = F.split(F.concat(F.lit("\n"), row), r"\n[ \t]*[|!](?![+}])|\|\||!!")
        plain = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda c: F.trim(F.regexp_replace(
            F.regexp_replace(c, r'^(?:\s*[\w-]+\s*=\s*(?:"[^"]*"|[^\s|"]+))+\s*\|', ""), r"\s+", " ")))
        return F.transform(plain, lambda c: F.replace(c, F.lit("|"), F.lit("\\|")))

    def line(row: Column) -> Column:
        return F.concat(F.lit("| "), F.array_join(row, " | "), F.lit(" |"))

    caption = F.trim(F.regexp_extract(body, r"\n[ \t]*\|\+([^\n]*)", 1))
    lines = F.regexp_replace(F.regexp_replace(body, r"\A[^\n]*", ""), r"\n[ \t]*\|\+[^\n]*", "")
    rows = F.filter(F.transform(F.split(lines, r"\n[ \t]*\|-[^\n]*"), cells), lambda r: F.size(r) > 0)

    def drawn(rows: Column) -> Column:
        under = line(F.transform(F.get(rows, F.lit(0)), lambda _: F.lit("---")))
        return F.array_join(F.flatten(F.transform(rows, lambda row, i: F.when(i == 0, F.array(line(row), under))
                                                  .otherwise(F.array(line(row))))), "\n")

    return F.concat(F.lit("\n"), caption, F.when(caption != "", "\n\n").otherwise(""), _let(rows, drawn), F.lit("\n"))


def article_markdown(wiki_text: Column | str) -> Column:
    """Markdown rendering of an article: headings, emphasis, links, nested lists and tables.

    A heading has as many ``#`` as its wiki form has ``=``.  Links lead to page titles with underscores.
    What :func:`article_text` drops goes here too, except tables; ``&lt;`` and ``&gt;`` stay, as they would
    start a tag.  Null stays null.
    """
    text = _links(_article(_col(wiki_text)), "[$2](\u0002$1\u0002)", "[$1](\u0002$1\u0002)", "[$2]($1)", "[$1]($1)")
    text = F.regexp_replace(F.regexp_replace(text, r"(?i)[ \t]*<br\b[^<>]*>[ \t]*", " "), r"</?[A-Za-z][^<>]*>", "")
    text = _inside_out(text, "{|", "|}", lambda t: _between(F.regexp_replace(t, TABLE, "\u0004$1\u0004"), "\u0004", _table))
    text = F.array_join(F.transform(F.split(text, "\n"), _list_line), "\n")
    for level in range(6, 0, -1):
        text = F.regexp_replace(text, rf"(?m)^={{{level}}}[ \t]*([^\n]*?[^=\n])[ \t]*={{{level}}}[ \t]*$", "#" * level + " $1")
    for quotes, stars in (("'''''", "***"), ("'''", "**"), ("''", "*")):
        text = F.regexp_replace(text, rf"{quotes}([^\n]+?){quotes}", f"{stars}$1{stars}")
    text = F.replace(_decoded(F.regexp_replace(text, "'{2,}", "")), F.lit("&amp;"), F.lit("&"))
    text = _between(text, "\u0002", lambda title: F.replace(F.replace(F.translate(F.trim(title), " ", "_"), F.lit("("), F.lit("%28")),
                                                            F.lit(")"), F.lit("%29")))
    return F.regexp_replace(F.regexp_replace(text, r"[ \t]*\n(?:[ \t]*\n){2,}", "\n\n"), r"\A\s+|\s+\z", "")
