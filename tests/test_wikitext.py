"""Lead summaries and markdown of wiki texts, worked out by hand.  All texts are made up for the tests."""

import re

import pytest

from wikitally.functions.wikitext import article_markdown, article_text

WIKI = (
    "{{Short description|An example person}}\n{{Infobox person|name={{lang|x|Ada}}}}\n"
    "'''Ada Example''' is a [[Writer|writer]] from [[Sample Town]]<ref>Source 1</ref>. "
    "See [https://example.org the site].<!-- hidden -->\n"
    "== Career ==\nShe wrote ''books''.\n=== Early work ===\n# first\n# second\n"
    "[[Category:Living people]]"
)

TEXTS = [
    (WIKI, "Ada Example is a writer from Sample Town. See the site."),
    ("No headings at all.", "No headings at all."),
    (None, None),
    ("", ""),
    ("== Life ==\nBorn.", ""),
    ("#REDIRECT [[Jane Doe]]\n{{R from move}}", ""),
    ("#redirect [[Jane Doe]]", ""),
    ("[[File:a.jpg|thumb|Jane [[Doe]] at [[Work (job)|work]]]]Text [[image:b.png]]here", "Text here"),
    ("a " + "{{t|" * 7 + "x" + "}}" * 7 + "b<!-- {{ --> {{u}}c }} d", "a b c }} d"),
    ("a {{open b", "a {{open b"),
    ("One{|\ntwo", "One{| two"),
    ("One\n{| class=x\n! h\n|-\n| [[a|b]] || c\n{|\n| inner\n|}\n|}\ntwo", "One two"),
    ("65&nbsp;km &amp; &lt;b&gt; &#8211; &#x41;&#0; &quot;q&quot;", "65 km & <b> – A \"q\""),
    ("'''''Both''''' l'''x''' it's<br />new <small>s</small><ref name=a /><ref name='b'>{{c}}</ref>.", "Both lx it's new s."),
    ("* one\n** two\n: three\n----\n[https://x.example] [//y.example why]", "one two three why"),
    ("[[:Category:Towns]] [[Saga: One]]s [[Plain|]]", "Category:Towns Saga: Ones Plain"),
    ("a < b [single] {brace} 1 = 1", "a < b [single] {brace} 1 = 1"),
]

MARKDOWN = [
    ("See [[Jane Doe (artist)|Jane]] and [[Jane Doe]].", "See [Jane](Jane_Doe_%28artist%29) and [Jane Doe](Jane_Doe)."),
    ("# a\n## b\n##* c\n* d\n** e", "1. a\n   1. b\n      - c\n- d\n   - e"),
    ("== H == \nx\n=== ''I'' ===\n\n\n\n'''''b''''' '''c'''", "## H\nx\n### *I*\n\n***b*** **c**"),
    ('a\n{| class="wikitext"\n|+ Cap\n! h1 !! [[T|h2]]\n|-\n| 1\n| style="x" | 2\n|-\n| p || q\n|}\nb',
     "a\n\nCap\n\n| h1 | [h2](T) |\n| --- | --- |\n| 1 | 2 |\n| p | q |\n\nb"),
    ("{|\n|-\n! only\n|}", "| only |\n| --- |"),
    ("[https://x.example the site] &lt;i&gt; A &amp; B&nbsp;C", "[the site](https://x.example) &lt;i&gt; A & B C"),
    ("#REDIRECT [[Jane Doe]]", ""),
    (None, None),
]


@pytest.mark.parametrize("convert,cases", [(article_text, TEXTS), (article_markdown, MARKDOWN)])
def test_markup_is_converted(spark, convert, cases):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, w string")
    got = [r.t for r in rows.select("i", convert("w").alias("t")).orderBy("i").collect()]
    assert got == [want for _, want in cases]


def test_whole_article_as_markdown(spark):
    markdown = spark.createDataFrame([(WIKI,)], "w string").select(article_markdown("w")).first()[0]
    assert markdown == ("**Ada Example** is a [writer](Writer) from [Sample Town](Sample_Town). See [the site](https://example.org).\n"
                        "## Career\nShe wrote *books*.\n### Early work\n1. first\n1. second")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_no_draft_leaves_markup_behind(spark, sf):
    from tests.conftest import data_dir
    drafts = spark.read.parquet(f"{data_dir(sf)}/draft_pages.parquet")
    rows = drafts.select("wiki_text", article_text("wiki_text").alias("text"), article_markdown("wiki_text").alias("markdown")).collect()
    assert len(rows) > 50
    for row in rows:
        if row.wiki_text is None:
            continue
        for text in (row.text, row.markdown):
            assert not re.search(r"\{\{|\}\}|\[\[|\]\]|\{\||\|\}|''|<!--|-->|</?(?:ref|small|br)\b|&nbsp;|(?i:category:|#redirect)", text), text
        assert not re.search(r"(?m)^=+.*=+\s*$|^\|-", row.markdown)


def test_long_and_deep_texts(spark):
    long = "word [[a|b]] {{t}} ''i'' " * 20_000 + "{{x|" * 30 + "}}" * 30
    texts = spark.createDataFrame([(long,)], "w string").select(article_text("w").alias("t"), article_markdown("w").alias("m")).first()
    assert texts.t == ("word b i " * 20_000).strip() and texts.m.count("[b](a)") == 20_000
