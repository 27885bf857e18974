"""Main-text extraction on made-up pages with known main texts."""

import html
import re
import time

import pytest

from platewatch.llm import main_text

PROSE = ("The cook and the owner of the place were in the kitchen when it was closed, "
         "and they said that it is for the best of all that came by on that day.")
LIST = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(9))


@pytest.mark.parametrize("page, want", [
    (None, ""), ("", ""), ("  \n ", ""), ("<p>Hello &amp; welcome</p>", "Hello & welcome"),
    (f"<article><h1>Title</h1><p>{PROSE}</p><p>Short end.</p></article><footer>{PROSE}</footer>", f"Title {PROSE} Short end."),
    (f"<article><header><h1>Head</h1></header><p>{PROSE}</p><section class='comments'><p>{PROSE}</p></section></article>",
     f"Head {PROSE}"),
    (f"<header>{PROSE}</header><ul>{LIST}</ul><div>{PROSE}</div><div>Near it.</div><div id=sidebar><p>{PROSE}</div>",
     f"{PROSE} Near it."),
    (f"<title>Not this</title><script>if (a<b) '</p>'</script><style>p{{}}</style><p>{PROSE}<br>A &lt;b&gt;&nbsp; c</p>",
     f"{PROSE} A <b> c"),
    (f"<form><label>{PROSE}</label></form><main><p>{PROSE}<p>two<b>words</b> of it</main><div class='cookie-notice'>{PROSE}</div>",
     f"{PROSE} twowords of it"),
    (f"<main><p>{PROSE}</p><!-- <p>hidden --><p title='>'>Last one, cut off <a href=", f"{PROSE} Last one, cut off"),
    (f"<main><p>{PROSE}</p></main><p>{PROSE}</p>", f"{PROSE} {PROSE}"),
])
def test_pages(page, want):
    assert main_text.main_text(page) == want


def test_open_blocks_take_the_nearest_label():
    good, links, short = f"<div>{PROSE}</div>", f"<div>{LIST}</div>", "<div>unclear</div>"
    for before, after, want in ((1, 3, 1), (3, 1, 0), (2, 2, 1)):
        page = good + short * before + "<div>this one</div>" + short * after + links
        assert ("this one" in main_text.main_text(page)) == bool(want or before < after)


def test_damaged_pages_take_linear_time():
    for piece in ("<a", "<a '", '<li>', "<!-", "<script", "<div><a>x", "</div>", "&#", "<p class=\"ad"):
        began = time.process_time()
        main_text.main_text(piece * 100_000)
        assert time.process_time() - began < 10


def test_job_returns_every_article(spark, small):
    """The pages of the test tables keep their text in one article."""
    found = {r.page_id: r for r in main_text.main_text_job(spark, small).collect()}
    pages = spark.read.parquet(f"{small}/pages.parquet").collect()
    assert len(found) == len(pages) > 0
    for page in pages:
        article = re.search(r"<article>(.*)</article>", page.html or "", re.S)
        want = " ".join(html.unescape(re.sub("<[^>]*>", " ", article[1])).split()) if article else ""
        assert (found[page.page_id].text, found[page.page_id].n_chars, found[page.page_id].url) == (want, len(want), page.url)


def test_odd_tables(spark):
    rows = [(1, None, "t"), (1, None, "t"), (2, f"<p>{PROSE} 😀</p>" * 4000, "t")]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    found = main_text.extract_main_text(pages, ["page_id", "text"]).collect()
    assert [r.page_id for r in found] == [1, 1, 2] and found[0].text == "" and len(found[2].text) > 500_000
    assert main_text.extract_main_text(pages.limit(0), ["page_id"]).count() == 0
