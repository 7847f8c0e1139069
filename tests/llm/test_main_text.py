"""Main text of pages made up for the test."""

from __future__ import annotations

import pytest

from featureflow.llm import main_text as M

STORY = "The ferry left at noon with forty people on board, and nobody noticed that the pilot had stayed on the quay."
PAGES = {
    "named": (f"""<!DOCTYPE html><html><head><title>Ferry</title><script>if (a < b) document.write("<p>no</p>")</script></head>
        <body class="has-sidebar"><header><a href="/">Daily</a> <span>News from the coast and the islands since 1901</span></header>
        <nav><ul><li><a>Home</a><li><a>Sport</a></ul></nav><div id="cookie-notice">We use cookies to improve what you see on these pages.</div>
        <article class="post"><header class="entry-header"><h1>Ferry &amp; quay</h1></header><p>{STORY}<p>Yes.</p>
        <aside>Read our report on harbours, which won a prize last year in the capital.</aside><div class="ad">Cheap boats for everyone, today only.</div>
        <p>One&nbsp;more <b>li</b>ne<br>here.</p></article><section class="comments"><article><p>{STORY} I was there myself!</p></article></section>
        <form><label>Mail</label><textarea>your words</textarea></form><footer>&copy; Daily</footer></body></html>""",
              f"Ferry & quay {STORY} Yes. One more line here."),
    "unnamed": (f"""<div><a>Home</a></div><div><a>Sport</a></div><div><a>Money</a></div><div><h1>What the ferry left behind on the quay</h1>
        <div>{STORY} {STORY}</div><div>{STORY} <a>Map</a> {STORY}</div></div><div><a>Terms</a></div><div><a>Contact us</a></div>""",
                f"What the ferry left behind on the quay {STORY} {STORY} {STORY} Map {STORY}"),
    "in a form": (f"<form id=all><div class=menu><a>Home</a></div><main><p>{STORY}</p></main><div class=footer>Made by us</div></form>", STORY),
    "cut off": (f"<article><p>{STORY}</p><p>5 < 6 &lt; 7 &amp;lt; <a hr", f"{STORY} 5 < 6 < 7 &lt;"),
    "hidden": (f"<article><p>{STORY}</p><p style='display: none'>{STORY}</p><!-- <p>no</p> --></article>", STORY),
    "only markup": ("<nav><a>Home</a></nav><style>p {}</style>", ""),
    "empty": ("", ""), "null": (None, ""),
    "long": ("<article>" + f"<p>{STORY}</p>" * 3000 + "</article>", " ".join([STORY] * 3000)),
}


@pytest.fixture(scope="module")
def got(spark):
    rows = [(i, html, name, "x") for i, (name, (html, _)) in enumerate(PAGES.items())]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, html string, main_text string, words string")
    found = M.extract_main_text(pages)
    assert found.columns == ["page_id", "words", "main_text"] and found.count() == len(rows) + 1
    return {r.page_id: r.main_text for r in found.collect()}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(got, name):
    assert got[list(PAGES).index(name)] == PAGES[name][1]


def test_tree_fits_its_examples(spark):
    rows = M.labelled_blocks()
    tree = M.block_tree(spark, rows)
    assert all(M.is_main(tree, r[:-1]) == bool(r[-1]) for r in rows)
    assert M.extract_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_unclosed_markup_takes_linear_time():
    for piece in ("<a href='", "<!--", "<p", "<script>", "<", "&"):
        M.text_blocks(piece * 50_000)
