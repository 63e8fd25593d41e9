"""Reading of broken, odd and very long markup, and whole pages written by hand."""

from __future__ import annotations

import time

import pytest

from tasador.llm import html_extract

# Made-up fragments: markup, and the text that a browser shows.
FRAGMENTS = [
    ("<div data-x=it's>Text it's here <b>x</b> more", "Text it's here x more"),
    ('<p title="5" tall">One', "One"),
    ("<p>a<script src=x/>code()</script>b", "a b"),
    ("<script>for(i=0;i<n;i++)f(i)</script>after", "after"),
    ("<p title='a > b'>kept</p>", "kept"),
    ("a<!-->b<!-- <p>no</p> -->c<!-- left open <p>no", "a b c"),
    ("x < y, 3 <4 <b>z</b>", "x < y, 3 <4 z"),
    ("one<svg/>two<svg><path d='1'/>no</svg>three", "onetwothree"),
    ('<a href="open>rest <b>bold</b>', "rest bold"),
    ("cut off <a hr", "cut off"),
    ("<p class=a class>é<é>ü</p>", "é<é>ü"),
    ("<title>no</title><p>yes<textarea><p>no</textarea>", "yes"),
    ("", ""),
]


def _shown(page: str) -> str:
    return "".join("\n" if text is None else text for _, text in html_extract.parse(page)[1])


@pytest.mark.parametrize("page,text", FRAGMENTS)
def test_odd_markup_keeps_the_text_and_nothing_else(page, text):
    assert "".join(_shown(page).split()) == "".join(text.split())


def test_attributes_are_read_by_name_only():
    elements, _ = html_extract.parse('<div title="class=comments" CLASS = article><p data-id=menu>')
    assert [e.words for e in elements[1:]] == [html_extract.parse("<div class=article>")[0][1].words, []]


def test_end_tags_may_be_left_out():
    elements, _ = html_extract.parse("<ul><li>a<b>b<li>c</ul><p>d<i>e<div>f</div><table><tr><td>g<td>h<tr><td>i</table>")
    assert [(e.tag, e.depth) for e in elements if e.tag in ("li", "div", "tr", "td")] == [("li", 2), ("li", 2), ("div", 1), ("tr", 2), ("td", 3), ("td", 3), ("tr", 2), ("td", 3)]


@pytest.mark.parametrize("piece", ["<div ", "<div>", "<b>", "<!--", "<", '<a href="', "<a ='x", "</p ", "<script>", "<p><b></i>"])
def test_a_megabyte_of_broken_markup_takes_seconds(piece):
    started = time.process_time()
    html_extract.parse(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 20


# Made-up pages in layouts of their own, with the article's text.
PAGES = [
    (
        """<!doctype html><title>Tides</title><body><div id=topbar><a href=/>Home</a> <a href=/a>About</a></div>
        <div class=story-body><h1>How tides work</h1><p>The moon pulls the sea towards it, and the far side bulges as well.
        <p>Twice a day the water rises &amp; falls; in narrow bays the range can pass ten metres.</div>
        <div class="newsletter signup">Get our letter every week. <input><button>Send</button></div>
        <footer>Copyright. All rights reserved. <a href=/l>Legal</a></footer>""",
        "How tides work The moon pulls the sea towards it, and the far side bulges as well. Twice a day the water rises & falls; in narrow bays the range can pass ten metres.",
    ),
    (
        """<html><body><nav><ul><li><a href=1>News</a><li><a href=2>Sport</a><li><a href=3>Weather</a></ul></nav><main><article>
        <h2>Bread without kneading</h2><p>Mix flour, water, salt and a little yeast, and leave the dough alone overnight.</p>
        <ul><li>400 g of strong flour</li><li>300 g of water</li></ul><p>Bake it in a hot pot with its lid on for half an hour.</p>
        <aside class=related><a href=4>More recipes</a></aside></article>
        <section id=comments><p>Worked well for me, thank you!</p><p>Mine stayed flat.</p></section></main></body></html>""",
        "Bread without kneading Mix flour, water, salt and a little yeast, and leave the dough alone overnight. 400 g of strong flour 300 g of water Bake it in a hot pot with its lid on for half an hour.",
    ),
]


def test_pages_written_by_hand(spark):
    trees = html_extract.train(spark)
    assert [html_extract.main_text(page, trees) for page, _ in PAGES] == [text for _, text in PAGES]
