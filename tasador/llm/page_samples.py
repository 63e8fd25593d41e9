"""Made-up web pages of many layouts, with a mark on each part that says whether it is article text.

``data-keep`` is 1 on the article and 0 on everything around or inside it
that a reader would skip.  The words are meaningless; only the markup and
the lengths matter to the model that is trained on the pages.
"""

from __future__ import annotations

import random

#: part of a page: (tags it may have, words in its class or id)
SKIPPED = {
    "menu": (("nav", "div", "ul"), ("nav", "menu", "navigation", "breadcrumb", "main-menu", "navbar")),
    "head": (("header", "div"), ("header", "masthead", "site-header", "topbar")),
    "foot": (("footer", "div"), ("footer", "site-footer", "copyright", "legal")),
    "side": (("aside", "div", "section"), ("sidebar", "related", "widget", "side", "popular-posts")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "banner", "sponsored", "promo-box")),
    "notice": (("div", "section", "p"), ("cookie-notice", "consent", "newsletter", "notice", "alert", "subscribe")),
    "form": (("form", "div"), ("search-form", "login", "form", "share", "social")),
    "comments": (("div", "section", "ol"), ("comments", "comment-list", "replies", "discussion", "respond")),
}
ARTICLE = (("article", "main", "div", "section", "td"), ("article", "content", "post", "entry-content", "story-body", "main-text", ""))


def _words(r: random.Random, low: int, high: int) -> str:
    return " ".join("x" * r.randint(2, 9) for _ in range(r.randint(low, high))).capitalize() + "."


def _open(r: random.Random, kind: tuple, keep: int, bare: float) -> tuple[str, str]:
    """Start and end tag; some elements that speak for themselves carry no attribute."""
    tag, word = r.choice(kind[0]), r.choice(kind[1])
    plain = not word or tag not in ("div", "section", "p", "ul", "ol", "td") and r.random() < bare
    return f"<{tag}{'' if plain else f' {r.choice(('class', 'id'))}={chr(34)}{word}{chr(34)}'} data-keep={keep}>", f"</{tag}>"


def _skipped(r: random.Random, name: str) -> str:
    start, end = _open(r, SKIPPED[name], 0, 0.6)
    if name in ("menu", "head", "foot", "side") and r.random() < 0.7:
        links = "".join(f"<li><a href=x>{_words(r, 1, 3)}</a></li>" for _ in range(r.randint(2, 9)))
        inner = f"<ul>{links}</ul>" if r.random() < 0.8 else links.replace("li>", "span>")
    elif name == "comments":
        inner = "".join(f"<div><b>{_words(r, 1, 2)}</b><p>{_words(r, 3, 60)}</p></div>" for _ in range(r.randint(1, 6)))
    elif name == "form":
        inner = f"<label>{_words(r, 1, 3)}</label><input><button>{_words(r, 1, 2)}</button>"
    else:
        inner = _words(r, 2, 40) if r.random() < 0.6 else f"<p>{_words(r, 2, 30)}</p><a href=x>{_words(r, 1, 3)}</a>"
    return start + inner + end


def _block(r: random.Random) -> str:
    text = _words(r, 1, r.choice((3, 20, 80, 300)))
    shape = r.random()
    if shape < 0.1:
        return f"<p><b>{text}<br>"  # end tags left out
    if shape < 0.2:
        return f"<h{r.randint(2, 4)}>{_words(r, 1, 8)}</h2>"
    if shape < 0.28:
        return "<ul>" + "".join(f"<li>{_words(r, 2, 25)}</li>" for _ in range(r.randint(2, 6))) + "</ul>"
    if shape < 0.34:
        return "<table>" + "".join(f"<tr><td>{_words(r, 1, 4)}</td><td>{_words(r, 1, 4)}</td></tr>" for _ in range(r.randint(1, 5))) + "</table>"
    if shape < 0.38:
        return f"<blockquote>{text}</blockquote>"
    if shape < 0.42:
        return f"<div>{text}</div>"
    return f"<p>{text.replace(' ', ' <a href=x>link</a> ', 1) if r.random() < 0.2 else text}</p>"


def sample_page(seed: int) -> str:
    """One labelled page; equal seeds give equal pages."""
    r = random.Random(seed)
    start, end = _open(r, ARTICLE, 1, 0.7)
    blocks = [f"<h1>{_words(r, 1, 12)}</h1>"] * (r.random() < 0.8) + [_block(r) for _ in range(r.choice((1, 2, 5, 12, 25)))]
    for name in ("advert", "form", "notice", "side"):
        if r.random() < 0.2:
            blocks.insert(r.randint(1, len(blocks)), _skipped(r, name))
    if r.random() < 0.25:
        blocks.append(_skipped(r, "comments"))
    before = [_skipped(r, n) for n in ("head", "menu", "notice", "advert", "form", "side") if r.random() < 0.55]
    after = [_skipped(r, n) for n in ("comments", "side", "advert", "notice", "foot") if r.random() < 0.55]
    middle = start + "".join(blocks) + end
    for _ in range(r.choice((0, 0, 1, 2))):
        middle = f"<div{r.choice(('', ' class=wrapper', ' id=page', ' class=container'))}>{middle}</div>"
    return f"<html><body>{''.join(before)}{middle}{''.join(after)}</body></html>"
