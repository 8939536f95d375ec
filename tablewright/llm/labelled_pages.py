"""Labelled example pages: typical site layouts with every part marked as article or not.

The parts are written by hand; pages combine them at random, with invented words
as text, so that the model learns from structure and length rather than content.
``data-label`` says whether a part belongs to the article (keep) or not (drop).
"""

from __future__ import annotations

import numpy as np

# In templates {s} is a short phrase, {t} a few words, {p} a sentence or more.
BEFORE = [
    '<nav><ul><li><a href="#">{t}</a></li><li><a href="#">{t}</a></li><li><a href="#">{t}</a></li></ul></nav>',
    '<div class="menu"><a href="#">{t}</a> <a href="#">{t}</a> <a href="#">{t}</a></div>',
    '<header><h1><a href="/">{t}</a></h1><p>{s}</p></header>', '<header class="site-header"><div class="logo">{t}</div></header>',
    '<div id="cookie-notice">{p} <button>{t}</button></div>', '<div class="ad">{s}</div>', '<div class="advert"><p>{p}</p></div>',
    '<div class="breadcrumbs"><a href="#">{t}</a> / {t}</div>', '<form action="/search"><label>{t}</label><button>{t}</button></form>',
    '<div class="notice">{p}</div>', '<div class="banner">{p}</div>', '<div role="navigation"><ul><li>{t}</li><li>{t}</li></ul></div>',
    '<ul class="navbar"><li><a href="#">{t}</a></li><li><a href="#">{t}</a></li></ul>', '<aside><p>{p}</p></aside>',
]
INSIDE = [
    '<div class="ad">{p}</div>', '<aside><h3>{t}</h3><ul><li><a href="#">{s}</a></li><li><a href="#">{s}</a></li></ul></aside>',
    '<div class="share"><a href="#">{t}</a><a href="#">{t}</a></div>', '<div class="related"><h3>{t}</h3><p><a href="#">{s}</a></p></div>',
    '<form class="newsletter"><p>{p}</p><button>{t}</button></form>', '<nav><a href="#">{t}</a><a href="#">{t}</a></nav>',
    '<div class="sponsored"><p>{p}</p></div>', '<aside class="sidebar"><p>{p}</p></aside>', '<footer><p>{s}</p></footer>',
    '<div class="notice"><p>{p}</p></div>',
    '<section class="comments"><h2>{t}</h2><div class="comment"><p>{p}</p></div><div class="comment"><p>{p}</p></div></section>',
]
ARTICLE = [
    "<p>{p}</p>", "<p>{p} {p}</p>", "<p>{p} {p} {p}</p>", "<p>{p} <a href='#'>{t}</a> {p}</p>", "<h2>{t}</h2>", "<h3>{s}</h3>",
    "<ul><li>{s}</li><li>{s}</li><li>{p}</li></ul>", "<blockquote>{p}</blockquote>", "<p><b>{t}</b></p>", "<p>{s}</p>", "<p>{t}</p>",
    "<table><tr><td>{t}</td><td>{s}</td></tr></table>", "<pre>{s}</pre>", "<ol><li>{p}</li><li>{p}</li></ol>", "<div>{p}</div>",
    "<figure><figcaption>{s}</figcaption></figure>", "<section><h2>{t}</h2><p>{p}</p></section>",
]
SHELLS = [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"), ('<div class="content">', "</div>"),
    ('<div id="main"><div class="post-body">', "</div></div>"), ('<div class="entry-content">', "</div>"), ("<article>", "</article>"),
    ('<div><div class="story">', "</div></div>"), ("<div>", "</div>"),
]
AFTER = [
    "<footer>&copy; {t} &middot; {s}</footer>", "<footer><p>{p}</p></footer>", '<div class="footer"><p>{p}</p></div>',
    '<div id="comments"><h3>{t}</h3><p>{p}</p><p>{p} {p}</p></div>', '<section class="comments"><article><p>{p}</p></article><article><p>{p}</p></article></section>',
    '<ol class="commentlist"><li><p>{p}</p></li><li><p>{p}</p></li></ol>', '<aside class="sidebar"><h3>{t}</h3><p>{p}</p></aside>',
    '<div class="sidebar"><h3>{t}</h3><ul><li><a href="#">{s}</a></li></ul><p>{p}</p></div>', '<div class="ad">{p}</div>',
    '<form><p>{s}</p><button>{t}</button></form>', '<div class="related"><a href="#">{s}</a><a href="#">{s}</a></div>',
    '<div class="newsletter-signup"><p>{p}</p></div>', '<div class="legal">{p} {p}</div>', "<aside><p>{p} {p}</p></aside>",
]


def labelled_pages(count: int, seed: int = 5) -> list[str]:
    """``count`` pages of random parts; the same ones for the same seed."""
    draw = np.random.default_rng(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(draw.choice(list("aeinorstlmd"), draw.integers(2, 9))) for _ in range(draw.integers(low, high)))

    def fill(part: str, label: str) -> str:
        for mark, low, high, end in (("{t}", 1, 4, ""), ("{s}", 3, 11, ""), ("{p}", 4, 45, ".")):
            while mark in part:
                part = part.replace(mark, words(low, high).capitalize() + end, 1)
        return part.replace(">", f' data-label="{label}">', 1)

    def some(parts: list[str], low: int, high: int, label: str) -> list[str]:
        return [fill(parts[i], label) for i in draw.integers(0, len(parts), draw.integers(low, high))]

    pages = []
    for _ in range(count):
        start, end = SHELLS[draw.integers(len(SHELLS))]
        title = draw.choice(["<h1>{t}</h1>", "<h1>{s}</h1>", "<header><h1>{s}</h1></header>", ""])
        body = [fill(title, "keep")] * bool(title) + some(ARTICLE[:4], 1, 2, "keep") + some(ARTICLE, 0, 10, "keep")
        for part in some(INSIDE, 0, 3, "drop"):
            body.insert(draw.integers(1, len(body) + 1), part)
        pages.append("".join(some(BEFORE, 0, 5, "drop") + [start] + body + [end] + some(AFTER, 0, 5, "drop")))
    return pages
