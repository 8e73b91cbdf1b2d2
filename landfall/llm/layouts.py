"""Labelled pages that teach the extraction model: common page layouts, written for this purpose.

``drop`` marks elements that aren't part of the main text, with all they hold.  Braces stand for filler: ``{t}`` a title, ``{s}``
a short sentence, ``{p}`` a paragraph, ``{w}`` a word, ``{l}`` a list of links.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    """<nav drop><ul>{l}</ul></nav><div class="ad" drop>{s}</div><article><h1>{t}</h1><p>{p}<p>{s}</p><p>{w}</p><p>{p}</p></article>
    <footer drop>{s}</footer>""",
    """<header drop><div class="logo">{w}</div><nav><a href="/">{w}</a> <a href="/">{w}</a></nav></header><main><article><header><h1>{t}</h1>
    </header><p>{p}</p><h2>{t}</h2><p>{w}</p><ul><li>{s}</li><li>{w}</li></ul><p>{p}</p></article><aside drop><h3>{w}</h3><p>{s}</p>
    <ul>{l}</ul></aside></main><footer drop><p>{s}</p><ul>{l}</ul></footer>""",
    """<div id="header" drop><h2>{w}</h2><p>{s}</p></div><div id="menu" drop><ul>{l}</ul></div><div id="content"><h1>{t}</h1><p>{s}</p><p>{p}</p>
    <p>{p}</p></div><div id="sidebar" drop><div><h3>{w}</h3><p>{p}</p></div></div><div id="footer" drop>{s}</div>""",
    """<div class="cookie-notice" drop><p>{p}</p></div><div class="wrapper"><div class="post"><h1>{t}</h1><div class="entry-content"><p>{p}</p>
    <blockquote><p>{s}</p></blockquote><p>{w}</p></div><div class="share" drop><p>{s}</p></div></div><section id="comments" drop><h3>{w}</h3><div class="comment">
    <p>{p}</p></div><div class="comment"><p>{s}</p></div></section></div>""",
    """<article><h1>{t}</h1><p>{p}</p><div class="advertisement" drop><p>{s}</p></div><p>{s}</p><form drop><label>{w}</label><p>{s}</p></form><p>{p}</p>
    <section class="comments" drop><h2>{w}</h2><ol><li><p>{p}</p></li><li><p>{s}</p></li></ol></section></article>""",
    """<div role="banner" drop>{s}</div><div role="navigation" drop>{l}</div><div role="main"><h1>{t}</h1>{p}<div>{p}</div><div>{s}</div><table><tr><td>{w}</td>
    <td>{s}</td></tr></table></div><div role="contentinfo" drop><p>{s}</p></div>""",
    """<h1>{t}</h1><p>{p}</p><p>{s}</p><pre>{s}</pre><p>{w}</p><hr><p>{p}</p>""",
    """<div class="topbar" drop>{s}</div><div class="container"><div class="breadcrumb" drop>{l}</div><div class="story-body"><h1>{t}</h1><p>{s}</p><p>{p}</p>
    <figure><figcaption>{s}</figcaption></figure><p>{w}</p></div><div class="related" drop><h2>{w}</h2><p>{s}</p><ul>{l}</ul></div><div class="newsletter" drop>
    <form><p>{s}</p></form></div></div><div class="copyright" drop><p>{s}</p></div>""",
    """<div class="modal consent" drop><div><h2>{w}</h2><p>{p}</p><p>{s}</p></div></div><main><h1>{t}</h1><section><h2>{t}</h2><p>{p}</p></section><section><p>{s}</p>
    </section></main><aside class="promo" drop><p>{p}</p></aside><div id="disqus_thread" drop><p>{s}</p></div>""",
    """<div><div><div><p>{p}</p><p>{s}</p><p>{w}</p></div></div></div><div class="sponsored" drop><p>{p}</p></div><div class="alert notice" drop>{s}</div>
    <ul class="tabs" drop>{l}</ul><ul drop>{l}</ul>""",
    """<form id="page"><div class="nav-menu" drop>{l}</div><div class="article"><h1>{t}</h1><p>{p}</p><p>{p}</p></div><div class="search-form" drop><p>{s}</p></div>
    <div class="comment-list" drop><div class="reply"><p>{p}</p></div></div></form>""",
    """<aside drop><p>{p}</p><p>{p}</p></aside><article><p>{w}</p><p>{w}</p><h2>{w}</h2><p>{s}</p></article><footer drop><div><p>{p}</p></div></footer>""",
    """<div class="site with-menu"><nav drop>{l}</nav><article><h1>{t}</h1><section><h2>{t}</h2><p>{p}</p></section><section><h2>{t}</h2><p>{s}</p><p>{p}</p></section>
    <section><h2>{w}</h2><ul>{l}</ul></section></article></div><section class="comments" drop><h2>{w}</h2><p>{p}</p></section>""",
    """<div class="main-content"><section><h2>{t}</h2><p>{s}</p></section><p>{p}</p><h3>{w}</h3><ol>{l}</ol></div><div class="related-posts" drop><ul>{l}</ul></div>
    <section class="newsletter" drop><h2>{t}</h2><p>{s}</p></section><ul class="social" drop>{l}</ul>""",
    """<section><h1>{t}</h1><p>{p}</p></section><section><h2>{t}</h2><p>{p}</p><p>{s}</p></section><section class="promo" drop><p>{s}</p></section><nav drop>{l}</nav>""",
]

_WORDS = "river stone quiet market lamp window bread winter coat paper letter garden tower mirror basket feather".split()


def labelled_pages(copies: int = 6, seed: int = 11) -> list[str]:
    """Every layout filled with ``copies`` different texts, as HTML with ``drop`` marks."""
    rng = random.Random(seed)
    sentence = lambda least, most: " ".join(rng.choice(_WORDS) for _ in range(rng.randint(least, most))).capitalize()
    fill = {
        "t": lambda: sentence(3, 9), "s": lambda: sentence(4, 14) + ".", "w": lambda: rng.choice(_WORDS).capitalize(),
        "p": lambda: " ".join(sentence(5, 20) + "." for _ in range(rng.randint(2, 8))),
        "l": lambda: "".join(f'<li><a href="/{w}">{w}</a></li>' for w in rng.choices(_WORDS, k=rng.randint(3, 8))),
    }
    return [re.sub(r"\{(\w)\}", lambda m: fill[m[1]](), layout) for layout in LAYOUTS for _ in range(copies)]
