"""Composes labelled web pages for training the main-text model.

The pages are made up: layouts that sites commonly use, filled with invented words.  Text
that belongs to the article starts with ``KEEP``; the trainer reads the labels from it.
"""

from __future__ import annotations

import random

KEEP = "\ue000"

ARTICLES = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
            "<div class='content'>{}</div>", "<div id='main-content'>{}</div>", "<div class='post-body'>{}</div>",
            "<div class='entry-content'>{}</div>", "<section class='story'>{}</section>", "<div role='main'>{}</div>",
            "<div class='article-text'>{}</div>", "<table><tr><td class='text'>{}</td></tr></table>", "<div>{}</div>",
            "<div id='wrapper'><div class='article'>{}</div></div>", "<section>{}</section>"]
LISTS = ["<nav><ul>{}</ul></nav>", "<div class='menu'><ul>{}</ul></div>", "<ul class='navigation'>{}</ul>",
         "<div id='navbar'><ul>{}</ul></div>", "<div class='breadcrumbs'><ul>{}</ul></div>",
         "<aside class='related'><ul>{}</ul></aside>", "<div class='sidebar'><ul>{}</ul></div>",
         "<div class='share social'><ul>{}</ul></div>", "<div class='tags'><ul>{}</ul></div>",
         "<div class='recommended links'><ul>{}</ul></div>", "<div><ul>{}</ul></div>", "<menu>{}</menu>"]
BOXES = ["<header>{}</header>", "<div class='header'>{}</div>", "<div id='top-banner'>{}</div>",
         "<footer>{}</footer>", "<div class='footer'>{}</div>", "<div class='copyright'>{}</div>",
         "<aside>{}</aside>", "<div class='sidebar'>{}</div>", "<div id='side-column'>{}</div>",
         "<div class='widget'>{}</div>", "<div class='ad'>{}</div>", "<div class='advert'>{}</div>",
         "<div class='ads'>{}</div>", "<div class='advertisement'>{}</div>", "<div class='sponsored promo'>{}</div>",
         "<div class='cookie-notice'>{}</div>", "<div id='cookie-consent' role='dialog'>{}</div>",
         "<dialog>{}</dialog>", "<div class='notice'>{}</div>", "<div class='alert' role='alert'>{}</div>",
         "<div class='banner'>{}</div>", "<div class='popup modal'>{}</div>",
         "<form>{}</form>", "<form class='search'><label>{}</label></form>", "<div class='newsletter signup'>{}</div>",
         "<form action='/s'><fieldset>{}</fieldset><button>{}</button></form>", "<div class='subscribe'>{}</div>",
         "<section class='comments'>{}</section>", "<div id='comments'><div class='comment'>{}</div></div>",
         "<div class='reader-comments'><article class='comment'>{}</article></div>",
         "<ol class='comment-list'><li>{}</li></ol>", "<div class='discussion replies'>{}</div>",
         "<section id='responses'><div class='reply'>{}</div></section>", "<div class='login'>{}</div>",
         "<div class='disclaimer legal'>{}</div>", "<div role='contentinfo'>{}</div>", "<div role='navigation'>{}</div>",
         "<div role='complementary'>{}</div>", "<div role='banner'>{}</div>", "<noscript>{}</noscript>"]


class Composer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        letters = self.random.choices("aeiounrstlmdkgh", k=400)
        out = []
        for _ in range(self.random.randint(low, high)):
            start = self.random.randrange(380)
            out.append("".join(letters[start:start + self.random.randint(2, 9)]))
        return " ".join(out).capitalize()

    def sentences(self) -> str:
        return " ".join(self.words(1, 18) + "." for _ in range(self.random.choice([1, 1, 2, 3, 6])))

    def body(self) -> str:
        """Headings, paragraphs, lists, quotes and tables of an article."""
        r, out = self.random, []
        if r.random() < 0.8:
            title = f"<h1>{KEEP}{self.words(1, 10)}</h1>"
            out.append(f"<header>{title}</header>" if r.random() < 0.2 else title)
        for _ in range(r.choice([0, 1, 3, 6, 12])):
            kind = r.random()
            if kind < 0.75:
                out.append(f"<p>{KEEP}{self.sentences()}</p>")
            elif kind < 0.82:
                out.append(f"<h2>{KEEP}{self.words(1, 6)}</h2>")
            elif kind < 0.9:
                items = "".join(f"<li>{KEEP}{self.words(1, 12)}</li>" for _ in range(r.randint(1, 5)))
                out.append(f"<ul>{items}</ul>")
            elif kind < 0.95:
                out.append(f"<blockquote><p>{KEEP}{self.sentences()}</p></blockquote>")
            else:
                cells = "".join(f"<td>{KEEP}{self.words(1, 3)}</td>" for _ in range(4))
                out.append(f"<table><tr>{cells}</tr></table>")
            if r.random() < 0.08:
                out.append(self.extra())
        if r.random() < 0.3:
            out.append(self.extra())
        return "".join(out)

    def extra(self) -> str:
        """A menu or a box that isn't part of the article, even when it stands inside it."""
        r = self.random
        if r.random() < 0.35:
            items = "".join(f"<li><a href='#'>{self.words(1, 3)}</a></li>" for _ in range(r.randint(2, 8)))
            return r.choice(LISTS).format(items)
        text = self.sentences() if r.random() < 0.6 else f"&copy; {self.words(1, 8)}"
        box = r.choice(BOXES)
        inner = text if r.random() < 0.4 else f"<p>{text}</p>" * r.randint(1, 3)
        if r.random() < 0.3:
            inner = f"<h3>{self.words(1, 4)}</h3>{inner}"
        return box.replace("{}", inner)

    def page(self) -> str:
        r = self.random
        before = "".join(self.extra() for _ in range(r.randint(0, 4)))
        after = "".join(self.extra() for _ in range(r.randint(0, 4)))
        article = r.choice(ARTICLES).replace("{}", self.body())
        whole = before + article + after
        if r.random() < 0.4:
            whole = f"<div id='page' class='container'>{whole}</div>"
        return f"<html><head><title>x</title></head><body>{whole}</body></html>"


def labelled_pages(count: int = 900, seed: int = 3) -> list[str]:
    composer = Composer(seed)
    return [composer.page() for _ in range(count)]
