"""Labelled pages on which the main-text tagger is fitted.

The pages are made up from common layouts: one container for the article, with
text of every length, among menus, notices, adverts, forms, comments and footers.
"""

from __future__ import annotations

import random

# Ways to open the element that holds the article.
ARTICLES = (
    "<article{}>",
    "<main{}>",
    '<main><article class="post"{}>',
    '<div class="content"{}>',
    '<div id="main-content"{}>',
    '<div class="article-body"{}>',
    '<section class="entry-content"{}>',
    '<div class="post-text story"{}>',
    '<div role="main"{}>',
)
# Elements around or inside an article that are not part of its text.
OTHERS = (
    "<nav>{links}</nav>",
    '<div class="menu navbar">{links}</div>',
    "<header>{line}</header>",
    '<div id="header" class="masthead">{line}</div>',
    "<footer><p>&copy; {line}</p></footer>",
    '<div class="footer">{line}</div>',
    "<aside><h3>{line}</h3><p>{text}</p></aside>",
    '<div class="sidebar widget"><p>{text}</p></div>',
    '<div class="ad">{text}</div>',
    '<div class="ads advert advertisement sponsored banner promo"><p>{text}</p></div>',
    '<div class="cookie consent notice banner"><p>{text}</p></div>',
    '<div class="alert popup modal overlay">{text}</div>',
    '<form><p>{text}</p><fieldset><legend>{line}</legend></fieldset></form>',
    '<div class="newsletter subscribe signup"><p>{text}</p></div>',
    '<section class="comments"><h2>{line}</h2><p>{text}</p><p>{text}</p></section>',
    '<div id="comments"><div class="comment"><p>{text}</p></div><div class="comment reply"><p>{text}</p></div></div>',
    '<ul class="related recommended links">{links}</ul>',
    '<div class="share social">{links}</div>',
    '<div class="breadcrumb breadcrumbs pagination pager tags">{links}</div>',
    '<div class="disqus discussion responses"><p>{text}</p></div>',
)
MAIN = ("<p>{text}</p>", "<p>{text}</p>", "<p>{line}</p>", "<h2>{line}</h2>", "<ul><li>{text}</li><li>{line}</li></ul>", "<blockquote><p>{text}</p></blockquote>",
        "<p><b>{text}<br>", "<pre>{text}</pre>", "<table><tr><td>{line}</td><td>{text}</td></tr></table>", "<p>{text} <a href='/x'>{line}</a></p>",
        "<figure><figcaption>{line}</figcaption></figure>", "<div><p>{text}</p></div>", "<section><h3>{line}</h3><p>{text}</p></section>")


def labelled_pages(n: int = 400, seed: int = 7) -> list[str]:
    """``n`` pages; elements with ``data-main="yes"`` hold main text, ``"no"`` marks the rest inside them."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(draw.choices("abdeilmnorstu", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high)))
        return text.capitalize() + draw.choice((".", ".", ".", "", "!", ":"))

    def fill(layout: str) -> str:
        links = "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(draw.randint(2, 5)))
        text = words(1, draw.choice((3, 12, 60, 120)))
        return layout.format(text=text, line=words(1, 8), links=links)

    pages = []
    for _ in range(n):
        inner = [f"<h1>{words(1, 9)}</h1>"] * draw.randint(0, 1) + [fill(draw.choice(MAIN)) for _ in range(draw.randint(1, 9))]
        for _ in range(draw.choice((0, 0, 1, 2))):
            inner.insert(draw.randint(0, len(inner)), '<div data-main="no">' + fill(draw.choice(OTHERS)) + "</div>")
        opened = draw.choice(ARTICLES)
        closed = "".join(f"</{tag.split()[0].split('{')[0]}>" for tag in reversed(opened.replace(">", "").split("<")[1:]))
        article = opened.format(' data-main="yes"') + "".join(inner) + closed
        before, after = ([fill(x) for x in draw.sample(OTHERS, draw.randint(0, 4))] for _ in range(2))
        body = "".join([*before, article, *after])
        if draw.random() < 0.3:
            body = f'<div class="page wrapper container">{body}</div>'
        pages.append(f"<html><head><title>{words(1, 8)}</title></head><body>{body}</body></html>")
    return pages
