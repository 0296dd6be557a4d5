"""Made-up web pages with known main text, in many layouts, to train text extraction on.

Every page is put together from the ways in which sites commonly mark up an article and what stands
around it.  Main text lies in elements with the attribute ``data-label="main"``.  Words are invented,
so that only structure can be learnt.
"""

from __future__ import annotations

import random

#: Words that sites use in ``class`` and ``id``, by what the element holds.  ``{menu}`` stands for one of them.
NAMES = {
    "menu": "menu nav navigation navbar topbar breadcrumb breadcrumbs toolbar tabs pagination pager sitemap toc categories tags",
    "header": "header masthead site-header page-header branding logo top",
    "advert": "ad ads advert advertisement banner sponsor sponsored promo promotion adsense teaser offer",
    "side": "sidebar side widget rail related recommended trending popular more-stories secondary recent",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay privacy-notice announcement message disclaimer",
    "form": "form search searchbox newsletter subscribe signup login contact-form register",
    "share": "share social sharing follow likes buttons",
    "footer": "footer copyright legal colophon bottom site-footer credits imprint",
    "comments": "comments comment comment-list discussion responses replies disqus reader-comments user-comments respond",
    "text": "content article article-body post post-content entry entry-content story story-text text body main page-content",
}

#: Wrappers of the main text; ``{}`` is its place.
ARTICLES = """<article>{}</article>
<article>{}</article>
<article class="{text}">{}</article>
<main>{}</main>
<main role="main"><article>{}</article></main>
<div id="{text}">{}</div>
<div class="{text}">{}</div>
<div id="{text}"><div class="{text}">{}</div></div>
<section class="{text}">{}</section>
<table><tr><td>{}</td></tr></table>
<div>{}</div>
<div class="{w}">{}</div>""".splitlines()

#: What may stand before or after the main text: ``{s}`` is a sentence, ``{w}`` a word, ``{l}`` a list of links.
AROUND = """<nav><ul>{l}</ul></nav>
<nav class="{w}"><div>{l}</div></nav>
<div class="{menu}"><ul>{l}</ul></div>
<ul id="{menu}">{l}</ul>
<div class="{menu}">{l}</div>
<header><div class="{header}">{w}</div><p>{s}</p></header>
<header><h1>{w} {w}</h1><nav><ul>{l}</ul></nav></header>
<div id="{header}"><h1>{w}</h1><p>{s}</p>{l}</div>
<div class="{advert}">{s}</div>
<div class="{advert}"><p>{s} {s} {s}</p></div>
<div class="{advert}"><a href="/">{s}</a></div>
<div class="{advert}"><h3>{w}</h3><p>{s}</p></div>
<aside><h3>{w}</h3><p>{s} {s}</p></aside>
<aside class="{side}"><ul>{l}</ul></aside>
<div class="{side}"><h4>{w}</h4><p>{s} {s}</p></div>
<div class="{side}"><h3>{w} {w}</h3><ul>{l}</ul></div>
<div class="{notice}"><p>{s} {s}</p><button>{w}</button></div>
<div id="{notice}" role="dialog">{s}</div>
<div class="{notice}" role="alert">{s}</div>
<form><label>{w}</label><input name="q"><button>{w}</button></form>
<form class="{form}"><p>{s}</p><select><option>{w}<option>{w}</select><textarea>{s}</textarea></form>
<div class="{form}"><p>{s}</p><form><label>{w}</label></form></div>
<div class="{share}">{l}</div>""".splitlines()

#: What stands after the main text only.
AFTER = """<footer>© {w} · {s} {s}</footer>
<footer><p>{s}</p><ul>{l}</ul></footer>
<div id="{footer}"><p>© {w}. {s}</p></div>
<div class="{footer}">{s}</div>
<section id="{comments}"><h3>{w}</h3>{c}</section>
<section class="{comments}"><ol>{c}</ol></section>
<div class="{comments}">{c}</div>
<div id="{comments}"><h2>{w}</h2>{c}</div>""".splitlines()

COMMENTS = """<div class="{comments}"><b>{w}</b><p>{s} {s}</p></div>
<article class="comment"><p>{s} {s} {s}</p></article>
<li class="comment"><span>{w}</span><p>{s}</p></li>
<p>{s} {s}</p>""".splitlines()

#: Parts of the main text.
TEXTS = """<p>{s}</p>
<p>{s} {s} {s} {s}</p>
<p>{s} {s} {s} {s} {s} {s} {s} {s}</p>
<p>{s} <a href="/">{w} {w}</a> {s}</p>
<p><a href="/">{w} {w} {w}</a></p>
<p>{w}</p>
<h2>{w} {w}</h2>
<h3>{w}</h3>
<ul><li>{s}</li><li>{w} {w}</li><li><a href="/">{w}</a></li></ul>
<ol><li>{w}</li><li>{s}</li></ol>
<blockquote>{s} {s}</blockquote>
<pre>{w} {w}</pre>
<figure><img src="x"><figcaption>{s}</figcaption></figure>
<table><tr><th>{w}<th>{w}<tr><td>{w}<td>{w}</table>
<div>{s} {s}<br>{s}</div>
<dl><dt>{w}<dd>{s}</dl>""".splitlines()


class Layouts:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def word(self) -> str:
        return "".join(self.rng.choice("bcdfglmnprst") + self.rng.choice("aeiouäé") for _ in range(self.rng.randint(1, 4)))

    def sentence(self) -> str:
        words = " ".join(self.word() for _ in range(self.rng.randint(1, 18)))
        return words.capitalize() + self.rng.choice(["."] * 8 + ["?", "!", "", " |", ":"])

    def links(self) -> str:
        pattern = self.rng.choice(['<li><a href="/{0}">{0}</a></li>', '<a href="/{0}">{0}</a> ', '<li><a href="/{0}">{0} {0}</a>'])
        return "".join(pattern.format(self.word()) for _ in range(self.rng.randint(1, 8)))

    def fill(self, pattern: str) -> str:
        """The pattern with invented text for each sign in braces."""
        makers = {"{c}": lambda: "".join(self.fill(self.rng.choice(COMMENTS)) for _ in range(self.rng.randint(1, 4))),
                  "{s}": self.sentence, "{w}": self.word, "{l}": self.links,
                  **{f"{{{kind}}}": lambda kind=kind: self.rng.choice(NAMES[kind].split()) for kind in NAMES}}
        for sign, make in makers.items():
            while sign in pattern:
                pattern = pattern.replace(sign, make(), 1)
        return pattern

    def page(self) -> str:
        choose = self.rng.choices
        parts = [f"<h1>{self.sentence()}</h1>"] * (self.rng.random() < 0.8)
        parts += [self.fill(t) for t in choose(TEXTS, [4, 8, 8, 3, 1, 2, *[1] * (len(TEXTS) - 6)], k=self.rng.randint(1, 9))]
        parts = [f'<span data-label="main">{part}</span>' for part in parts]
        for pattern in choose(AROUND + AFTER, k=self.rng.choice([0, 0, 1, 2])):
            parts.insert(self.rng.choice([len(parts), self.rng.randint(1, len(parts))]), self.fill(pattern))
        article = self.fill(self.rng.choice(ARTICLES)).replace("{}", "".join(parts))
        before = "".join(self.fill(p) for p in choose(AROUND, k=self.rng.randint(0, 4)))
        after = "".join(self.fill(p) for p in choose(AROUND + AFTER * 3, k=self.rng.randint(0, 4)))
        return f"<html><head><title>{self.word()}</title></head><body>{before}{article}{after}</body></html>"


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """``count`` pages; the same seed gives the same pages."""
    layouts = Layouts(seed)
    return [layouts.page() for _ in range(count)]
