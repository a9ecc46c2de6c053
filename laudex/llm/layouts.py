"""Example pages in many layouts, whose main text is known: what the extraction model learns from.

Raw pages carry no labels. So pages are put together from the parts that sites are made of, as semantic
tags, as boxes with telling names, or as plain boxes, and the pieces of main text carry a mark.
"""

from __future__ import annotations

import random

#: The mark in every piece of main text. It belongs to no character of any script.
MARK = "\ue000"

NAMES = {
    "menu": ["nav", "menu", "main-menu", "site-navigation", "navbar", "breadcrumbs", "pagination", "toc"],
    "header": ["header", "site-header", "masthead", "topbar", "branding"],
    "footer": ["footer", "site-footer", "colophon", "copyright", "legal"],
    "side": ["sidebar", "widget-area", "right-rail", "secondary"],
    "ad": ["ad", "ads", "advertisement", "ad-slot", "sponsored", "banner", "promo"],
    "notice": ["cookie-notice", "notice", "alert", "gdpr-consent", "modal"],
    "form": ["search-form", "newsletter", "signup", "login", "contact-form"],
    "comments": ["comments", "comment-list", "discussion", "replies", "disqus_thread"],
    "related": ["related-posts", "share", "social", "recommended", "tags"],
    "article": ["content", "article-body", "post", "entry-content", "story", "main-text", "blog-post"],
}
TAGS = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside", "form": "form", "article": "article"}


class _Site:
    def __init__(self, pick: random.Random):
        self.pick = pick
        self.style = pick.choice(["semantic", "named", "mixed", "mixed", "plain"])

    def words(self, low: int, high: int, mark: str = "") -> str:
        n = self.pick.randint(low, high)
        text = " ".join("x" * self.pick.randint(2, 9) + ("." if self.pick.random() < 0.1 else "") for _ in range(n))
        return f"{mark}{text}"

    def box(self, part: str, *inner: str, tag: str | None = None) -> str:
        """A part of the page in the site's style."""
        style = self.pick.choice(["semantic", "named"]) if self.style == "mixed" else self.style
        named = style == "named" or (style == "semantic" and (part not in TAGS or self.pick.random() < 0.3))
        tag = tag or (TAGS.get(part, "div") if style == "semantic" else self.pick.choice(["div", "div", "section", "td"]))
        name = f' {self.pick.choice(["class", "id"])}="{self.pick.choice(NAMES[part])}"' if named else ""
        body = "".join(inner)
        for _ in range(self.pick.choice([0, 0, 0, 1, 2])):
            body = f"<div>{body}</div>"
        return f"<{tag}{name}>{body}</{tag}>"

    def links(self, part: str) -> str:
        items = [f'<li><a href="/x">{self.words(1, 4)}</a></li>' for _ in range(self.pick.randint(2, 12))]
        return self.box(part, "<ul>", *items, "</ul>")

    def around(self, part: str) -> str:
        """A part that is not main text."""
        pick = self.pick
        if part in ("menu", "related"):
            return self.links(part)
        if part == "form":
            return self.box(part, f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>", tag="form")
        if part == "comments":
            said = [self.box("comments", f"<b>{self.words(1, 2)}</b><p>{self.words(3, 50)}</p>") for _ in range(pick.randint(1, 6))]
            return self.box(part, f"<h3>{self.words(1, 2)}</h3>", *said)
        if part == "side":
            return self.box(part, f"<h3>{self.words(1, 3)}</h3><p>{self.words(3, 30)}</p>", self.links("related"))
        if part == "header":
            return self.box(part, f"<h1>{self.words(1, 4)}</h1>" if pick.random() < 0.5 else f"<p>{self.words(1, 6)}</p>", self.links("menu"))
        low, high = (1, 25) if part == "footer" else (3, 30)
        text = self.words(low, high)
        return self.box(part, text if pick.random() < 0.6 else f"<p>{text}</p>")

    def block(self) -> str:
        """A block of the article."""
        pick, end = self.pick, self.pick.choice(["", "</p>", "</p>"])
        kind = pick.random()
        if kind < 0.75:
            return f"<p>{self.words(*pick.choice([(1, 8), (10, 60), (40, 200)]), MARK)}{end}"
        if kind < 0.82:
            return f"<h2>{self.words(1, 8, MARK)}</h2>"
        if kind < 0.9:
            return "<ul>" + "".join(f"<li>{self.words(2, 20, MARK)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>"
        if kind < 0.95:
            return f"<blockquote><p>{self.words(5, 40, MARK)}</p></blockquote>"
        cells = "".join(f"<tr><td>{self.words(1, 4, MARK)}</td><td>{self.words(1, 4, MARK)}</td></tr>" for _ in range(pick.randint(2, 6)))
        return f"<table>{cells}</table>"

    def page(self) -> str:
        pick = self.pick
        blocks = [self.block() for _ in range(pick.choice([0, 1, 2, 4, 8, 15]))]
        if pick.random() < 0.85 or not blocks:
            blocks.insert(0, f"<h1>{self.words(1, 12, MARK)}</h1>")
        if pick.random() < 0.1:
            blocks = [self.words(20, 150, MARK)]
        for part in ("ad", "related", "comments", "form", "notice"):
            if pick.random() < 0.12:
                blocks.insert(len(blocks) if part == "comments" else pick.randint(0, len(blocks)), self.around(part))
        before = [self.around(p) for p in ("notice", "header", "menu", "ad", "side") if pick.random() < 0.5]
        after = [self.around(p) for p in ("related", "comments", "side", "form", "ad", "footer") if pick.random() < 0.4]
        if pick.random() < 0.2:
            pick.shuffle(before)
        kind = f' class="{pick.choice(NAMES["article"])}"' if pick.random() < 0.4 else ""
        return f"<html><head><title>x</title></head><body{kind}>{''.join(before)}{self.box('article', *blocks)}{''.join(after)}</body></html>"


def example_pages(n: int, seed: int = 0) -> list[str]:
    """``n`` pages whose main text carries :data:`MARK`; the same ones for the same seed."""
    pick = random.Random(seed)
    return [_Site(pick).page() for _ in range(n)]
