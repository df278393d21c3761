"""Labelled training pages for the main-text model.

Pages are put together from the parts that web layouts share: menus, headers,
sidebars, notices, adverts, forms, reader comments and the article, each in
several markups.  The label of an element says whether it belongs to the
article; it stands in an attribute that the parser reads and no feature uses.
Texts are invented words, so that only structure can be learned.
"""

from __future__ import annotations

import random

LABEL = "data-main"

# Class and id names by which sites mark the parts of a page.
NAMES = {
    "menu": ["nav", "menu", "navbar", "main-menu", "breadcrumb", "toolbar", "pagination", "tabs"],
    "header": ["header", "site-header", "masthead", "topbar", "page-header", "branding"],
    "footer": ["footer", "site-footer", "copyright", "bottom", "legal", "colophon"],
    "sidebar": ["sidebar", "aside", "widget", "right-rail", "related", "recommended", "popular", "trending"],
    "notice": ["cookie", "cookie-notice", "notice", "consent", "gdpr", "alert", "banner", "disclaimer", "popup", "modal"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "ad-slot", "adbox"],
    "form": ["newsletter", "subscribe", "signup", "search", "login", "contact-form"],
    "comments": ["comments", "comment-list", "reader-comments", "discussion", "replies", "responses", "disqus"],
    "share": ["share", "social", "share-buttons", "follow", "tags"],
    "article": ["article", "content", "post", "entry-content", "article-body", "main-content", "story", "post-body", "text", "entry"],
    "wrapper": ["wrapper", "container", "page", "site", "layout", "row", "col", "inner", "wrap", "main"],
}
TAGS = {
    "menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"],
    "sidebar": ["aside", "div", "section"], "notice": ["div", "section", "p", "aside"], "advert": ["div", "aside", "ins", "section"],
    "form": ["form", "div"], "comments": ["section", "div", "ol"], "share": ["div", "ul"],
    "article": ["article", "main", "div", "section"],
}


class _Page:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        text = " ".join("".join(r.choice("aeioubdklmnrst") for _ in range(r.randint(1, 9)))
                        for _ in range(r.randint(low, high)))
        return text.capitalize() + r.choice([".", ".", ".", "", "!", ":"])

    def prose(self) -> str:
        size = self.random.choice([1, 1, 2, 3, 5, 8])
        return " ".join(self.words(1, 18) for _ in range(size))

    def element(self, tag: str, inner: str, main: bool, kind: str | None = None) -> str:
        r, name = self.random, ""
        if kind and r.random() < (0.5 if tag in ("nav", "header", "footer", "aside", "form", "article", "main") else 1):
            name = f' {r.choice(["class", "class", "id"])}="{r.choice(NAMES[kind])}"'
        return f'<{tag}{name} {LABEL}="{int(main)}">{inner}</{tag}>'

    def links(self, low: int, high: int, tag: str = "li") -> str:
        return "".join(self.element(tag, f'<a href="/x">{self.words(1, 4)}</a>', False)
                       for _ in range(self.random.randint(low, high)))

    def outside(self, kind: str) -> str:
        r, tag = self.random, self.random.choice(TAGS[kind])
        if kind == "menu":
            inner = self.links(2, 9) if tag == "ul" else self.element("ul", self.links(2, 9), False)
        elif kind == "header":
            inner = self.element(r.choice(["h1", "h2", "p", "div"]), self.words(1, 6), False) + r.choice(["", self.outside("menu")])
        elif kind == "footer":
            inner = r.choice(["&copy; " + self.words(2, 25), self.element("p", self.words(3, 25), False), self.links(1, 6, "p")])
        elif kind == "sidebar":
            inner = self.element("h3", self.words(1, 4), False) + r.choice(
                [self.element("ul", self.links(2, 7), False), self.element("p", self.prose(), False)])
        elif kind == "form":
            inner = self.element("p", self.words(2, 14), False) + "<label>" + self.words(1, 3) + "</label><input><button>" + self.words(1, 2) + "</button>"
        elif kind == "comments":
            one = lambda: self.element("li" if tag == "ol" else "div", self.element("p", self.prose(), False), False, "comments" if r.random() < 0.5 else None)
            inner = ("" if tag == "ol" else self.element("h3", self.words(1, 3), False)) + "".join(one() for _ in range(r.randint(1, 6)))
        elif kind == "share":
            inner = self.links(1, 5) if tag == "ul" else self.links(1, 5, "span")
        else:
            inner = r.choice([self.words(2, 20), self.prose()])
            inner = inner if tag == "p" or r.random() < 0.5 else self.element("p", inner, False)
        return self.element(tag, inner, False, kind)

    def article(self) -> str:
        r = self.random
        parts = [self.element(r.choice(["h1", "h1", "h2"]), self.words(1, 14), True)] if r.random() < 0.9 else []
        for _ in range(r.choice([1, 2, 4, 8, 14])):
            text = self.prose()
            if r.random() < 0.25:
                text = f'{text} <a href="/y">{self.words(1, 5)}</a> {self.words(1, 9)}'
            if r.random() < 0.2:
                text = f"<b>{text}</b><br>"
            kind = r.random()
            if kind < 0.8:
                parts.append(self.element("p", text, True))
            elif kind < 0.86:
                parts.append(self.element("ul", "".join(self.element("li", self.words(2, 16), True) for _ in range(r.randint(2, 5))), True))
            elif kind < 0.92:
                parts.append(self.element("h2", self.words(1, 7), True))
            elif kind < 0.96:
                parts.append(self.element("blockquote", self.element("p", text, True), True))
            else:
                parts.append(self.element("table", self.element("tr", "".join(self.element("td", self.words(1, 4), True) for _ in range(3)), True), True))
        for kind in ("advert", "share", "sidebar", "form", "notice", "comments"):
            if r.random() < 0.15:
                parts.insert(r.randint(1, len(parts)) if kind != "comments" else len(parts), self.outside(kind))
        return self.element(r.choice(TAGS["article"]), "".join(parts), True, "article")

    def html(self) -> str:
        r = self.random
        chance = lambda kind, p: [self.outside(kind)] if r.random() < p else []
        before = chance("notice", 0.3) + chance("header", 0.6) + chance("menu", 0.7) + chance("advert", 0.4)
        after = chance("comments", 0.4) + chance("sidebar", 0.4) + chance("form", 0.3) + chance("advert", 0.3)
        middle = self.article()
        if r.random() < 0.5:
            middle = self.element("div", "".join(chance("sidebar", 0.3)) + middle + "".join(after), True, "wrapper")
            after = []
        last = chance("footer", 0.8) + chance("notice", 0.2)
        return f"<html><head><title>{self.words(2, 9)}</title></head><body {LABEL}=\"1\">{''.join([*before, middle, *after, *last])}</body></html>"


def labelled_pages(number: int, seed: int = 0) -> list[str]:
    """Generated pages whose elements carry their label."""
    return [_Page(seed * 1_000_003 + i).html() for i in range(number)]
