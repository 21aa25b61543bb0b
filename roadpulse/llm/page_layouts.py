"""Practice pages with known main text.

A model that tells an article from what surrounds it needs pages where that is
known.  These are put together at random from the parts that web pages have,
in plain and in telling markup; their words carry no meaning, as only lengths,
links and markup are learned from.  Main text carries ``MARK``.
"""

from __future__ import annotations

from random import Random

MARK = ""
WORDS = "lorem ipsum dolor sit amet consectetur a in et sed do eiusmod tempor ut labore magna ad minim veniam quis".split()

#: Words in class names, ids, roles and tags that tell what a part of a page is.
PARTS = {
    "article": "article main post entry content story body text prose news blog single page",
    "menu": "nav navigation menu navbar breadcrumb breadcrumbs pagination pager toc tabs skip links",
    "header": "header masthead topbar top branding logo site hero",
    "footer": "footer colophon copyright bottom legal imprint",
    "sidebar": "aside sidebar side rail widget widgets secondary complementary related recommended popular trending more",
    "notice": "cookie cookies consent gdpr notice alert privacy popup modal overlay warning paywall dialog message",
    "advert": "ad ads adv advert adverts advertisement sponsor sponsored promo promoted promotion banner outbrain taboola ins",
    "form": "form search login subscribe subscription newsletter signup register contact fieldset",
    "comments": "comments comment commentlist replies reply respond responses discussion disqus feedback reviews thread",
    "share": "share sharing social follow buttons tools actions tags byline meta author print toolbar",
}
TAGS = {"article": ["article", "main"], "menu": ["nav"], "header": ["header"], "footer": ["footer"],
        "sidebar": ["aside"], "form": ["form"], "advert": ["aside", "ins"]}
PLAIN = ["", "row", "col", "wrap", "inner", "container", "box", "css-1a2b", "grid", "block", "x7"]


class _Writer:
    """One page; text is marked while ``main`` is set."""

    def __init__(self, seed: int):
        self.r, self.main = Random(seed), False
        self.telling = self.r.random() < 0.85  # whether parts are named for what they are

    def words(self, low: int, high: int) -> str:
        text = " ".join(self.r.choices(WORDS, k=self.r.randint(low, high))).capitalize()
        return MARK + text if self.main else text

    def sentences(self, low: int, high: int) -> str:
        stop = self.r.choice([".", ".", ".", ".", "!", " |", ""])
        return " ".join(self.words(1 if self.r.random() < 0.2 else 5, 25) + stop for _ in range(self.r.randint(low, high)))

    def links(self) -> str:
        item = self.r.choice(["<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> ", "<div><a href='/x'>{}</a></div>"])
        long = self.r.choice([2, 3, 12])
        text = "".join(item.format(self.words(1, long)) for _ in range(self.r.randint(1, 14)))
        return f"<ul>{text}</ul>" if "<li>" in item else text

    def part(self, kind: str, inner: str) -> str:
        """``inner`` in an element that may be named for its kind."""
        tag, name = self.r.choice(["div", "div", "section"]), self.r.choice(PLAIN)
        if self.telling or kind == "comments":
            choice = self.r.random()
            if kind in TAGS and choice < 0.5:
                tag = self.r.choice(TAGS[kind])
            if kind not in TAGS or choice > 0.35:
                name = "-".join(self.r.choices(PARTS[kind].split(), k=self.r.randint(1, 2)))
        attribute = self.r.choice(["class", "class", "id"])
        return f'<{tag} {attribute}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def paragraphs(self, low: int, high: int) -> str:
        form = self.r.choice(["<p>{}</p>"] * 4 + ["<p><b>{}<br>", "<p>{}", "<div>{}</div>", "{}<br><br>"])
        longest = self.r.choice([6, 6, 6, 60])
        return "".join(form.format(self.sentences(1, longest)) for _ in range(self.r.randint(low, high)))

    def article(self) -> str:
        """Title and text, with lists, tables and quotes, and at times other parts between."""
        r, self.main = self.r, True
        out = [f"<h1>{self.words(2, 14)}</h1>" if r.random() < 0.85 else ""]
        if out[0] and r.random() < 0.2:
            out[0] = f"<header>{out[0]}</header>"
        if r.random() < 0.2:
            out.append(self.paragraphs(1, 2) if r.random() < 0.5 else f"<p>{self.words(1, 12)}</p>")
            self.main = False
            return "".join(out)
        for _ in range(r.randint(1, 5)):
            out.append(self.paragraphs(1, 6))
            kind = r.random()
            if kind < 0.12:
                out.append(f"<h2>{self.words(1, 7)}</h2>")
            elif kind < 0.22:
                out.append("<ul>" + "".join(f"<li>{self.words(2, 20)}</li>" for _ in range(r.randint(2, 7))) + "</ul>")
            elif kind < 0.28:
                row = "<tr>" + "".join(f"<td>{self.words(1, 3)}</td>" for _ in range(3)) + "</tr>"
                out.append(f"<table>{row * r.randint(1, 4)}</table>")
            elif kind < 0.34:
                out.append(f"<blockquote>{self.paragraphs(1, 2)}</blockquote>")
            elif kind < 0.4:
                out.append(f"<p>{self.words(3, 12)} <a href='/x'>{self.words(1, 5)}</a> {self.words(1, 12)}.</p>")
            elif kind < 0.5:
                self.main = False
                out.append(self.other(r.choice(["advert", "share", "sidebar", "form", "notice"])))
                self.main = True
        self.main = False
        return "".join(out)

    def other(self, kind: str) -> str:
        """A part that is no main text."""
        r = self.r
        if kind == "comments":
            tag, around, paragraph = r.choice(["div", "li", "li", "article"]), r.choice(["div", "ol", "ul"]), r.choice(["p", "div"])
            one = f"<{tag} class='{{}}'><b>{{}}</b><{paragraph}>{{}}</{paragraph}>{r.choice(["", "<a href='/x'>Re</a>"])}</{tag}>"
            inner = "".join(one.format(r.choice(["comment", "item", "reply"]), self.words(1, 2), self.sentences(1, 5))
                            for _ in range(r.randint(1, 8)))
            inner = f"<h3>{self.words(1, 3)}</h3><{around}>{inner}</{around}>"
        elif kind == "form":
            inner = f"<label>{self.words(1, 6)}</label><input name='q'><button>{self.words(1, 2)}</button>"
        elif kind in ("menu", "share"):
            inner = self.links()
        elif kind in ("notice", "advert"):
            inner = r.choice(["{}", "<p>{}</p>", "<h4>{}</h4>"]).format(self.sentences(1, 3))
            inner += f"<a href='/x'>{self.words(1, 3)}</a>" if r.random() < 0.5 else ""
        elif kind in ("header", "footer") and r.random() < 0.5:
            inner = r.choice(["&copy; {}", "{}", "<p>{}</p>"]).format(self.sentences(1, 2))
        else:
            inner = "".join(r.sample([self.links(), f"<p>{self.sentences(1, 3)}</p>", f"<h3>{self.words(1, 5)}</h3>"],
                                     r.randint(1, 3)))
        return self.part(kind, inner)

    def page(self) -> str:
        """Parts before, beside and after the article, inside any number of plain elements."""
        r = self.r
        article = self.article()
        if r.random() < 0.85:
            article = self.part("article", article)
        beside = [self.other(k) for k in ("sidebar", "advert", "comments", "share") if r.random() < 0.35]
        cut = r.randint(0, len(beside))
        middle = "".join(beside[:cut]) + article + "".join(beside[cut:])
        for _ in range(r.randint(0, 3)):
            middle = f'<div class="{r.choice([*PLAIN, "main", "content", "page"])}">{middle}</div>'
        before = [self.other(k) for k in ("notice", "header", "menu", "advert") if r.random() < 0.6]
        after = [self.other(k) for k in ("comments", "sidebar", "form", "footer", "notice") if r.random() < 0.4]
        return f"<html><body>{''.join(before)}{middle}{''.join(after)}"


def practice_page(seed: int) -> str:
    """The page of a number, always the same."""
    return _Writer(seed).page()
