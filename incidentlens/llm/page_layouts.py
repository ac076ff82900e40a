"""Pages with known main text, made up from common layouts, to train the extraction of main text on.

Web pages come without labels. What sets an article apart from the rest of a
page, though, is known: which elements and class names sites use for it, and
how text, links and controls are spread over them. These pages vary all of
that at random and mark each region.
"""

from __future__ import annotations

import random

from incidentlens.llm.dom import LABEL

# Regions around an article: elements that hold them, words in their class names, and what they consist of.
AROUND = {
    "menu": ("nav nav div ul", "nav navigation menu navbar breadcrumb breadcrumbs tabs pagination pager toolbar", "links"),
    "header": ("header header div", "header masthead topbar top logo branding banner", "short links"),
    "footer": ("footer footer div", "footer bottom copyright legal colophon", "short links"),
    "sidebar": ("aside aside div section", "sidebar aside rail widget related recommended popular trending recent", "heading teasers links"),
    "notice": ("div section aside", "notice cookie cookies consent gdpr privacy alert popup modal overlay newsletter subscribe paywall", "prose control"),
    "advert": ("div aside section", "ad ads advert advertisement adsense sponsor sponsored promo promotion banner", "prose links"),
    "form": ("form form div", "form search login signup register contact newsletter feedback", "fields"),
    "comments": ("div section ol", "comments comment discussion replies reply responses respond reviews disqus", "heading remarks"),
    "share": ("div ul", "share sharing social follow tools actions", "links"),
}
ARTICLE = "article content main post entry story body text prose page markdown blog news detail"
WRAPPER = "wrapper container page site row column inner outer layout wrap root app"
PARTS = "body content text inner main"


class Layout:
    """One random page; ``html`` holds it, with the regions of the article marked 1 and the others 0."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.named = self.random.random() < 0.8  # whether class names say what a region is
        self.sentence = self.random.choice([3, 8, 14])
        self.html = self.page()

    def words(self, least: int, most: int) -> str:
        r = self.random
        words = ["".join(r.choices("abcdefghinorstu", k=r.randint(2, 9))) for _ in range(r.randint(least, most))]
        for i in range(r.randint(2, self.sentence), len(words), self.sentence):
            words[i] += r.choice([".", ".", ",", "!", "?"])
        return " ".join(words).capitalize() + r.choice([".", ".", ""])

    def element(self, tag: str, inside: str, names: str = "", label: str = "", sure: bool = False) -> str:
        r, marks = self.random, ""
        if names and (sure or (self.named and r.random() < 0.85)):
            chosen = r.choice(names.split())
            if r.random() < 0.4:
                chosen = r.choice([f"{chosen}-{r.choice(PARTS.split())}", f"site-{chosen}", f"{chosen}__list", f"{chosen}-{r.randint(1, 99)}", f"js-{chosen}"])
            marks += f' {r.choice(["class", "class", "class", "id"])}="{chosen}"'
        elif r.random() < 0.15:
            marks += f' class="{"".join(r.choices("bcdfgkqxz", k=5))}"'
        if label:
            marks += f' {LABEL}="{label}"'
        return f"<{tag}{marks}>{inside}</{tag}>"

    def links(self) -> str:
        r = self.random
        made = [f'<a href="/x">{self.words(1, r.choice([2, 6]))}</a>' for _ in range(r.randint(2, 12))]
        if r.random() < 0.7:
            return f"<ul>{''.join(f'<li>{x}</li>' for x in made)}</ul>"
        return r.choice([" | ", " ", "<br>"]).join(made)

    def teasers(self) -> str:
        tag = self.random.choice(["div", "li", "article"])
        return "".join(f'<{tag}><h4><a href="/y">{self.words(3, 9)}</a></h4>{self.random.choice(["", f"<p>{self.words(5, 25)}</p>"])}</{tag}>' for _ in range(self.random.randint(1, 6)))

    def remarks(self) -> str:
        r, tag = self.random, self.random.choice(["div", "li", "article"])
        return "".join(self.element(tag, f'<b>{self.words(1, 2)}</b> {self.words(1, 3)}<p>{self.words(2, 70)}</p>{r.choice(["", "<a href=/r>Reply</a>"])}', "comment reply review") for _ in range(r.randint(1, 8)))

    def around(self, kind: str) -> str:
        tags, names, parts = AROUND[kind]
        r, made = self.random, ""
        for part in parts.split():
            if part == "links" and (len(parts.split()) == 1 or r.random() < 0.6):
                made += self.links()
            elif part == "short":
                made += r.choice(["<p>{}</p>", "{}", "<div>{}</div>"]).format(r.choice(["&copy; ", ""]) + self.words(1, 12))
            elif part == "heading" and r.random() < 0.7:
                made += f"<h3>{self.words(1, 4)}</h3>"
            elif part == "teasers" and r.random() < 0.6:
                made += self.teasers()
            elif part == "prose":
                made += r.choice(["<p>{}</p>", "{}"]).format(self.words(3, 60))
            elif part == "control":
                made += r.choice(["", "<button>OK</button>", '<a href="/p">More</a>'])
            elif part == "fields":
                made += "".join(f"<label>{self.words(1, 4)}</label><input>" for _ in range(r.randint(1, 5)))
            elif part == "remarks":
                made += self.remarks()
        tag = r.choice(tags.split())
        if tag in ("ul", "ol") and not made.startswith("<li"):
            made = f"<li>{made}</li>"
        return self.element(tag, made, names, "0", sure=tag in ("div", "section", "ol") and ("prose" in parts or "remarks" in parts))

    def article(self) -> str:
        r = self.random
        made = [f"<h1>{self.words(2, 14)}</h1>"] if r.random() < 0.8 else []
        if made and r.random() < 0.2:
            made = [f"<header>{made[0]}</header>"]
        for _ in range(r.choice([1, 2, 4, 8, 16])):
            kind = r.random()
            if kind < 0.72:
                made.append(r.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>"]).format(self.words(1, r.choice([3, 30, 150]))))
            elif kind < 0.8:
                made.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.86:
                made.append(f"<ul>{''.join(f'<li>{self.words(1, 20)}</li>' for _ in range(r.randint(2, 8)))}</ul>")
            elif kind < 0.9:
                made.append(f"<blockquote>{self.words(5, 50)}</blockquote>")
            elif kind < 0.93:
                made.append(f"<table>{''.join(f'<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr>' for _ in range(r.randint(2, 6)))}</table>")
            elif kind < 0.96:
                made.append(f'<p>{self.words(3, 40)} <a href="/z">{self.words(1, 5)}</a> {self.words(3, 40)}</p>')
            elif kind < 0.98:
                made.append(f"<figure><img><figcaption>{self.words(3, 15)}</figcaption></figure>")
            else:
                made.append(f"<pre>{self.words(3, 50)}</pre>")
        if r.random() < 0.3:
            made.insert(r.randint(1, len(made)), self.around(r.choice(["advert", "share", "notice", "sidebar", "form"])))
        if r.random() < 0.3:
            made = [self.element("div", "".join(made), f"{ARTICLE} {PARTS}")]
        tag = r.choice(["article", "article", "main", "div", "div", "section", "td"])
        inside = self.element(tag, "".join(made), ARTICLE, "1")
        return f"<table><tr>{inside}</tr></table>" if tag == "td" else inside

    def page(self) -> str:
        r = self.random
        if r.random() < 0.04:
            return r.choice(["<p>{}</p><p>{}</p>", "{}<br>{}", "<body>{} {}"]).format(self.words(1, 80), self.words(1, 80)).replace("<p>", f'<p {LABEL}="1">')
        middle = [self.article()]
        for kind, share in (("comments", 0.35), ("sidebar", 0.45), ("share", 0.2), ("advert", 0.3)):
            if r.random() < share:
                middle.insert(r.choice([0, 1]) if kind != "comments" else 1, self.around(kind))
        if r.random() < 0.5:
            middle = [self.element("div", "".join(middle), WRAPPER)]
        before = [self.around(k) for k in ("notice", "header", "menu", "form", "advert") if r.random() < 0.5]
        after = [self.around(k) for k in ("footer", "notice", "menu") if r.random() < 0.5]
        made = "".join([*before, *middle, *after])
        if r.random() < 0.4:
            made = self.element("div", made, WRAPPER)
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{made}</body></html>"
