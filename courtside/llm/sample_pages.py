"""Made-up web pages whose blocks are known to be main text or not.

Pages are put together from the parts that sites have (menus, notices, adverts,
an article with headings, lists and tables, sidebars, reader comments, footers)
in changing order, depth and naming, with invented words.  A labeller that learns
from them meets many layouts before it reads a real page.
"""

from __future__ import annotations

import random

from courtside.llm.page_blocks import Block, page_blocks

#: Class names that sites commonly give to each part.
NAMES = {
    "header": "header masthead topbar banner branding site-header page-header logo tagline",
    "menu": "nav menu navbar navigation topnav main-menu breadcrumbs pagination tabs links tags categories toc",
    "footer": "footer site-footer colophon bottom copyright legal footer-links credits",
    "sidebar": "sidebar aside rail widget secondary related recommended trending popular teaser read-more",
    "notice": "cookie consent notice gdpr alert popup modal overlay subscribe newsletter paywall disclaimer message",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion adsense ad-slot commercial",
    "form": "form search login signup contact-form poll survey",
    "share": "share social sharing buttons toolbar follow",
    "comments": "comments comment discussion replies reply disqus responses comment-list reader-comments user-comment",
    "article": "article post entry story article-body post-content entry-content main-text body-text text blog-post",
    "frame": "content main wrapper container page site inner row column grid col-8 layout primary section",
}
#: Elements that can stand for each part instead of a plain division.
TAGS = {"header": ["header"], "menu": ["nav", "menu"], "footer": ["footer"], "sidebar": ["aside"],
        "notice": ["section", "dialog", "aside"], "advert": ["aside", "section"], "form": ["form", "search"],
        "share": ["ul", "section"], "comments": ["section", "ol"], "article": ["article", "article", "main"],
        "frame": ["main", "section"]}
#: Phrases that tell a part by its words, in English, German, French and Spanish.
PHRASES = {
    "header": "Your daily news|Welcome|Skip to content|Today's edition|Willkommen|Bienvenue|Bienvenidos",
    "menu": "Home|About|About us|Contact|News|Sport|Blog|Archive|Next|Previous|Startseite|Kontakt|Accueil|Inicio|Contacto",
    "footer": "&copy; 2024 All rights reserved|Privacy policy|Terms of use|Imprint|Impressum|Datenschutz|"
              "Mentions légales|Aviso legal|Powered by|&copy; example.org &middot; Contact",
    "sidebar": "Related articles|Most read|Read more|Recommended for you|Popular posts|Mehr zum Thema|À lire aussi|"
               "Lo más leído",
    "notice": "We use cookies to improve your experience.|Accept all|Subscribe to our newsletter.|"
              "Please enable JavaScript.|Wir verwenden Cookies.|Nous utilisons des cookies.|Usamos cookies.",
    "advert": "Advertisement|Sponsored|Buy now and save!|Special offer|Anzeige|Publicité|Publicidad",
    "form": "Search|Your name|Email address|Send|Log in|Password|Suchen|Envoyer|Enviar",
    "share": "Share|Tweet|Print|Email this|Teilen|Partager|Compartir",
    "comments": "Leave a reply|3 comments|Reply|Great post, thanks!|I don't agree with this.|Report|Antworten|"
                "Répondre|Responder",
}
COMMON = "the of and to in is that it for on with der die und von zu das le la les des et que el los de en un".split()
SYLLABLES = "an ber ca den el for gra hin is jo ka lor mi na ou pre qua re sen ti ul ver wo xi yn zé ür ñe ça".split()


class SamplePage:
    """A page under construction: its markup, and a label for every block."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.parts: list[str] = []
        self.labels: list[int] = []

    def chance(self, p: float) -> bool:
        return self.rng.random() < p

    def prose(self, n: int) -> str:
        words = [self.rng.choice(COMMON) if self.chance(0.35) else
                 "".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(n)]
        for i in range(0, n, self.rng.randint(5, 18)):
            words[i] = words[i].capitalize()
            words[i - 1] += self.rng.choice([".", ".", ".", ",", "?", " &amp;", "!"])
        return " ".join(words)

    def phrase(self, part: str) -> str:
        return self.rng.choice(PHRASES[part].split("|"))

    def block(self, tag: str, text: str, label: int) -> None:
        if self.chance(0.1):
            inline = self.rng.choice(["b", "em", "span", "strong"])
            text = f"<{inline}>{text}" + self.rng.choice([f"</{inline}>", "<br>"])
        self.parts.append(f"<{tag}>{text}" + ("" if tag in ("p", "li") and self.chance(0.15) else f"</{tag}>"))
        self.labels.append(label)

    def inside(self, part: str, fill, telling: float = 1.0) -> None:
        """An element of the given part around what ``fill`` adds; with chance
        ``1 - telling`` neither its tag nor its names say what it is."""
        told = self.chance(telling)
        tag = self.rng.choice(TAGS[part]) if told and self.chance(0.5) else "div"
        names = self.rng.choices(NAMES["frame"].split(), k=self.rng.choice([0, 0, 1]))
        if told and (tag in ("div", "section", "ol", "ul") or self.chance(0.5)):
            names.append(self.rng.choice(NAMES[part].split()))
        if self.chance(0.1):
            names.append("".join(self.rng.choices(SYLLABLES, k=2)))
        self.rng.shuffle(names)
        kind = "id" if self.chance(0.2) else "class"
        self.parts.append(f'<{tag} {kind}="{" ".join(names)}">' if names else f"<{tag}>")
        fill()
        self.parts.append(f"</{tag}>")

    def links(self, part: str) -> None:
        listed = self.chance(0.7)
        self.parts.append("<ul>" if listed else "")
        for _ in range(self.rng.randint(2, 9)):
            text = self.phrase(part) if self.chance(0.4) else self.prose(self.rng.randint(1, 3))
            self.block("li" if listed else "p", f'<a href="/{self.rng.random()}">{text}</a>', 0)
        self.parts.append("</ul>" if listed else "")

    def remarks(self, part: str) -> None:
        if self.chance(0.15):
            self.parts.append(self.prose(self.rng.randint(2, 20)))
            self.labels.append(0)
        for _ in range(self.rng.choice([1, 1, 1, 2, 3, 8 if part == "comments" else 2])):
            text = self.phrase(part) if self.chance(0.5) else self.prose(self.rng.randint(2, 40))
            if part == "comments" and self.chance(0.4):
                self.inside("article", lambda: self.block("p", text, 0), 0.5)
            else:
                self.block(self.rng.choice(["p", "p", "div", "h3", "li"]), text, 0)

    def aside(self, part: str) -> None:
        """A part that isn't main text; prose always stands in an element that tells its part."""
        def line() -> None:
            self.parts.append(self.phrase(part) if self.chance(0.3) else self.prose(self.rng.randint(2, 30)))
            self.labels.append(0)

        if part in ("menu", "share") or (part in ("sidebar", "footer", "header") and self.chance(0.5)):
            self.inside(part, lambda: self.links(part), 0.85)
        elif self.chance(0.3):
            self.inside(part, line)
        else:
            self.inside(part, lambda: self.remarks(part))

    def article(self) -> None:
        rng = self.rng
        title = lambda: self.block("h1", self.prose(rng.randint(2, 12)), 1)
        if self.chance(0.75):
            self.inside("header", title) if self.chance(0.15) else title()
        long = self.chance(0.05)
        for _ in range(rng.randint(100, 250) if long else rng.choice([1, 2, 3, 5, 8, 13, 21])):
            kind = rng.random()
            if kind < 0.75:
                self.block("p", self.prose(rng.choice([1, 1, 2, 3, 5, 15, 40, 80, 120])), 1)
            elif kind < 0.82:
                self.block(rng.choice(["h2", "h3", "blockquote", "pre", "div", "figcaption"]),
                           self.prose(rng.randint(1, 25)), 1)
            elif kind < 0.87:
                row, cell = rng.choice([("ul", "li"), ("ol", "li"), ("tr", "td"), ("dl", "dd")])
                self.parts.append(f"<{row}>")
                for _ in range(rng.randint(1, 5)):
                    self.block(cell, self.prose(rng.randint(1, 15)), 1)
                self.parts.append(f"</{row}>")
            elif kind < 0.9:
                self.block("p", f'<a href="#">{self.prose(rng.randint(1, 6))}</a> {self.prose(rng.randint(3, 20))}', 1)
            elif not long or self.chance(0.1):
                self.aside(rng.choice(["advert", "sidebar", "share", "notice", "form"]))

    def framed(self, fill, depth: int) -> None:
        if depth:
            self.inside("frame", lambda: self.framed(fill, depth - 1), 0.7)
        else:
            fill()

    def body(self) -> None:
        before = [p for p in ("header", "menu", "notice", "advert", "form", "menu", "sidebar") if self.chance(0.4)]
        after = [p for p in ("share", "comments", "sidebar", "advert", "menu", "notice", "form") if self.chance(0.35)]
        self.rng.shuffle(before)
        for part in before:
            self.aside(part)

        def middle() -> None:
            self.inside("article", self.article, 0.93)
            for part in after[:len(after) // 2]:
                self.aside(part)

        self.framed(middle, self.rng.choice([0, 0, 1, 2, 3]))
        for part in after[len(after) // 2:] + ["footer"] * self.chance(0.85):
            self.aside(part)


def sample_page(seed: int) -> tuple[list[Block], list[int]]:
    """The blocks of a made-up page, and 1 for each that is main text, else 0."""
    page = SamplePage(seed)
    page.body()
    blocks = page_blocks("<html><body>" + "\n".join(page.parts))
    return blocks, page.labels
