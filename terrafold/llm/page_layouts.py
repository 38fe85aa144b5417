"""Generate labelled training pages for the block labeller by filling random HTML layouts with corpus words.

Crawled pages are unlabelled, and those with semantic markup cover only a few layouts. Synthetic pages add the
variation found on real sites: semantic tags; descriptive, misleading or missing class names; nesting; text content;
and boilerplate inside the article.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Callable, Sequence

from terrafold.llm.html_blocks import ROLES, BOILERPLATE_PHRASES, Block, split_blocks

# A private-use character that carries the main-text label through the parser.
_LABEL_MARKER = chr(0xE000)
# Fallback vocabulary for when the corpus has no words.
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()
# Roles that sites also use in the class names of article wrappers, e.g. "sidebar-left" or "comments-open".
_BOILERPLATE_ROLES = (
    "menu",
    "sidebar",
    "sidebar",
    "comments",
    "advert",
    "notice",
    "footer",
    "extras",
)


def generate_synthetic_page(
    words: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page and return its blocks and their labels (True for main text)."""
    blocks = split_blocks(_PageGenerator(words or _FILLER_WORDS, rng).page())
    labels = [_LABEL_MARKER in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_LABEL_MARKER, "") or _LABEL_MARKER
    return blocks, labels


class _PageGenerator:
    """Generate one HTML page with randomly sampled style parameters."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._rng = words, rng
        # Probabilities that a section uses a semantic tag and, failing that, a descriptive class name.
        self._tagged = rng.choice([0.0, 0.0, 0.5, 1.0])
        self._named = rng.choice([0.0, 0.0, 0.7, 1.0, 1.0, 1.0])
        # Boilerplate inside an article, or next to an unwrapped one, is only identifiable if all sections are marked.
        self._all_marked = self._named == 1
        self._box = "td" if not self._tagged and self._chance(0.25) else "div"
        self._paragraph = rng.choice(["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br>"])
        self._longest = rng.choice(
            [8, 40, 120, 120] if self._all_marked else [25, 60, 120, 200]
        )
        self._variety = rng.choice([0.0, 0.2, 0.5])
        self._busy = rng.choice([0.0, 0.3, 1.0, 1.0])

    def page(self) -> str:
        if self._chance(0.11):
            return self._rng.choice(
                [self._prose, self._passage, self._article_body, self._flat, self._flat]
            )()
        before = self._clutter((0.15, self._menu), (0.25, self._advert))
        after = self._clutter(
            (0.15, self._form),
            (0.2, self._teasers),
            (0.5, self._comments),
            (0.2, self._sidebar),
        )
        centre = "".join(
            [
                *before,
                self._maybe(0.96, self._article),
                *self._rng.sample(after, len(after)),
            ]
        )
        columns = [self._part("main", centre) if self._chance(0.5) else centre]
        columns += self._clutter(
            (0.5, self._sidebar), (0.2, self._menu), (0.3, self._blurb)
        )
        top = [
            self._maybe(0.7, self._menu),
            *self._clutter((0.7, self._header), (0.25, self._notice)),
        ]
        bottom = [
            self._maybe(0.85, self._footer),
            *self._clutter((0.2, self._notice), (0.15, self._advert)),
        ]
        body = "".join(
            part
            for parts in (top, columns, bottom)
            for part in self._rng.sample(parts, len(parts))
        )
        if self._chance(0.8):
            # Merge adjacent tables into the cells and rows of a single table.
            body = re.sub(
                "</tr></table><table><tr>",
                lambda _: self._rng.choice(["", "</tr><tr>"]),
                body,
            )
        body = self._misnamed(body)
        wrapper = self._rng.choice(
            ["{}"] * 12
            + ["<div>{}</div>"] * 6
            + ['<div class="content sidebar">{}</div>']
        )
        return wrapper.format(f"<form>{body}</form>" if self._chance(0.04) else body)

    def _clutter(self, *parts: tuple[float, Callable[[], str]]) -> list[str]:
        """Render each part with its given probability, scaled by the page's boilerplate density."""
        return [
            self._maybe(probability * self._busy, render)
            for probability, render in parts
        ]

    def _flat(self) -> str:
        """Render a page without containers, where only links and stock phrases identify the boilerplate."""
        top = self._maybe(0.25, lambda: self._labelled("notice")) + self._maybe(
            0.8, lambda: self._links(3)
        )
        bottom = self._maybe(0.3, lambda: self._links(3)) + self._maybe(
            0.8, lambda: self._labelled("footer")
        )
        return f"{top}<h1>{_LABEL_MARKER}{self._text(10)}</h1>{self._article_body()}<hr>{bottom}"

    def _article(self) -> str:
        title = self._maybe(0.8 if self._all_marked else 0.95, self._title)
        if self._all_marked and self._chance(0.25):
            title = self._part(
                "header",
                title + self._maybe(0.5, self._extras),
                self._rng.choice(["", "entry"]),
            )
        elif self._chance(0.1):
            title = self._tag(
                "div",
                title
                + self._maybe(
                    0.5 * self._all_marked, lambda: f"<p>{self._prose()}</p>"
                ),
            )
        body = (
            self._part("main", self._article_body(), tagged=0.0)
            if self._chance(0.35)
            else self._article_body()
        )
        if self._all_marked and self._chance(0.15):
            body = self._part("article", body)
        boilerplate = (
            (self._extras, self._footer, self._comments, self._teasers)
            if self._all_marked
            else ()
        )
        content = (
            title + body + "".join(self._maybe(0.2, render) for render in boilerplate)
        )
        if self._chance(0.15):
            unwrapped = self._all_marked and self._chance(0.3)
            return (
                content
                if unwrapped
                else self._tag(
                    self._rng.choice(["div", "section"]), self._misnamed(content)
                )
            )
        role = self._rng.choice(["article", "article", "main"])
        tail = self._maybe(
            0.12 * self._all_marked,
            lambda: self._advert() + self._part(role, self._article_body()),
        )
        return self._part(role, self._misnamed(content)) + tail

    def _title(self) -> str:
        text = _LABEL_MARKER + self._text(10)
        return self._tag(
            self._rng.choice(["h1"] * 4 + ["h2"]),
            self._tag("a", text) if self._chance(0.08) else text,
        )

    def _article_body(self) -> str:
        ambiguous = (
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
            self._extras,
        )
        obvious = (
            self._menu,
            self._hidden,
            lambda: self._labelled(self._rng.choice(["advert", "advert", "extras"])),
        )
        boilerplate = (*ambiguous, *obvious) if self._all_marked else obvious
        rate = self._rng.choice([0.0, 0.1, 0.3])

        def render_passages(max_count: int) -> str:
            return self._some(
                max_count,
                lambda: self._passage()
                + self._maybe(rate, self._rng.choice(boilerplate)),
            )

        section_tag = self._rng.choice(["div", "section"])
        if self._chance(0.2):
            return self._some(16, lambda: self._tag(section_tag, render_passages(5)))
        return render_passages(self._rng.choice([6, 14, 14, 50]))

    def _misnamed(self, inner: str) -> str:
        """Occasionally wrap HTML containing the headline in a div with a misleading boilerplate class name."""
        if f"<h1>{_LABEL_MARKER}" not in inner or not self._chance(0.12):
            return inner
        class_name = self._rng.choice(
            ROLES[self._rng.choice(_BOILERPLATE_ROLES)][1].split()
        )
        return f'<div class="{self._rng.choice(["", "post", "content"])} {class_name}-left">{inner}</div>'

    def _passage(self) -> str:
        def render(tag: str, max_words: int) -> str:
            return self._tag(tag, _LABEL_MARKER + self._text(max_words))

        if self._chance(0.03):
            # A credit or licence line inside an article counts as main text.
            return self._paragraph.format(
                f"{_LABEL_MARKER}{self._phrase('footer')} {self._maybe(0.5, lambda: self._text(8))}."
            )
        if not self._chance(self._variety):
            return self._paragraph.format(self._prose())
        renderers = (
            lambda: render("h2", 8) + self._paragraph.format(self._prose()),
            lambda: self._tag("ul", self._some(5, lambda: render("li", 20))),
            lambda: self._tag(
                "table",
                self._some(
                    3, lambda: self._tag("tr", render("td", 4) + render("td", 8))
                ),
            ),
            lambda: self._tag(
                "blockquote", self._prose() if self._chance(0.5) else render("p", 40)
            ),
            lambda: self._tag("figure", render("figcaption", 12)),
            lambda: self._tag(
                self._rng.choice(["section", "div"]),
                self._some(4, lambda: f"<p>{self._prose()}</p>"),
            ),
            self._prose,
        )
        return self._rng.choice(renderers)()

    def _prose(self) -> str:
        links = self._maybe(
            0.2, lambda: self._some(3, lambda: f" {self._link(5)} {self._text(12)}")
        )
        max_words = 4 if self._chance(0.1) else self._longest
        # Main text can also contain boilerplate phrases, e.g. about newsletters or copyright.
        role = self._rng.choice(list(BOILERPLATE_PHRASES))
        opening = self._maybe(0.02, lambda: f"{self._phrase(role)} {self._text(60)} ")
        mention = self._maybe(0.08, lambda: f" {self._phrase(role)} {self._text(20)}")
        return f"{_LABEL_MARKER}{opening}{self._text(max_words)}{mention}{links}{self._rng.choice(['.', '.', '.', ''])} "

    def _menu(self) -> str:
        return self._part(
            "menu", self._maybe(0.15, lambda: self._line(3)) + self._links(3)
        )

    def _header(self) -> str:
        name = self._link(4) if self._chance(0.5) else self._text(4)
        name = self._rng.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", "{} "]
        ).format(name)
        return self._part(
            "header",
            name
            + self._maybe(0.4, lambda: self._line(20))
            + self._maybe(0.4, self._menu),
        )

    def _footer(self) -> str:
        short_text = (
            f"{self._phrase('footer')} {self._text(12)}"
            if self._chance(0.6)
            else self._text(20)
        )
        lines = (
            self._some(2, lambda: self._line(30, "footer"))
            if self._chance(self._busy)
            else short_text
        )
        return self._part("footer", self._maybe(0.35, lambda: self._links(3)) + lines)

    def _sidebar(self) -> str:
        def render_widget() -> str:
            heading = self._maybe(0.7, lambda: self._tag("h3", self._text(4)))
            inner = heading + (
                self._links(10)
                if self._chance(0.6)
                else self._some(3, lambda: self._line(60))
            )
            return self._part("article", inner) if self._chance(0.15) else inner

        return self._part("sidebar", self._some(3, render_widget))

    def _blurb(self) -> str:
        return self._part(
            self._rng.choice(["sidebar", "advert"]),
            self._text(50) + self._rng.choice([".", ""]),
        )

    def _teasers(self) -> str:
        card = self._rng.choice(["article", "article", "div", "li"])
        heading = self._rng.choice(["h2", "h3", "h3"])
        cards = self._some(
            8,
            lambda: self._tag(
                card, self._tag(heading, self._link(8)) + self._line(40, "sidebar")
            ),
        )
        inner = self._maybe(0.6, lambda: self._tag("h3", self._text(3))) + cards
        return (
            self._part("sidebar", inner)
            if self._chance(0.4)
            else self._tag("div", inner)
        )

    def _notice(self) -> str:
        button = self._maybe(0.5, lambda: self._tag("button", self._text(2)))
        return self._part("notice", self._line(40, "notice") + button)

    def _advert(self) -> str:
        inner = (
            self._link(15)
            if self._chance(0.3)
            else self._some(2, lambda: self._line(40, "advert"))
        )
        return self._part("advert", inner)

    def _labelled(self, role: str) -> str:
        """Render boilerplate that is identifiable only by its opening phrase."""
        text = self._phrase(role) + self._maybe(0.75, lambda: f" {self._text(24)}")
        return self._tag(
            self._rng.choice(["div", "div", "p"]), text + self._rng.choice(["", "."])
        )

    def _form(self) -> str:
        fields = self._tag("label", self._text(4)) + self._tag("button", self._text(2))
        inner = self._maybe(0.6, lambda: self._line(30, "form")) + fields
        return (
            self._tag("form", inner) if self._chance(0.6) else self._part("form", inner)
        )

    def _extras(self) -> str:
        return self._part(
            "extras", self._links(2) if self._chance(0.5) else self._line(8, "extras")
        )

    def _hidden(self) -> str:
        return f"<div hidden>{self._line(60)}</div>"

    def _comments(self) -> str:
        tag = self._rng.choice(
            [
                "li",
                "div",
                "div",
                "p",
                "article" if self._tagged and self._all_marked else "div",
            ]
        )
        has_class = self._chance(0.6 * self._named)
        wrapped = self._chance(0.3 * self._all_marked)
        byline = self._rng.choice(
            ["", "{}", "<div>{}</div>", "<div><a>{}</a></div>", "<div>{} says:</div>"]
        )
        reply = self._rng.choice(["", "", "<a>Reply</a>"])

        def render_comment() -> str:
            text = (
                self._text(80) if tag == "p" else self._some(2, lambda: self._line(80))
            )
            inner = (
                byline.format(self._text(3))
                + (self._part("main", text, tagged=0.0) if wrapped else text)
                + reply
            )
            inner = text if tag == "p" else inner
            return (
                f'<{tag} class="comment">{inner}</{tag}>'
                if has_class
                else self._tag(tag, inner)
            )

        if has_class and self._chance(0.2):
            return self._some(6, render_comment)
        thread = self._some(self._rng.choice([6, 6, 6, 30]), render_comment)
        heading = self._tag(
            "h3", self._phrase("comments") if self._chance(0.5) else self._text(3)
        )
        return self._part("comments", self._maybe(0.6, lambda: heading) + thread)

    def _part(
        self, role: str, inner: str, prefix: str = "", tagged: float | None = None
    ) -> str:
        tags, class_names = (words.split() for words in ROLES[role])
        if tags and self._chance(self._tagged if tagged is None else tagged):
            return f'<{tags[0]} class="{prefix}">{inner}</{tags[0]}>'
        suffix = self._rng.choice([""] * 6 + ["box", "content"])
        class_name = (
            f"{prefix}-{self._rng.choice(class_names)}-{suffix}"
            if self._chance(self._named)
            else ""
        )
        tag = self._rng.choice(
            [self._box] * 4 + ["section" if "<" in inner or not class_name else "p"]
        )
        element = f'<{tag} class="{class_name}">{inner}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _links(self, max_words: int) -> str:
        if self._chance(0.35):
            return self._some(
                7, lambda: self._link(max_words) + self._rng.choice([" ", " | "])
            )
        return self._tag(
            "ul", self._some(8, lambda: self._tag("li", self._link(max_words)))
        )

    def _link(self, max_words: int) -> str:
        return self._tag("a", self._text(max_words))

    def _line(self, max_words: int, role: str | None = None) -> str:
        text = self._text(max_words)
        if role and self._chance(0.4):
            text = " ".join(self._rng.sample([self._phrase(role), text], 2))
        text += self._rng.choice([". ", " "])
        return self._rng.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(text)

    def _phrase(self, role: str) -> str:
        return self._rng.choice(BOILERPLATE_PHRASES[role].split("|")).capitalize()

    def _text(self, max_words: int) -> str:
        start = self._rng.randrange(len(self._words))
        words = (
            self._words[(start + n) % len(self._words)]
            for n in range(self._rng.randint(1, max_words))
        )
        return html.escape(" ".join(words))

    def _some(self, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render()
            for _ in range(self._rng.randint(1, self._rng.randint(1, max_count)))
        )

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    @staticmethod
    def _tag(tag: str, inner: str) -> str:
        return f"<{tag}>{inner}</{tag}>"
