"""Split a web page into text blocks and extract tag path, layout and word features for each block."""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrafold.llm import batches
from terrafold.llm.batches import TokenizedTexts

# Semantic roles of an element, each mapped to the tags and the class, id or role keywords that indicate it.
ROLES = {
    "article": ("article", "article post entry story"),
    "main": ("main", "main content body text prose"),
    "menu": (
        "nav menu",
        "nav navbar navi navigation menu breadcrumb crumb pagination pager toolbar skip",
    ),
    "header": ("header", "header hdr masthead topbar banner logo"),
    "footer": (
        "footer",
        "footer ftr foot copyright legal contentinfo colophon imprint",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget complementary related recommended popular trending rail teaser",
    ),
    "notice": (
        "dialog",
        "cookie consent gdpr notice notification alert modal popup overlay dialog disclaimer paywall",
    ),
    "advert": (
        "",
        "ad adv advert adsbygoogle adslot adbox adunit sponsor promo werbung anzeige publicite publicidad",
    ),
    "form": (
        "form button label select",
        "form newsletter subscribe subscription signup login search",
    ),
    "comments": (
        "",
        "comment cmt reply replies respond response discussion disqus feedback kommentar comentario",
    ),
    "extras": ("", "share sharing social tags byline meta"),
    "hidden": ("head svg object canvas audio video", "hidden"),
}
# Tags that start a block, grouped into families that the model treats as equivalent.
TAG_FAMILIES = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6 hgroup summary",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
    "blockquote pre",
    "figure figcaption",
    "div center details address",
    "section",
    "fieldset legend option optgroup",
)
# Common boilerplate phrases for each role in English, German, French and Spanish, separated by pipes.
BOILERPLATE_PHRASES = {
    "footer": "©|copyright|all rights reserved|privacy policy|terms of use|powered by|impressum"
    "|alle rechte vorbehalten|tous droits réservés|mentions légales|todos los derechos reservados|aviso legal",
    "notice": "we use cookies|this site uses cookies|this website uses cookies|accept cookies|please enable javascript"
    "|wir verwenden cookies|nous utilisons des cookies|utilizamos cookies",
    "advert": "advertisement|sponsored|promoted|anzeige|werbung|publicité|publicidad",
    "form": "subscribe|newsletter|sign up|sign in|log in|anmelden|abonnez-vous|suscríbete",
    "comments": "comments|reply|says:|wrote:|kommentare|antworten|commentaires|répondre|comentarios|responder",
    "sidebar": "read more|related|most read|you may also like|weiterlesen|lire la suite|leer más",
    "extras": "share this|posted by|follow us|filed under|teilen|partager|compartir",
}
WORD_BITS = 4
PROSE_CHARS = 80
SENTENCE_ENDS = ".!?。"

ROLE_BITS = {role: 1 << bit for bit, role in enumerate(ROLES)}
CONTENT_MASK = ROLE_BITS["article"] | ROLE_BITS["main"]
BOILERPLATE_MASK = sum(ROLE_BITS.values()) - CONTENT_MASK
_PATH_BITS = len(ROLES) + len(TAG_FAMILIES)
_NUM_LAYOUT_FEATURES = 24
NUM_FEATURES = (
    3 * _PATH_BITS
    + _NUM_LAYOUT_FEATURES
    + 2 * len(BOILERPLATE_PHRASES)
    + (1 << WORD_BITS)
)

_TAG_BITS = {
    tag: 1 << bit
    for bit, tags in enumerate(TAG_FAMILIES, len(ROLES))
    for tag in tags.split()
}
_TAG_BITS |= {
    tag: ROLE_BITS[role] for role, (tags, _) in ROLES.items() for tag in tags.split()
}
_NAME_BITS = {
    word: ROLE_BITS[role]
    for role, (_, words) in ROLES.items()
    for word in words.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The elements that each start tag implicitly closes. Any block-level tag also closes an open <p> or <head>.
_IMPLIED_END_TAGS = dict(
    li="li",
    dt="dt dd",
    dd="dt dd",
    td="td th",
    th="td th",
    tr="td th tr",
    option="option",
)

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Keywords that also match inside compound names, such as "topnav" or "cookiebar".
_COMPOUND_NAME_RE = re.compile(
    "^nav|nav$|menu|header|footer|sidebar|cookie|advert|sponsor|^promo|comment(?!ary)|kommentar"
)
_PHRASE_PREFIX_PATTERNS = ("^[[:punct:][:digit:] ]*", "(?:^|[^a-zà-ÿ])")
_MODIFIER_RE = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, with bitmasks for its `own` tag and roles, its full `path` and the nearest roles.

    Among the element and its ancestors, `clutter` is the innermost with a boilerplate role, and `article` is the
    outermost with the article role.
    """

    tag: str
    parent: Element | None = None
    own: int = 0
    path: int = 0
    landmark: int = 0
    depth: int = 0
    clutter: Element | None = None
    article: Element | None = None
    first_char: int = 0
    end_char: int = 0

    def holds(self, offset: int) -> bool:
        """Return whether a character offset in the page's text falls within this element."""
        return self.first_char <= offset < self.end_char


@dataclass(slots=True)
class Block:
    """Text between block-level tags. `common_depth` is the depth of its common ancestor with the previous block."""

    text: str
    element: Element
    link_share: float
    common_depth: int

    @property
    def is_prose(self) -> bool:
        """Whether the block is a sentence or a long line, and not mostly link text."""
        return self.link_share < 0.5 and (
            len(self.text) >= PROSE_CHARS or self.text[-1] in SENTENCE_ENDS
        )


def split_blocks(page: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with HTML entities decoded and whitespace collapsed.

    Comments, scripts, styles and other non-rendered text are skipped. Like a browser, the parser tolerates
    malformed markup: missing end tags are inferred and unmatched ones are ignored.
    """
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_RE.finditer(page):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        position = markup.end()
    parser.text(page[position:])
    return parser.finish()


def featurise_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return `NUM_FEATURES` features per block: tag path, layout, boilerplate phrases and a hashed bag of words."""
    blocks = [block for page in pages for block in page]
    masks = np.array(
        [(b.element.path, b.element.landmark, b.element.own) for b in blocks], np.int32
    ).reshape(-1, 3, 1)
    paths = (masks >> np.arange(_PATH_BITS, dtype=np.int32) & 1).reshape(
        len(blocks), 3 * _PATH_BITS
    )
    layout = np.array(
        [row for page in pages for row in _layout_features(page)]
    ).reshape(-1, _NUM_LAYOUT_FEATURES)

    texts = pa.array([block.text for block in blocks], pa.large_string())
    tokens = TokenizedTexts.of(texts)
    flat_indices = (
        tokens.owners << WORD_BITS
        | batches.buckets(batches.string_hashes(tokens.vocabulary), WORD_BITS)[
            tokens.ids
        ]
    )
    term_counts = np.bincount(flat_indices, minlength=len(blocks) << WORD_BITS).reshape(
        -1, 1 << WORD_BITS
    )
    return np.hstack(
        [
            paths,
            layout,
            match_boilerplate_phrases(texts),
            term_counts / (tokens.counts[:, None] + 4),
        ],
        dtype=np.float32,
    )


def match_boilerplate_phrases(texts: pa.Array) -> np.ndarray:
    """Return per-role flags for each text: first whether it starts with a phrase, then whether it contains one."""
    matches = np.zeros((len(texts), 2 * len(BOILERPLATE_PHRASES)), bool)
    # Few texts contain any phrase, so prefilter with one combined regex before running the per-role searches.
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(
            texts, "|".join(BOILERPLATE_PHRASES.values()), ignore_case=True
        )
    )
    if len(candidate_indices):
        candidates = texts.take(candidate_indices)
        for column, (prefix, phrases) in enumerate(
            product(_PHRASE_PREFIX_PATTERNS, BOILERPLATE_PHRASES.values())
        ):
            matches[candidate_indices, column] = pc.match_substring_regex(
                candidates, f"(?i){prefix}(?:{phrases})(?:$|[^a-zà-ÿ])"
            )
    return matches


def find_headline(page: Sequence[Block]) -> Element | None:
    """Return the most likely article headline, preferring non-boilerplate, then <h1>, then non-link headings.

    A heading outside marked content with no prose below it is assumed to be the site name and skipped. Ties go to
    the last <h1>, because the site name comes first, or otherwise to the first heading.
    """
    offsets = accumulate((len(block.text) for block in page), initial=0)
    prose_offsets = [offset for offset, block in zip(offsets, page) if block.is_prose]

    def is_content_heading(heading: Element) -> bool:
        start, end = (
            bisect_left(prose_offsets, element.end_char)
            for element in (heading, _find_heading_container(heading))
        )
        return start < end or bool(heading.path & CONTENT_MASK)

    def ranking_key(block: Block) -> tuple:
        element = block.element
        is_h1 = block.element.tag == "h1"
        in_article_header = (
            element.article is not None
            and element.landmark & BOILERPLATE_MASK == ROLE_BITS["header"]
        )
        outside_boilerplate = (
            in_article_header
            or bool(element.landmark & CONTENT_MASK)
            or not element.path & BOILERPLATE_MASK
        )
        return (
            outside_boilerplate,
            is_h1,
            block.link_share < 0.5,
            element.first_char if is_h1 else -element.first_char,
        )

    headings = [
        block
        for block in page
        if block.element.tag in ("h1", "h2") and is_content_heading(block.element)
    ]
    return max(headings, key=ranking_key).element if headings else None


def _layout_features(page: Sequence[Block]) -> list[tuple]:
    """Compute each block's size, link density, position, relation to the headline and ancestors' text fractions."""
    if not page:
        return []
    total_chars = sum(len(block.text) for block in page)
    non_link_chars = Counter()
    for block in page:
        non_link_chars[block.element.parent or block.element] += len(block.text) * (
            1 - block.link_share
        )
    main_container = max(non_link_chars, key=non_link_chars.get)
    heading = find_headline(page)
    heading_container = _find_heading_container(heading)
    heading_start = heading.first_char if heading else -1
    # A container that starts with a linked heading is a teaser for another page.
    teasers = {
        block.element.parent
        for block in page
        if block.link_share > 0.9 and _is_leading_subheading(block.element)
    }

    def contains(element: Element | None, offset: int) -> bool:
        return element is not None and element.holds(offset)

    def excludes_headline(element: Element | None) -> bool:
        return element is not None and not element.holds(heading_start)

    def text_fraction(element: Element | None) -> float:
        return (element.end_char - element.first_char) / total_chars if element else 0.0

    has_headline_section = 0 < text_fraction(heading_container) < 1
    has_article = any(block.element.article for block in page)
    page_flags = (
        bool(heading),
        bool(heading) and heading.tag == "h1",
        has_headline_section,
        has_article,
    )
    rows, offset, previous_depth = [], 0, 0
    for block in page:
        element = block.element
        text_stats = (
            math.log(min(len(block.text), 3000)) / 4 - 1,
            block.link_share,
            block.text[-1] in SENTENCE_ENDS,
        )
        fractions = (
            text_fraction(element),
            text_fraction(element.parent or element),
            text_fraction(element.clutter),
            text_fraction(element.article),
        )
        position = (
            contains(main_container, offset),
            element.parent is main_container,
            contains(heading_container, offset),
        )
        headline_flags = (
            offset < heading_start,
            contains(element.clutter, heading_start),
            excludes_headline(element.clutter),
            excludes_headline(element.article),
        )
        depth_changes = (
            min(previous_depth - block.common_depth, 4) / 2,
            min(element.depth - block.common_depth, 4) / 2,
        )
        under_headline = (
            has_headline_section
            and contains(heading_container, offset)
            and offset >= heading_start
            and not excludes_headline(element.clutter)
        )
        competing_fraction = (
            0.0
            if contains(heading_container, offset)
            else text_fraction(heading_container)
        )
        containers = (element, element.parent)
        context = (
            under_headline,
            competing_fraction,
            bool(heading_container) and heading_container in containers,
            not teasers.isdisjoint(containers),
        )
        rows.append(
            (
                *text_stats,
                *fractions,
                *position,
                *headline_flags,
                *depth_changes,
                *context,
                *page_flags,
            )
        )
        offset, previous_depth = offset + len(block.text), element.depth
    return rows


def _find_heading_container(heading: Element | None) -> Element | None:
    """Return the nearest ancestor that extends past the heading and is not a header, or else the root."""
    container = heading
    while (
        container
        and container.parent
        and (
            container.end_char == heading.end_char
            or container.own & ROLE_BITS["header"]
        )
    ):
        container = container.parent
    return container


def _is_leading_subheading(element: Element) -> bool:
    return (
        element.tag in ("h2", "h3", "h4", "h5")
        and element.first_char == element.parent.first_char
    )


@lru_cache(maxsize=4096)
def _roles_from_attributes(attributes: str) -> int:
    bits = 0
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            for word in map(
                str.lower,
                re.findall("[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_RE.sub("", value)),
            ):
                for variant in (
                    word,
                    word.removesuffix("s"),
                    *_COMPOUND_NAME_RE.findall(word),
                ):
                    bits |= _NAME_BITS.get(variant, 0)
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display:\s*none|visibility:\s*hidden", value)
        ):
            bits |= ROLE_BITS["hidden"]
    return bits


class _BlockParser:
    """Tracks the stack of open elements and ends a block whenever a block-level element opens or closes."""

    def __init__(self):
        self._element = Element("")
        # Stack of open tags, each paired with its element if it is block-level.
        self._open: list[tuple[str, Element | None]] = []
        self._open_counts: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._pieces: list[str] = []
        self._link_chars = self._chars = self._common_depth = 0

    def text(self, raw: str) -> None:
        # A numeric entity with thousands of digits is invalid and exceeds Python's integer conversion limit.
        self._pieces.append(
            html.unescape(re.sub(r"&#\d{64,};?", "&#0;", raw)) if "&" in raw else raw
        )
        if self._open_counts["a"]:
            self._link_chars += len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "hr":
            self._end_block()
        elif tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            self._pieces.append(" " if tag == "br" else "")
        elif tag in ("html", "body"):
            self.close("head")
        elif tag in _TAG_BITS:
            if tag not in ("button", "label", "select", "svg"):
                tags_to_close = ("p", "head", *_IMPLIED_END_TAGS.get(tag, "").split())
                while self._element.tag in tags_to_close:
                    self.close(self._element.tag)
            self._push(tag, _TAG_BITS[tag] | self._roles(attributes))
        else:
            if tag == "a":
                self.close(tag)
            self._push(tag, self._roles(attributes) & BOILERPLATE_MASK)

    def close(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def finish(self) -> list[Block]:
        while self._open:
            self._pop()
        self._end_block()
        self._element.end_char = self._chars
        return self._blocks

    @staticmethod
    def _roles(attributes: str) -> int:
        # Bypass the cache for long attributes, such as inline images, to limit its memory use.
        return (
            _roles_from_attributes
            if len(attributes) < 256
            else _roles_from_attributes.__wrapped__
        )(attributes)

    def _push(self, tag: str, bits: int) -> None:
        if bits:
            self._end_block()
            parent = self._element
            landmark = bits & (CONTENT_MASK | BOILERPLATE_MASK) or parent.landmark
            self._element = Element(
                tag, parent, bits, parent.path | bits, landmark, parent.depth + 1
            )
            self._element.clutter = (
                self._element if bits & BOILERPLATE_MASK else parent.clutter
            )
            self._element.article = parent.article or (
                self._element if bits & ROLE_BITS["article"] else None
            )
            self._element.first_char = self._chars
        self._open.append((tag, self._element if bits else None))
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        tag, element = self._open.pop()
        self._open_counts[tag] -= 1
        if element:
            self._end_block()
            element.end_char, self._element = self._chars, element.parent
            self._common_depth = min(self._common_depth, self._element.depth)
        return tag

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self._blocks.append(
                Block(
                    text,
                    self._element,
                    min(self._link_chars / len(text), 1.0),
                    self._common_depth,
                )
            )
            self._chars, self._common_depth = (
                self._chars + len(text),
                self._element.depth,
            )
        self._pieces, self._link_chars = [], 0
