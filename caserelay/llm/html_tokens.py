"""Tokenization of HTML pages into text runs and tags."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Elements grouped by their role in a page, following the HTML standard.
VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
INLINE_TAGS = {
    *"a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt"
    " ruby s samp small source span strike strong sub sup time tt u var wbr".split()
}
TEXT_BLOCK_TAGS = {
    *"blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
}
TABLE_TAGS = {*"caption hr table tbody td tfoot th thead tr".split()}
NON_TEXT_TAGS = {
    *"audio canvas iframe noscript object script style svg template title video".split()
}
BOILERPLATE_TAGS = {
    *"aside button dialog footer form header menu nav select textarea".split()
}
NEVER_BOILERPLATE_TAGS = {"html", "body", "main", "h1"}

# The open elements that each start tag implicitly closes when their end tag is missing.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = {
    *"ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog footer header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
}
# Names such as "has-sidebar" describe the surrounding layout, not the element itself.
LAYOUT_KEYWORDS = {"has", "no", "with", "without"}
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")

# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# OUTER_WORD is text before the page's headline or after the container with most of its prose.
WORD, LINK_WORD, OUTER_WORD, FURNITURE_TAG = (
    "#word",
    "#link word",
    "#outer word",
    "#furniture",
)


class Token(NamedTuple):
    """A tag, or a text run whose ``kind`` is ``WORD``, ``LINK_WORD`` or ``OUTER_WORD``."""

    kind: str
    text: str | None = None
    count: int = 1
    in_article: bool | None = None  # None if the page has no article markup

    def ends_block(self) -> bool:
        """Return whether this token causes a line break in the surrounding text."""
        return self.text is None and self.kind not in INLINE_TAGS


class _Element(NamedTuple):
    first: int
    end: int
    tag: str


class _Container(NamedTuple):
    first: int
    family: tuple  # (parent, tag, class), shared by sibling sections of the same text


def tokenize(html: str | None) -> list[Token]:
    """Tokenize a page, tolerating malformed markup.

    Scripts, styles and hidden elements produce no tokens. Boilerplate elements such as menus,
    adverts and comments are collapsed to a single tag, unless they wrap the page's content.
    """
    parser = _TokenParser()
    parser.feed(LONG_CHAR_REF_PATTERN.sub(r"&#\1", html or ""))
    parser.close()
    tokens = parser.tokens
    word_cumsum = [0, *accumulate(token.count if token.text else 0 for token in tokens)]
    headline_cumsum = [0, *accumulate(token.kind == "h1" for token in tokens)]
    paragraph_cumsum = [0, *accumulate(token.kind == "p" for token in tokens)]

    def count_within(element: _Element, cumsum: list[int]) -> int:
        return cumsum[element.end] - cumsum[element.first]

    filtered: list[Token | None] = list(tokens)
    for element in sorted(parser.furniture):
        is_wrapper = (
            element.tag in ("div", "form", "section", "article")
            and count_within(element, headline_cumsum)
            and count_within(element, paragraph_cumsum)
            and count_within(element, word_cumsum) > word_cumsum[-1] / 2
        )
        if filtered[element.first] and not is_wrapper:
            filtered[element.first : element.end] = [None] * (
                element.end - element.first
            )
            filtered[element.first] = Token(
                element.tag if element.tag in INLINE_TAGS else FURNITURE_TAG
            )

    for index in _find_runs_outside_article(filtered, parser.homes):
        filtered[index] = filtered[index]._replace(kind=OUTER_WORD)

    word_cumsum = [
        0,
        *accumulate(token.count if token and token.text else 0 for token in filtered),
    ]
    candidates = [
        element
        for element in parser.marks
        if filtered[element.end - 1]
        and (
            count_within(element, headline_cumsum)
            or count_within(element, word_cumsum) > word_cumsum[-1] / 4
        )
    ]
    if not candidates:
        return [token for token in filtered if token]
    article = max(
        candidates,
        key=lambda element: (
            element.tag == "article",
            count_within(element, word_cumsum),
        ),
    )
    return [
        Token(
            token.kind, token.text, token.count, article.first < index < article.end - 1
        )
        for index, token in enumerate(filtered)
        if token
    ]


def _find_runs_outside_article(
    tokens: list[Token | None], containers: list[_Container]
) -> list[int]:
    """Return the indices of prose tokens outside the article, inferred from nesting alone.

    An article's paragraphs share one container or a few similar ones, whereas each comment or
    notice has its own. The article therefore spans from the headline to the end of the family of
    the container with the most words, or of the headline's own container if that ends later.
    Without a headline, the whole page counts as the article.
    """
    kinds = [token.kind if token and token.count else None for token in tokens]
    headline_indices = [i for i, kind in enumerate(kinds) if kind == "h1"][::2]
    prose_indices = [i for i, kind in enumerate(kinds) if kind == WORD]
    after_headline = [
        i for i in prose_indices if headline_indices and i > headline_indices[0]
    ]
    if not after_headline:
        return []
    word_counts: Counter[_Container] = Counter()
    for i in after_headline:
        word_counts[containers[i]] += tokens[i].count
    body_family = max(word_counts, key=word_counts.get).family
    body_indices = [i for i in after_headline if containers[i].family == body_family]
    first = max(i for i in headline_indices if i < body_indices[0])
    last = max(
        [
            body_indices[-1],
            *(i for i in prose_indices if containers[i] == containers[first]),
        ]
    )
    return [i for i in prose_indices if not first < i <= last]


class _TokenParser(HTMLParser):
    """Collects tokens and the token spans of boilerplate and article elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tokens: list[Token] = []
        self.homes: list[_Container] = []  # innermost container of each token
        self.furniture: list[_Element] = []
        self.marks: list[_Element] = []
        self._open: list[tuple[str, str, int, str | None]] = (
            []
        )  # tag, category, start index, class
        self._last_text_div: tuple[int, str | None] | None = (
            None  # last token index, class
        )
        self._blocks = [""]
        self._containers = [
            _Container(-1, ())
        ]  # per open block, itself or its enclosing container
        self._depth: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._end(tag)
        elif tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS and tag != "br":
            while self._blocks[-1] == "p" or self._blocks[-1] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end(self._blocks[-1])
        if tag not in VOID_TAGS:
            attributes = dict(attrs)
            category = self._part(tag, attributes)
            self._open.append(
                (tag, category, len(self.tokens), attributes.get("class"))
            )
            self._depth[tag] += 1
            self._depth[category] += 1
            if tag not in INLINE_TAGS:
                parent = self._containers[-1]
                container = _Container(
                    len(self.tokens), (parent.first, tag, attributes.get("class"))
                )
                self._containers.append(parent if tag in TEXT_BLOCK_TAGS else container)
                self._blocks.append(tag)
        self._add(Token(tag))

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self._depth[tag]:
            self._add(Token(tag))
        # A late end tag for an inline element must not close blocks opened inside it.
        elif (
            tag not in INLINE_TAGS
            or tag == "a"
            or self._open
            and self._open[-1][0] in INLINE_TAGS
        ):
            self._end(tag)

    def handle_data(self, data: str) -> None:
        self._add(
            Token(LINK_WORD if self._depth["a"] else WORD, data, _word_count(data))
        )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do. The base class fails on unknown ones."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._end(self._open[-1][0])

    def _add(self, token: Token) -> None:
        if not self._depth["#unseen"]:
            self.tokens.append(token)
            self.homes.append(self._containers[-1])

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any elements still open inside it."""
        closed_tag = None
        while self._depth[tag] and closed_tag != tag:
            closed_tag, category, start, css_class = self._open.pop()
            self._add(Token(closed_tag))
            self._depth[closed_tag] -= 1
            self._depth[category] -= 1
            if closed_tag not in INLINE_TAGS:
                self._blocks.pop()
                self._containers.pop()
            if category in (FURNITURE_TAG, "#mark") and start < len(self.tokens):
                elements = self.marks if category == "#mark" else self.furniture
                elements.append(_Element(start, len(self.tokens), closed_tag))
            elif closed_tag == "div" and start < len(self.tokens):
                self._join_text_divs(start, css_class)

    def _join_text_divs(self, start: int, css_class: str | None) -> None:
        """Treat adjacent text-only divs with the same class as paragraphs."""
        tokens = self.tokens
        if any(tokens[i].ends_block() for i in range(start + 1, len(tokens) - 1)):
            return
        prev_end, prev_class = self._last_text_div or (-3, None)
        is_adjacent = start == prev_end + 1 or (
            start == prev_end + 2 and not tokens[prev_end + 1].count
        )
        if is_adjacent and css_class == prev_class:
            tokens[prev_end] = tokens[start] = Token("p")
        self._last_text_div = (len(tokens) - 1, css_class)

    def _part(self, tag: str, attrs: dict[str, str | None]) -> str:
        is_hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        if tag in NON_TEXT_TAGS or (is_hidden and tag not in ("html", "body")):
            return "#unseen"
        boilerplate_hints = (
            _extract_attr_keywords(attrs) & BOILERPLATE_KEYWORDS if attrs else set()
        ) | ({tag} & BOILERPLATE_TAGS)
        if self._depth["article"]:
            # An article's own header holds its headline, and a nested article is a comment.
            boilerplate_hints = (boilerplate_hints - {"header"}) | ({tag} & {"article"})
        if (
            boilerplate_hints
            and tag not in NEVER_BOILERPLATE_TAGS
            and not self._depth["pre"]
        ):
            return FURNITURE_TAG
        return (
            "#mark"
            if tag in ("article", "main") or attrs.get("role") == "main"
            else "#plain"
        )


def _extract_attr_keywords(attrs: dict[str, str | None]) -> set[str]:
    attr_values = " ".join(
        attrs.get(name) or "" for name in ("class", "id", "role")
    ).split()
    keyword_sets = (
        {word.lower() for word in NAME_PART_PATTERN.findall(value)}
        for value in attr_values
    )
    return set().union(
        *(keywords for keywords in keyword_sets if not keywords & LAYOUT_KEYWORDS)
    )


def _word_count(text: str) -> int:
    """Count words, assuming one per ten characters for languages written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 10)
