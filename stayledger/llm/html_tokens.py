"""Tokenize HTML into a flat sequence of tags and text runs, each with the context needed to score it.

The tokenizer runs in linear time and tolerates malformed markup: unclosed elements, stray end tags, truncated pages.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level, inline and void (no end tag) HTML elements.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b cite code em font i img mark q s small span strong sub sup time u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that group the paragraphs of an article.
CONTAINER_TAGS = frozenset("article div main section td".split())

# Elements, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Modifiers indicating that a name describes a layout or topic, not boilerplate, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Open elements that each start tag implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_FORM_OR_ARTICLE_TAG = re.compile(
    r"<(?:/?form|(article|h1))(?=[\s/>])", re.IGNORECASE | re.ASCII
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAX_CACHED_ATTRIBUTES_LENGTH = 200

UNMARKED, MAIN, ARTICLE = range(3)


class Context(NamedTuple):
    """A token's innermost block, whether it is in a link or boilerplate (``furniture``), and its content marking."""

    block: str = "body"
    linked: bool = False
    furniture: bool = False
    marking: int = UNMARKED


class Token(NamedTuple):
    """A start or end tag (empty ``text``), or decoded text (empty ``tag``). Uncommon tags are mapped to ``other``.

    ``depth`` is the number of open containers after the token.
    """

    tag: str
    text: str
    context: Context
    depth: int


def tokenize(html: str) -> list[Token]:
    """Return the tokens of ``html`` in document order, skipping comments, scripts, styles and the title."""
    tokens, elements, pos = [], _OpenElements(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > pos:
            tokens.append(
                Token(
                    "",
                    _decode_entities(html[pos : match.start()]),
                    elements.context,
                    elements.depth,
                )
            )
        pos = match.end()
        _, closing, name, attributes = match.groups()
        if name:
            name = name.lower()
            if (
                name == "form"
                and not closing
                and elements.context.marking != ARTICLE
                and _form_wraps_article(html, pos)
            ):
                continue
            context = (
                elements.close(name) if closing else elements.open(name, attributes)
            )
            tag = name if name in BLOCK_TAGS or name in _INLINE_TAGS else "other"
            tokens.append(Token(tag, "", context, elements.depth))
    if pos < len(html):
        tokens.append(
            Token("", _decode_entities(html[pos:]), elements.context, elements.depth)
        )
    return tokens


def _form_wraps_article(html: str, form_start: int) -> bool:
    """Return whether a form is still open when an article begins, as on sites that wrap the whole page in a form."""
    next_tag = _FORM_OR_ARTICLE_TAG.search(html, form_start)
    return bool(next_tag and next_tag[1])


class _OpenElements:
    """The stack of open elements. ``open`` and ``close`` return the context inside the given element."""

    def __init__(self):
        self.context, self.depth = Context(), 0
        self._stack: list[tuple[str, Context]] = []
        self._open: Counter[str] = Counter()

    def open(self, name: str, attributes: str) -> Context:
        if self.context.block == "p" and name in BLOCK_TAGS and name != "br":
            self.close("p")
        if self.context.block in _IMPLIED_END_TAGS.get(name, ()):
            self.close(self.context.block)
        get_context = (
            _child_context_cached
            if len(attributes) <= _MAX_CACHED_ATTRIBUTES_LENGTH
            else _child_context
        )
        inner = get_context(self.context, name, attributes)
        if name not in _VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            self._stack.append((name, self.context))
            self._open[name] += 1
            self.context = inner
            self.depth += name in CONTAINER_TAGS
        return inner

    def close(self, name: str) -> Context:
        inner, closed_tag = self.context, None
        while self._open[name] and closed_tag != name:
            inner = self.context
            closed_tag, self.context = self._stack.pop()
            self._open[closed_tag] -= 1
            self.depth -= closed_tag in CONTAINER_TAGS
        return inner


def _child_context(outer: Context, name: str, attributes: str) -> Context:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    is_main = name == "main" or attrs.get("role") == "main"
    is_article = name == "article" or attrs.get("itemprop") == "articleBody"
    return Context(
        name if name in BLOCK_TAGS else outer.block,
        outer.linked or name == "a",
        not is_main and (outer.furniture or _is_boilerplate(name, attrs, outer)),
        max(outer.marking, MAIN * is_main, ARTICLE * is_article),
    )


_child_context_cached = lru_cache(maxsize=1 << 14)(_child_context)


def _is_boilerplate(name: str, attrs: dict[str, str], outer: Context) -> bool:
    if name in ("html", "body"):
        return False
    if (
        name in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return True
    identifiers = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role")
    ).split()
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(identifier)}
        for identifier in identifiers
    )
    words = {name}.union(
        *(word_set for word_set in word_sets if word_set.isdisjoint(_MODIFIER_WORDS))
    )
    # A header inside an article contains the headline, so it is not boilerplate.
    return not words.isdisjoint(_BOILERPLATE_WORDS) or (
        "header" in words and outer.marking != ARTICLE
    )


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits. Truncate to eight, which is still an invalid code point.
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
