"""Parse HTML into a sequence of text nodes (leaves), each with a bitmask of its tag path.

Real pages contain unclosed tags and unmatched end tags. This parser matches browser behaviour in
the common cases, and runs in linear time however malformed the page is.
"""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Element names, grouped by how the HTML standard treats them.
_UNRENDERED_TAGS = "script style title textarea noscript template iframe svg"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# A path bitmask has one bit for each of these tags, and one for each of the roles below.
_TAGS = (
    "a address article aside blockquote button dialog div dl figure footer form h1 h2 h3 h4 header "
    "label li main nav p pre section select small span table"
).split()
# Keywords in class, id and role attributes that commonly indicate an element's purpose.
ROLE_WORDS = {
    "story": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "masthead": "header masthead topbar",
    "colophon": "contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice popup signup subscribe",
    "advert": "ad ads advert advertisement banner promo sponsor sponsored",
    "discussion": "comment comments discussion replies reply respond",
    "sharing": "share sharing social tags",
}
PATH_FEATURES = (*_TAGS, *ROLE_WORDS)
_FEATURE_BITS = {name: 1 << index for index, name in enumerate(PATH_FEATURES)}
_ROLE_BIT_BY_WORD = {
    word: _FEATURE_BITS[role]
    for role, words in ROLE_WORDS.items()
    for word in words.split()
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:({_UNRENDERED_TAGS.replace(' ', '|')})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as `has-sidebar` or `tag-cookies` do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_][\w-]+")


def path_bits(*names: str) -> int:
    return sum(_FEATURE_BITS[name] for name in names)


BOILERPLATE_MASK = path_bits(
    *"aside button dialog footer form nav select".split(),
    *(role for role in ROLE_WORDS if role not in ("story", "masthead")),
)
# On ancestors of a page's <main> or <h1>, these do not indicate boilerplate: they come from a
# layout wrapper named after its sidebar, or a form that wraps the whole page.
_WRAPPER_MASK = path_bits("form", "sidebar")
_HIDDEN_BIT = 1 << len(PATH_FEATURES)


class Leaf(NamedTuple):
    """A text node. `depth` is the number of enclosing block elements.

    `left` is how many of the previous leaf's enclosing block elements were closed before this one.
    Leaves with the same `block` number form one run of text.
    """

    text: str
    block: int
    path: int
    depth: int
    left: int


def leaves_of(html: str) -> list[Leaf]:
    """Return the visible text nodes, with character references decoded."""
    tokens = [None, None, *_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))]
    stack, open_counts = [("", 0, 0)], Counter()
    leaves: list[Leaf] = []
    block = last_depth = min_depth = pending_break = 0
    whitespace, landmarks = "", {"main", "h1"}
    for tag, attributes, text in zip(
        tokens[::4], tokens[1::4], tokens[2::4], strict=True
    ):
        if tag is None:
            # Treat comments and scripts like <wbr>, as they do not split the surrounding text.
            tag, attributes = "wbr", ""
        name = tag.lstrip("/").lower()
        if name == "br":
            # A single line break is whitespace; two in a row start a new paragraph.
            whitespace = " "
            block = block + pending_break
            pending_break = 1
        elif tag[0] == "/":
            block += name not in _INLINE_TAGS
            _close_element(stack, open_counts, name)
        elif name not in _INLINE_TAGS:
            block += 1
            _close_implied(stack, open_counts, name)
        _, path, depth = stack[-1]
        min_depth = min(min_depth, depth)
        if tag[0] != "/" and name not in _VOID_TAGS and not attributes.endswith("/"):
            if name in landmarks and path & _WRAPPER_MASK:
                landmarks.remove(name)
                stack[:] = [
                    (ancestor, bits & ~_WRAPPER_MASK, level)
                    for ancestor, bits, level in stack
                ]
            path = stack[-1][1] | _element_bits(name, attributes)
            depth += name not in _INLINE_TAGS
            stack.append((name, path, depth))
            open_counts[name] += 1

        if not text or path & _HIDDEN_BIT:
            continue
        text = unescape(text)
        if not text or text.isspace():
            whitespace = whitespace or text
            continue
        leaves.append(
            Leaf(whitespace + text, block, path, depth, last_depth - min_depth)
        )
        whitespace = ""
        pending_break = 0
        last_depth = depth
        min_depth = depth
    return leaves


def _close_element(
    stack: list[tuple[str, int, int]], open_counts: Counter, name: str
) -> None:
    """Close the innermost open element with this name, if any, along with its descendants."""
    closed = None if open_counts[name] else name
    # An inline end tag does not close block elements that were opened inside it.
    while closed != name and (name not in _INLINE_TAGS or stack[-1][0] in _INLINE_TAGS):
        closed = stack.pop()[0]
        open_counts[closed] -= 1


def _close_implied(
    stack: list[tuple[str, int, int]], open_counts: Counter, name: str
) -> None:
    """Apply implied end tags: a block closes an open <p>, and an item or cell the previous one."""
    _close_element(stack, open_counts, "p")
    while stack[-1][0] in _IMPLIED_END_TAGS.get(name, ()):
        _close_element(stack, open_counts, stack[-1][0])


def _element_bits(name: str, attributes: str) -> int:
    if not attributes or name in ("html", "body"):
        return _FEATURE_BITS.get(name, 0)
    parse = _attribute_bits if len(attributes) < 256 else _attribute_bits.__wrapped__
    return _FEATURE_BITS.get(name, 0) | parse(attributes)


@lru_cache(maxsize=2**14)
def _attribute_bits(attributes: str) -> int:
    bits = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in re.findall(
                "[A-Z]?[a-z0-9]+|[A-Z]+", _MODIFIER_CLASS.sub("", value)
            ):
                bits |= _ROLE_BIT_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _INVISIBLE_STYLE.search(value.lower())
        ):
            bits |= _HIDDEN_BIT
    return bits
