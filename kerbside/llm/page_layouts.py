"""Synthetic training pages for the block classifier: sampled paragraphs in random layouts.

Pages from one crawl tend to share a few templates, and a classifier trained only on them overfits
to those templates. Here the same paragraphs serve as both main content and boilerplate, in markup
with semantic tags, descriptive class names or neither, so the classifier has to rely on structure
and context.
"""

from collections.abc import Callable, Sequence
from functools import partial
from html import escape
from random import Random

from kerbside.llm.html_leaves import ROLE_WORDS

# A private-use character that marks main content text nodes.
STORY_MARK = chr(0xE000)

# Common boilerplate phrases.
_BOILERPLATE_TEXTS = (
    "We use cookies to improve your experience. By continuing you accept our privacy policy.",
    "Subscribe to our newsletter and never miss a story.",
    "Copyright © All rights reserved. Terms of use and privacy policy.",
    "Advertisement",
    "Sponsored content: buy now and save.",
    "Share this article",
    "Sign in or create an account to leave a reply.",
    "Related articles",
    "Read more",
)
_SEMANTIC_TAGS = {
    "story": ("article", "article", "main"),
    "menu": ("nav",),
    "masthead": ("header",),
    "colophon": ("footer",),
    "sidebar": ("aside",),
}
_STYLES = (0, 0, 0.7, 1, 1)
_PARAGRAPH_TEMPLATES = (
    *["<p>{}</p>"] * 7,
    *["{}<br><br>", "<div>{}</div>"] * 2,
    "<div><p>{}</p></div>",
    "<div><div><p>{}</p></div></div>",
)
_LINK_TEMPLATES = ("<li>{}</li>", "<li>{}</li>", "{} ", "{} | ", "<p>{}</p>")
_SPECIAL_BLOCKS = ("h2", "h2", "h3", "ul", "ol", "table", "blockquote", "pre", "figure")


class PageGenerator:
    """Generates random HTML pages in which every main content text node contains `STORY_MARK`."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        unmarked = (
            text.replace(STORY_MARK, "") for text in paragraphs or _BOILERPLATE_TEXTS
        )
        self._paragraphs = [text.split() or ["…"] for text in unmarked]
        self._random = Random(seed)
        self._pick = self._random.choice
        # Per-page style: semantic tag probability, class name probability and default container.
        self._semantic = 0.0
        self._named = 0.0
        self._container = "div"

    def page(self) -> str:
        self._semantic, self._named = self._pick(_STYLES), self._pick(_STYLES)
        self._container = self._pick((*["div"] * 5, "section", "td"))
        if self._chance(0.03):
            return self._some(0.7, self._menu, self._form, self._colophon)
        if self._chance(0.08):
            story = self._some(0.7, self._title) + self._story_blocks(
                with_inserts=False
            )
            return (
                self._some(0.5, self._links)
                + story
                + f"<p>{self._some(0.5, self._links)}</p>"
            )
        column = self._some(0.2, self._menu) + self._story()
        column += self._some(0.2, self._sharing, self._sidebar) + self._some(
            0.4, self._discussion
        )
        column += self._some(0.25, self._other_prose)
        content = self._some(0.2, self._sidebar)
        content += self._wrapped(
            column, "main" if self._chance(self._semantic) else "div"
        )
        content += self._some(0.3, self._sidebar, self._advert)
        body = self._some(0.2, self._notice) + self._some(
            0.7, self._masthead, self._menu
        )
        body += self._some(0.25, self._notice, self._advert)
        body += self._wrapped(content, "tr" if self._container == "td" else "div")
        body += self._some(0.15, self._form, self._notice) + self._some(
            0.85, self._colophon
        )
        return (
            f"<table>{body}</table>" if self._container == "td" else self._wrapped(body)
        )

    def _story(self) -> str:
        title = self._some(0.9, self._title)
        blocks = self._story_blocks(with_inserts=True)
        if title and self._chance(0.2):
            title = self._box("masthead", title + self._some(0.1, self._special_block))
        if self._chance(0.35):
            blocks = f"<div{self._name('story')}>{blocks}</div>"
        if self._chance(0.15):
            blocks += self._insert() + self._wrapped(
                self._story_blocks(with_inserts=False)
            )
        if self._named == 1:
            blocks += self._some(0.2, self._sharing, self._discussion, self._colophon)
        if self._chance(0.03):
            return f"<div>{title}{self._box('story', blocks)}</div>"
        return self._box("story", title + blocks)

    def _title(self) -> str:
        tag = "h1" if self._chance(0.8) else "h2"
        return f"<{tag}>{STORY_MARK}{self._words(14)}</{tag}>"

    def _story_blocks(self, with_inserts: bool) -> str:
        template = self._pick(_PARAGRAPH_TEMPLATES)
        special_prob = self._pick((0, 0.15, 0.4))
        blocks = []
        for _ in range(self._pick((1, 1, 2, 3, 4, 6, 9, 16))):
            paragraph = template.format(self._prose(STORY_MARK))
            blocks.append(self._some(special_prob, self._special_block) or paragraph)
            if with_inserts and self._chance(special_prob / 2):
                blocks.append(self._insert())
            if self._chance(special_prob / 4):
                blocks[-2:] = [f"<section>{''.join(blocks[-2:])}</section>"]
        return "".join(blocks)

    def _special_block(self) -> str:
        def make_element(tag: str) -> str:
            return f"<{tag}>{STORY_MARK}{self._words(8)}</{tag}>"

        match self._pick(_SPECIAL_BLOCKS):
            case "ul" | "ol" as tag:
                items = self._times(0, 3, partial(make_element, "li"))
                return f"<{tag}><li>{self._prose(STORY_MARK)}</li>{items}</{tag}>"
            case "table":
                return f"<table><tr>{make_element('th') * 2}</tr><tr>{make_element('td') * 2}</tr></table>"
            case "blockquote" | "figure" | "pre" as tag:
                return f"<{tag}>{self._wrapped(self._prose(STORY_MARK), 'p')}</{tag}>"
            case tag:
                return make_element(tag)

    def _insert(self) -> str:
        """Generate in-article boilerplate. With no semantic tag or class, only links identify it."""
        if self._chance(self._semantic / 2):
            return f"<aside>{self._blurb()}</aside>"
        if class_attr := self._name(
            self._pick(("advert", "advert", "notice", "sidebar", "sharing"))
        ):
            return f"<div{class_attr}>{self._blurb()}</div>"
        return (
            self._form()
            if self._chance(0.3)
            else f"<div>{self._links(8, most=3)}</div>"
        )

    def _masthead(self) -> str:
        tag = self._pick(("div", "p", "h1", "h1", "a", "b"))
        tagline = f"<p>{self._words(12)}</p>" if self._chance(0.3) else ""
        site_name = f"<{tag}>{self._words(4)}</{tag}>"
        return self._box("masthead", site_name + tagline + self._some(0.5, self._menu))

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _sharing(self) -> str:
        return self._box(
            "sharing", self._some(0.4, self._words) + self._links(1, most=4)
        )

    def _advert(self) -> str:
        return self._box(
            "advert", self._blurb() if self._chance(0.7) else self._links(12, most=1)
        )

    def _notice(self) -> str:
        return self._box("notice", self._blurb() + self._some(0.4, self._button))

    def _colophon(self) -> str:
        parts = [self._some(0.4, self._links), self._blurb()]
        return self._box("colophon", "".join(self._random.sample(parts, 2)))

    def _sidebar(self) -> str:
        def make_widget() -> str:
            content = self._some(0.4, self._blurb) + self._some(
                0.8, partial(self._links, 10)
            )
            return self._wrapped(
                self._some(0.7, self._heading) + (content or self._blurb())
            )

        def make_teaser() -> str:
            content = f"<h3><a>{self._words(8)}</a></h3><p>{self._words(30)}</p>"
            return self._wrapped(content, "article" if self._semantic else "div")

        return self._box(
            "sidebar",
            self._times(1, 2, self._pick((make_widget, make_widget, make_teaser))),
        )

    def _discussion(self) -> str:
        tag = self._pick(
            ("div", "div", "li", "", "article" if self._semantic else "div")
        )
        author = self._pick(
            ("", "", "<b>{}</b>", "<a>{}</a>", "<div>{}</div>", "<span>{}</span>")
        )
        class_attr = self._name("discussion") if self._chance(0.7) else ""
        template = self._pick(
            ("<p>{}</p>", "<p>{}</p>", f"<div{self._name('story')}>{{}}</div>")
        )

        def make_comment() -> str:
            content = author.format(self._words()) + template.format(self._prose())
            return f"<{tag}{class_attr}>{content}</{tag}>" if tag else content

        thread = self._some(0.4, self._heading) + self._times(1, 5, make_comment)
        return self._box("discussion", thread + self._some(0.3, self._form))

    def _other_prose(self) -> str:
        """Generate boilerplate that reads like main content and differs only in position."""
        template = self._pick(_PARAGRAPH_TEMPLATES)
        prose = self._times(1, 4, lambda: template.format(self._prose()))
        return self._box(self._pick(("discussion", "sidebar", "notice")), prose)

    def _form(self) -> str:
        fields = f"<label>{self._words()}</label>{self._button()}"
        return f"<form>{self._some(0.5, self._blurb)}{fields}</form>"

    def _button(self) -> str:
        return f"<button>{self._words()}</button>"

    def _heading(self) -> str:
        tag = self._pick(("h2", "h3", "h3", "h4"))
        return f"<{tag}>{self._words()}</{tag}>"

    def _blurb(self) -> str:
        text = self._pick(
            (self._pick(_BOILERPLATE_TEXTS), self._words(20), self._prose())
        )
        return self._wrapped(text, self._pick(("p", "p", "p", "small")))

    def _links(self, max_words: int = 2, most: int = 6) -> str:
        template = self._pick(_LINK_TEMPLATES)
        count = self._random.randint(min(2, most), most)
        links = "".join(
            template.format(f"<a>{self._words(max_words)}</a>") for _ in range(count)
        )
        return f"<ul>{links}</ul>" if template.startswith("<li") else links

    def _prose(self, marker: str = "") -> str:
        words = self._pick(self._paragraphs)[: self._pick((4, 30, 80, 80, 400))]
        parts = [marker + escape(" ".join(words))]
        if self._chance(0.02):
            return f"<a>{marker}{self._words(8)}</a>"
        while self._chance(0.2):
            tag = self._pick(("a", "a", "b", "span"))
            parts += [
                f"<{tag}>{marker}{self._words()}</{tag}>",
                marker + self._words(25),
            ]
        return " ".join(self._random.sample(parts, len(parts)))

    def _words(self, max_words: int = 3) -> str:
        return escape(
            " ".join(self._pick(self._paragraphs)[: self._random.randint(1, max_words)])
        )

    def _box(self, role: str, content: str) -> str:
        use_semantic_tag = role in _SEMANTIC_TAGS and self._chance(self._semantic)
        tag = self._pick(_SEMANTIC_TAGS[role]) if use_semantic_tag else self._container
        element = f"<{tag}{self._name(role)}>{content}</{tag}>"
        return f"<tr>{element}</tr>" if tag == "td" and self._chance(0.5) else element

    def _wrapped(self, content: str, tag: str = "div") -> str:
        class_attr = self._name("story") if tag == "div" and self._chance(0.3) else ""
        return (
            f"<{tag}{class_attr}>{content}</{tag}>" if self._chance(0.45) else content
        )

    def _name(self, role: str) -> str:
        class_name = self._pick(ROLE_WORDS[role].split())
        return f' class="{class_name}"' if self._chance(self._named) else ""

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _times(self, least: int, most: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._random.randint(least, most)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
