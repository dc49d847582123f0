"""Parse HTML into containers and text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape

import xxhash

# HTML elements grouped by their role in a page.
CONTAINER_TAGS = frozenset(
    "body main article section div center table td header footer nav aside form dialog menu".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption tr th hr address details summary"
    " fieldset".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "header footer nav aside dialog menu button select label svg object canvas audio video".split()
)

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate. Some sites also use LAYOUT_WORDS on layout wrappers.
LAYOUT_WORDS = frozenset(
    "sidebar nav navbar navigation menu widget widgets ad ads".split()
)
BOILERPLATE_WORDS = frozenset(
    "header masthead banner topbar footer contentinfo copyright breadcrumb breadcrumbs pagination pager aside"
    " complementary advert adverts advertisement advertising sponsor sponsored promo"
    " cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login search"
    " share sharing social related recommended".split()
)
COMMENT_WORDS = frozenset("comment comments replies".split())
# Words that only describe structure or position. A name is classified by its last non-structural word.
STRUCTURAL_WORDS = frozenset(
    "area bar block body bottom box button buttons col column container content form icons inner item items left link"
    " links list main message outer panel posts articles stories primary right secondary section slot text thread top"
    " unit wrap wrapper".split()
)

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTE_LIST_PATTERN})>?|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate, based on its tag and attributes."""

    NONE = 0
    # The name contains a boilerplate keyword but describes something else, e.g. "comments-open" or "related-work".
    HINTED = 1
    LAYOUT = 2
    NAMED = 3
    CERTAIN = 4


@dataclass(slots=True)
class Container:
    """A candidate content element or suspected boilerplate element. Its subtree ends at index `end` (exclusive).

    `path` is a hash of the path segments from the root through its own segment, `step`. `marks` records whether it is
    or directly contains a headline ("h1"), a paragraph ("p"), a section or heading ("section"), a semantic content
    element ("article") or the main element ("main").
    """

    parent: int
    path: int
    step: str
    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    marks: set[str] = field(default_factory=set)
    end: int = 0


@dataclass(slots=True)
class TextBlock:
    """Text between block-level tags. `prose` is the non-link character count minus the link character count."""

    container: int
    text: str
    prose: int


def _get_boilerplate_level(name: str) -> BoilerplateLevel:
    words = [
        word
        for word in map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name))
        if word not in STRUCTURAL_WORDS
    ]
    rules = (
        (COMMENT_WORDS, BoilerplateLevel.CERTAIN),
        (BOILERPLATE_WORDS, BoilerplateLevel.NAMED),
        (LAYOUT_WORDS, BoilerplateLevel.LAYOUT),
    )
    levels = (
        level if words[-1] in keywords else BoilerplateLevel.HINTED
        for keywords, level in rules
        if not keywords.isdisjoint(words)
    )
    return max(levels, default=BoilerplateLevel.NONE)


def _describe_element(tag: str, attributes: str) -> tuple[str, BoilerplateLevel, bool]:
    """Return an element's path segment, its boilerplate level and whether it is semantically marked as content."""
    level = (
        BoilerplateLevel.CERTAIN
        if tag in BOILERPLATE_TAGS
        else BoilerplateLevel.LAYOUT if tag == "form" else BoilerplateLevel.NONE
    )
    if not attributes:
        return tag, level, tag in ("article", "main")
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not name.startswith(STATE_PREFIXES)
    ]
    names = [*classes, values.get("role", ""), values.get("id", "")]
    if tag in HEADING_TAGS:
        # Avoid false positives: a heading's id is usually a slug of its text, and its classes may contain "header".
        names = [name for name in classes if "header" not in name.lower()]
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        level = BoilerplateLevel.CERTAIN
    elif tag not in ("body", "main"):
        level = max([level, *map(_get_boilerplate_level, filter(None, names))])
    is_semantic = (
        tag in ("article", "main")
        or values.get("role") == "main"
        or values.get("itemprop") == "articleBody"
    )
    # Drop body classes and digits in class names, since they vary across pages of the same site.
    normalized_classes = (
        []
        if tag == "body"
        else sorted({re.sub(r"\d+", "", name.lower()) for name in classes})
    )
    return ".".join([tag, *normalized_classes]), level, is_semantic


class Outline:
    """A page's `containers` and text `blocks` in document order. The first container is the document root."""

    def __init__(self, html: str):
        self.containers = [Container(-1, 0, "")]
        self.blocks = []
        # Stack of open elements: (tag, container index, whether to skip its text).
        self._open = [("", 0, False)]
        self._open_tags = Counter()
        self._pending, self._link_chars = [], 0
        parts = MARKUP_PATTERN.split(html)
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._flush()
        for index in reversed(range(len(self.containers))):
            container = self.containers[index]
            container.end = max(container.end, index + 1)
            if index:
                self.containers[container.parent].end = max(
                    self.containers[container.parent].end, container.end
                )

    def _text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._pending.append(unescape(text))
            if self._open_tags["a"]:
                self._link_chars += len(text.strip())

    def _flush(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    TextBlock(
                        self._open[-1][1],
                        text,
                        len(text) - 2 * min(self._link_chars, len(text)),
                    )
                )
            self._pending, self._link_chars = [], 0

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            # An inline end tag does not close a nested block element.
            if tag not in BLOCK_TAGS and self._open[-1][0] in BLOCK_TAGS:
                return
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][0])
        if tag == "br":
            self._text(" ")
        if (
            tag in VOID_TAGS
            or tag in ("html", "head")
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        segment, level, is_semantic = _describe_element(tag, attributes)
        _, index, skip_text = self._open[-1]
        enclosing = self.containers[index]
        # Attach an h1 inside an article's header to the article itself.
        if (
            tag == "h1"
            and "header" in enclosing.step
            and "article" in self.containers[enclosing.parent].marks
        ):
            index = (
                enclosing.parent if enclosing.doubt > BoilerplateLevel.HINTED else index
            )
        if tag in CONTAINER_TAGS or (level and tag in BLOCK_TAGS):
            path = (
                xxhash.xxh3_64_intdigest(segment.encode(), self.containers[index].path)
                >> 1
            )
            self.containers.append(Container(index, path, segment, level))
            index = len(self.containers) - 1
        if tag in ("h1", "p", "main") and level <= BoilerplateLevel.HINTED:
            self.containers[index].marks.add(tag)
        if tag == "section" or tag in HEADING_TAGS:
            self.containers[index].marks.add("section")
        if is_semantic:
            self.containers[index].marks.add("article")
        self._open.append(
            (
                tag,
                index,
                skip_text
                or (level > BoilerplateLevel.HINTED and tag not in BLOCK_TAGS),
            )
        )
        self._open_tags[tag] += 1
