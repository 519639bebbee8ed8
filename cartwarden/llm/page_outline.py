"""A lenient, single-pass HTML parser that extracts a page's text blocks and their containers."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements that can contain an article, and other elements that delimit text blocks.
_CONTAINER_TAGS = frozenset("article center div main section table td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr legend li menu nav ol p pre summary tbody tfoot th thead tr ul".split()
)
# Void elements (no end tag) and document-level wrappers.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Boilerplate is identified by tag, ARIA role, or keywords in class and id attributes.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar signup social sponsor sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes that describe a page's state or topic rather than the element, such as has-sidebar or tag-cookies.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:category|is|tag|(?:.*[-_])?(?:has|no|with))[-_]"
)
_WORD = re.compile(r"[a-z]+")
_NUMBER = re.compile(r"\d+")


@dataclass(slots=True)
class Container:
    """A candidate main-content element, spanning the blocks from `first_block` to `end_block` (exclusive)."""

    tag: str
    step: str
    parent: int | None
    first_block: int
    end_block: int = 0
    plain_chars: int = 0
    link_chars: int = 0


@dataclass
class Outline:
    """A page with boilerplate removed: text blocks in document order, and containers with parents first."""

    blocks: list[str] = field(default_factory=list)
    containers: list[Container] = field(
        default_factory=lambda: [Container("body", "body", None, 0)]
    )


def parse_outline(page: str) -> Outline:
    """Parse any text as HTML. Unmatched end tags are ignored, and unclosed elements end with their parent."""
    parser, position = _OutlineParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(page[position:])
    return parser.finish()


class _Element(NamedTuple):
    tag: str
    container: int
    is_clutter: bool


class _OutlineParser:
    def __init__(self) -> None:
        self._outline = Outline()
        self._open = [_Element("body", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        if not self._open[-1].is_clutter:
            self._runs.append(_unescape_html(raw_text))
            if self._open_tags["a"]:
                self._link_chars += len(self._runs[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, "").split():
                self._pop()
        elif tag == "br":
            self.text(" ")
        if tag in _UNTRACKED_TAGS or (
            tag not in _BLOCK_TAGS and attributes.endswith("/")
        ):
            return

        _, container_index, is_boilerplate = self._open[-1]
        # <main> does not inherit boilerplate status from its ancestors.
        if not is_boilerplate or tag == "main":
            is_boilerplate, classes = self._judge(tag, attributes)
            if tag in _CONTAINER_TAGS and not is_boilerplate:
                path_segment = ".".join(
                    [tag, *sorted({_NUMBER.sub("#", name) for name in classes})]
                )
                self._outline.containers.append(
                    Container(
                        tag, path_segment, container_index, len(self._outline.blocks)
                    )
                )
                container_index = len(self._outline.containers) - 1
        self._open.append(_Element(tag, container_index, is_boilerplate))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> Outline:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        self._outline.containers[0].end_block = len(self._outline.blocks)
        return self._outline

    def _judge(self, tag: str, attributes: str) -> tuple[bool, list[str]]:
        """Return (is_boilerplate, classes) for an element. A header inside an article is kept as its headline."""
        boilerplate_signals = {tag} & _BOILERPLATE_TAGS
        classes = []
        if attributes:
            values = {
                name: "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
            }
            if (
                "hidden" in values
                or values.get("role") in _BOILERPLATE_ROLES
                or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
            ):
                return True, []
            classes = [
                name
                for name in values.get("class", "").split()
                if not _MODIFIER_CLASS_PATTERN.match(name)
            ]
            # Heading ids are generated from the heading text, so they don't indicate the element's purpose.
            names = (
                [*classes, values.get("id", "")]
                if tag in _CONTAINER_TAGS or tag in ("ol", "ul")
                else classes
            )
            boilerplate_signals |= _BOILERPLATE_KEYWORDS.intersection(
                _WORD.findall(" ".join(names))
            )
        return (
            bool(
                boilerplate_signals - {"header"}
                if self._open_tags["article"]
                else boilerplate_signals
            ),
            classes,
        )

    def _pop(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
        tag, container_index, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._outline.containers[container_index].end_block = len(self._outline.blocks)
        return tag

    def _end_block(self) -> None:
        if not self._runs:
            return
        if block := " ".join("".join(self._runs).split()):
            self._outline.blocks.append(block)
            container = self._outline.containers[self._open[-1].container]
            container.link_chars += min(self._link_chars, len(block))
            container.plain_chars += max(len(block) - self._link_chars, 0)
        self._runs, self._link_chars = [], 0


def _unescape_html(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Python rejects integer strings with thousands of digits. Truncated to eight, they still exceed Unicode's range.
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text))
