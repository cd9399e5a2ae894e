"""Parse an HTML page into text blocks and hashes of their enclosing element subtrees.

Boilerplate that can be identified from the markup is removed here: scripts, menus, ads, comments
and the like. These often vary between pages, so they would not be detected as duplicates.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in a page.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form header hgroup hr html li main nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_PAGE_CONTAINER_TAGS = {"html", "body", "main"}
# Elements whose end tag may be missing, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS | {"p"})

# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!no-)(?<!with-)"
    r"(ad|advert|advertisement|banner|breadcrumb|comment|consent|cookie|footer|masthead|menu|nav"
    r"|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored)s?"
    r"(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!article-)(?<!entry-)(?<!post-)header(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits can exceed Python's int conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")

# Content zones, ordered by how strongly the markup indicates main content.
_ANYWHERE, _IN_MAIN, _IN_ARTICLE = range(3)
_ZONES = {"main": _IN_MAIN, "article": _IN_ARTICLE}
# A headline plus this many characters of prose counts as an article, regardless of its wrapper.
_MIN_ARTICLE_CHARS = 200
_MENU_LINK_SHARE = 2 / 3


class _TextRun(NamedTuple):
    """A run of text between two tags."""

    block: int
    text: str
    zone: int
    linked: bool
    headline: bool


@dataclass(slots=True)
class _OpenElement:
    """An element that has not been closed yet, with the parser state at its start tag."""

    tag: str
    zone: int = _ANYWHERE
    unseen: bool = False
    furniture: bool = False
    first_block: int = 0
    runs_before: int = 0
    subtrees_before: int = 0
    content: list[str] = field(default_factory=list)
    prose: int = 0
    has_headline: bool = False
    has_main: bool = False

    def wraps_article(self) -> bool:
        return self.has_main or (self.has_headline and self.prose >= _MIN_ARTICLE_CHARS)


def parse_html(html: str) -> tuple[list[tuple], list[tuple]]:
    """Parse a page into blocks (index, text) and subtrees (hash, first block, last block, in content).

    If the page has an article, or failing that a main section, only its text and the headline are
    extracted. On other pages, blocks with high link density are dropped as menus.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    blocks = []
    for _, group in groupby(parser.runs, lambda run: run.block):
        runs = list(group)
        if text := " ".join("".join(run.text for run in runs).split()):
            link_chars = sum(len(run.text.strip()) for run in runs if run.linked)
            blocks.append(
                runs[0]._replace(
                    text=text, linked=link_chars > _MENU_LINK_SHARE * len(text)
                )
            )

    content_zone = max((block.zone for block in blocks), default=_ANYWHERE)
    headline_zone = max(
        (block.zone for block in blocks if block.headline), default=_ANYWHERE
    )

    def is_content(block: _TextRun) -> bool:
        if block.headline:
            return block.zone == headline_zone
        return block.zone == content_zone and not (
            content_zone == _ANYWHERE and block.linked
        )

    return [
        (block.block, block.text) for block in blocks if is_content(block)
    ], parser.subtrees


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.runs, self.subtrees = [], []
        self._path = [_OpenElement("")]
        self._open = Counter()
        self._block = 0
        self._open_blocks = [""]

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1], ()):
                self.handle_endtag(self._open_blocks[-1])
            self._block += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        zone = max(
            self._path[-1].zone, _ZONES.get(attributes.get("role", tag), _ANYWHERE)
        )
        is_hidden = _is_hidden(tag, attributes)
        is_boilerplate = self._is_furniture(tag, attributes, zone)
        start_state = self._block, len(self.runs), len(self.subtrees)
        self._path.append(
            _OpenElement(tag, zone, is_hidden, is_boilerplate, *start_state)
        )
        self._open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(tag)

    def handle_endtag(self, tag):
        if self._open[tag]:
            while self._end_element() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._block += 1

    def handle_data(self, data):
        element = self._path[-1]
        in_link = self._open["a"] > 0
        in_headline = self._open["h1"] > 0
        self.runs.append(
            _TextRun(self._block, data, element.zone, in_link, in_headline)
        )
        if text := data.strip():
            element.content.append(text)
            element.prose += 0 if in_link or in_headline else len(text)

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as a comment, since the base class raises on most input that follows it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        # As in a browser, an unterminated tag or comment consumes the rest of the page.
        if not re.match("<.", self.rawdata):
            super().close()
        while len(self._path) > 1:
            self._end_element()

    def _end_element(self) -> str:
        element, parent = self._path.pop(), self._path[-1]
        self._open[element.tag] -= 1
        if element.unseen or (element.furniture and not element.wraps_article()):
            del (
                self.runs[element.runs_before :],
                self.subtrees[element.subtrees_before :],
            )
        elif element.content:
            digest = xxhash.xxh3_64_intdigest(
                "\0".join([element.tag, *element.content]).encode()
            )
            parent.content.append(str(digest))
            parent.prose += element.prose
            in_content = element.zone != _ANYWHERE
            is_headline = element.tag == "h1"
            parent.has_headline |= element.has_headline or is_headline
            parent.has_main |= (
                element.has_main
                or element.tag == "main"
                or (is_headline and in_content)
            )
            if element.tag in _BLOCK_TAGS:
                self.subtrees.append(
                    (digest >> 1, element.first_block, self._block, in_content)
                )
        if element.tag in _BLOCK_TAGS:
            self._open_blocks.pop()
            self._block += 1
        return element.tag

    def _is_furniture(self, tag: str, attributes: dict[str, str], zone: int) -> bool:
        if tag in _BOILERPLATE_TAGS or (tag == "header" and zone != _IN_ARTICLE):
            return True
        if (
            not attributes
            or tag in _PAGE_CONTAINER_TAGS
            or self._open["pre"]
            or self._open["code"]
        ):
            return False
        class_and_id = (
            f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()
        )
        # Classes and ids of articles and headings often name their topic, as in "social-media".
        if tag == "article" or tag in _HEADING_TAGS:
            return any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, class_and_id.split()))
        return (
            attributes.get("role") in _BOILERPLATE_ROLES
            or bool(_BOILERPLATE_NAME_PATTERN.search(class_and_id))
            or (zone != _IN_ARTICLE and bool(_HEADER_NAME_PATTERN.search(class_and_id)))
        )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _NON_TEXT_TAGS or tag in _PAGE_CONTAINER_TAGS:
        return tag in _NON_TEXT_TAGS
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
