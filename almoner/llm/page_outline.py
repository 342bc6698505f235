"""Parse an HTML page into a tree of containers and their text blocks."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags grouped by how text extraction treats them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption legend li p pre summary".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "address article center details div dl fieldset figure form hgroup main ol section table td th tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense alert aside byline consent copyright cta disclaimer discussion disqus foot gdpr header legal login
    masthead meta modal navigation notice overlay pager pagination popup promo rail recommended replies reply responses
    search share sharing side signup social subscribe tags teaser toolbar topbar trending""".split()
)
# These stems also match as substrings of longer words.
_BOILERPLATE_STEM = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|nav(bar|$)|newsletter|related|sidebar|sponsor|widget"
)
# Neutral words for position or shape, so a name such as ``share-buttons`` still counts as boilerplate.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container content entry form global icons inner item
    items left link links list main outer page panel post posts primary right secondary section site slot stories text
    thread title top unit wrap wrapper""".split()
)
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader )?comments( \(\d+\))?|\d+ (comment|replies)|leave a (comment|reply)"
)
# Class/id names that describe the page or its topic rather than the element, or that mark an article's own header.
_NON_BOILERPLATE_NAME = re.compile(
    "(category|has|no|tag|with|without)-|(article|entry|post|story)-header$"
)
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
# Used to truncate numeric character references: eight digits already exceed Unicode, and ``int`` rejects thousands.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ELEMENT_CACHE_SIZE = 50_000


class MarkupHint(IntEnum):
    """Classification of a container based on its tag, id, classes and ARIA role."""

    NONE = 0
    ARTICLE = 1
    MAIN = 2
    HEADER = 3
    # Only part of a class/id name suggests boilerplate, as in ``side-effects``; the site's style tree decides.
    DOUBTFUL = 4
    FURNITURE = 5
    # Named like boilerplate, but some pages use such names for the wrapper around all their content.
    SUSPECT = 6


@dataclass
class Container:
    """An element that contains text blocks. Parents precede their children, and index 0 is the page root."""

    parent: int
    label: str
    mark: MarkupHint
    has_title: bool = False
    # The tags and labels of its block-level children, in order.
    style: list[str] = field(default_factory=list)


def _find_boilerplate_words(names: str) -> tuple[set[str], set[str]]:
    """Return the boilerplate keywords in unambiguous names (only boilerplate and layout words) and in all names."""
    strong_matches, all_matches = set(), set()
    for name in names.split():
        words = re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if not _NON_BOILERPLATE_NAME.match("-".join(words)):
            matches = {
                word
                for word in words
                if word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM.search(word)
            }
            all_matches |= matches
            strong_matches |= (
                matches if matches | _LAYOUT_WORDS >= set(words) else set()
            )
    return strong_matches, all_matches


def _classify_element(
    tag: str, element_id: str, classes: str, role: str
) -> tuple[str, MarkupHint]:
    names = f"{element_id} {classes}"
    strong_matches, all_matches = _find_boilerplate_words(names)
    # Ignore the id of a section or heading, since it is an anchor generated from the title.
    if (tag == "section" or tag in _HEADING_TAGS) and "comments" not in strong_matches:
        strong_matches, _ = _find_boilerplate_words(classes)
    # Strip long numbers, which identify the page rather than its template.
    label = ".".join([tag, *sorted(re.sub("[0-9]{3,}", "", names).split())])
    if role in _BOILERPLATE_ROLES or tag in _BOILERPLATE_TAGS - {"header"}:
        return label, MarkupHint.FURNITURE
    if tag == "header" or strong_matches == {"header"}:
        return label, MarkupHint.HEADER
    if strong_matches or tag == "form":
        return label, MarkupHint.SUSPECT
    if "article" in (tag, role):
        return label, MarkupHint.ARTICLE
    if "main" in (tag, role):
        return label, MarkupHint.MAIN
    return label, MarkupHint.DOUBTFUL if all_matches else MarkupHint.NONE


class Outline(HTMLParser):
    """Parse a page into ``containers`` and ordered ``blocks`` of (container index, text, link density).

    Malformed HTML is handled much as in a browser: unclosed elements end with their parent, and
    unmatched end tags are ignored. Parsing is iterative, so deep nesting cannot hit the recursion limit.
    """

    def __init__(
        self,
        html: str,
        classify_element: Callable[[str, str, str, str], tuple[str, MarkupHint]],
    ):
        super().__init__()
        self.containers = [Container(-1, "page", MarkupHint.NONE)]
        self.blocks: list[tuple[int, str, float]] = []
        self._describe = classify_element
        # Stack of open elements as (tag, container index); the index is None where text is skipped.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._holder = self._link_depth = self._link_chars = 0
        # The open inline boilerplate tag, if any, and whether the current block has text outside such elements.
        self._suspect_tag, self._has_prose = "", False
        # The appended <br> flushes trailing text. Anything still incomplete, such as a truncated comment, is dropped.
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html) + "<br>")
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _end_block(self) -> None:
        if self._has_prose:
            words = "".join(self._pending).split()
            text = " ".join(words)
            self.blocks.append(
                (self._holder, text, self._link_chars / (len(text) - len(words) + 1))
            )
        self._pending, self._link_chars, self._suspect_tag, self._has_prose = (
            [],
            0,
            "",
            False,
        )

    def _end_subheading(self, container: Container) -> None:
        """Mark a div or section as boilerplate if it starts with a heading such as "3 comments"."""
        if len(container.style) == 1 and container.label.startswith(("div", "section")):
            if _COMMENTS_HEADING.fullmatch(" ".join("".join(self._pending).split())):
                container.mark = MarkupHint.FURNITURE

    def _push(self, tag: str, container_idx: int | None) -> None:
        self._open.append((tag, container_idx))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, container_idx = self._open.pop()
        self._open_tags[tag] -= 1
        if container_idx is not None:
            if tag in _HEADING_TAGS and tag != "h1":
                self._end_subheading(self.containers[container_idx])
            self._end_block()
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        while is_block and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
        ):
            self._pop()
        parent = self._open[-1][1]
        if parent is not None and (is_block or tag in ("br", "hr")):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = (
            "hidden" in attr_map
            or "style" in attr_map
            and _HIDDEN_STYLE.search(attr_map["style"])
        )
        if parent is None or is_hidden or tag in _SKIPPED_TAGS:
            return self._push(tag, None)
        label, hint = self._describe(
            tag,
            attr_map.get("id", ""),
            attr_map.get("class", ""),
            attr_map.get("role", ""),
        )
        if is_block:
            self._open_block(tag, label, hint, parent)
            return
        if hint >= MarkupHint.FURNITURE and not self._open_tags["pre"]:
            self._suspect_tag = self._suspect_tag or tag
        if tag == "a" and "href" in attr_map:
            self._link_depth = len(self._open)

    def _open_block(self, tag: str, label: str, hint: MarkupHint, parent: int) -> None:
        """Attach non-boilerplate headings and plain prose elements to the parent; otherwise start a new container."""
        self.containers[parent].style.append(label)
        self.containers[parent].has_title |= tag == "h1"
        if (
            tag in _HEADING_TAGS
            and hint < MarkupHint.FURNITURE
            or label in _PROSE_TAGS
            and hint == MarkupHint.NONE
        ):
            return self._push(tag, parent)
        self._push(tag, len(self.containers))
        self.containers.append(Container(parent, label, hint))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if tag == self._suspect_tag:
            self._suspect_tag = ""
        if self._open_tags.get(tag):
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._holder = self._open[-1][1]
            self._pending.append(data)
            self._has_prose = (
                self._has_prose or not self._suspect_tag and bool(data.strip())
            )
            if self._link_depth:
                self._link_chars += len("".join(data.split()))


def make_outline_parser() -> Callable[[str], Outline]:
    """Return a function that parses HTML into an ``Outline``, caching element classifications across pages."""
    cached_classifier = lru_cache(_ELEMENT_CACHE_SIZE)(_classify_element)
    return lambda html: Outline(html.removeprefix("\ufeff"), cached_classifier)
