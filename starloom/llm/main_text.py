"""Extract the main article text from a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The article consists of
the best-scoring container and any siblings that appear to continue it.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import encode_utf8
from starloom.llm.tasks import Rows, map_rows


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text flow.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _name_set(
    "address caption dd dt figcaption legend li p pre summary th"
)
_COMPOUND_TAGS = _name_set(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul"
)
_CONTAINER_TAGS = _name_set("article body center div fieldset html main section td")
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _COMPOUND_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"hr"}
)
_IGNORED_TAGS = _name_set(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video"
)
_IMPLICIT_CLOSE_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICIT_CLOSE_TAGS |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "p": _BLOCK_TAGS,
}

# Keywords in a class, id or role attribute that indicate an element's purpose.
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget"
)
_ARTICLE_WORDS = _name_set("article content entry main post story")
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Latin, full-width, ideographic and Arabic commas.
_COMMAS = ",\uff0c\u3001\u060c"

# Weights applied to a paragraph's score for its container and each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_SHARE = 0.2
_SIBLING_POINTS = 5
_SIBLING_CHARS = 80
_PROSE_LINKS, _MENU_LINKS = 0.25, 0.7


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return page_id, url and the article `text` for each input row of page_id, url and html.

    Null or empty HTML and pages without an article produce empty text. Malformed markup is parsed
    on a best-effort basis, with no length or depth limit. Rows are not filtered or deduplicated.
    """

    def extract_partition(rows: Rows) -> Rows:
        for page_id, url, html in rows:
            yield page_id, url, extract_article_text(html.decode(errors="replace"))

    input_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), encode_utf8("html")
    )
    return map_rows(
        input_df, extract_partition, "page_id long, url string, text string"
    )


def extract_article_text(html: str) -> str:
    """Return the article's text blocks in order, one per line, with whitespace collapsed."""
    page = _Page()
    page.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    page.close()
    blocks = _remove_boilerplate(page)
    if not blocks:
        return ""
    _score_elements(page.elements, blocks)
    best = _find_best_container(page.elements)
    if not best.named_article and best.link_density > _MENU_LINKS:
        return ""
    selected = set()
    for element in page.elements:
        if element.parent in selected:
            in_article = (
                element.tag in _PARAGRAPH_TAGS or element.link_density <= _MENU_LINKS
            )
        elif element.parent is best.parent:
            in_article = element is best or _is_article_continuation(
                best, element, precedes=best not in selected
            )
        else:
            in_article = False
        if in_article:
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    labels: frozenset[str] = frozenset()
    unread: bool = False
    linked: bool = False
    classes: str = ""
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    def __post_init__(self) -> None:
        parent = self.parent
        self.block = self if not parent or self.tag in _BLOCK_TAGS else parent.block
        self.container = (
            self if not parent or self.tag in _CONTAINER_TAGS else parent.container
        )
        self.article = self if self.tag == "article" else parent and parent.article

    @property
    def named_article(self) -> bool:
        return self.tag in ("article", "main") or not self.labels.isdisjoint(
            _ARTICLE_WORDS
        )

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


@dataclass
class _Block:
    element: _Element
    text: str
    link_chars: int


class _Page(HTMLParser):
    """HTML parser that collects `elements`, parents first, and text `blocks` in reading order."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("html")]
        self.blocks: list[_Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICIT_CLOSE_TAGS.get(self._current.block.tag, ()):
            self.handle_endtag(self._current.block.tag)
        if tag in _IMPLICIT_CLOSE_TAGS.get(self._current.tag, ()):
            self.handle_endtag(self._current.tag)
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._current = self._element(
                tag, {name: value or "" for name, value in attrs}
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            if self._current.tag in _BLOCK_TAGS:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
        if tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._pieces.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._current.linked else 0
            )
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class would reject unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._current
        labels = frozenset()
        is_ignored = tag in _IGNORED_TAGS
        if attributes.keys() - {"href"} and tag not in ("html", "body"):
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            labels = frozenset(
                map(str.lower, _LABEL_WORD.findall(_LAYOUT_CLASS.sub("", names)))
            )
            is_ignored |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            is_ignored |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            is_inline = tag not in _BLOCK_TAGS and parent.block.tag != "pre"
            is_ignored |= is_inline and not labels.isdisjoint(_BOILERPLATE_WORDS)
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        classes = attributes.get("class", "")
        return _Element(
            tag, parent, labels, is_ignored or parent.unread, in_link, classes
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(_Block(self._current.block, text, self._link_chars))
        self._pieces, self._link_chars = [], 0


def _count_element_chars(elements: list[_Element], blocks: list[_Block]) -> None:
    """Recompute each element's text and link character counts from the blocks it contains."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _remove_boilerplate(page: _Page) -> list[_Block]:
    """Return the blocks outside elements marked as menus, ads, comments or other boilerplate.

    There are two exceptions: headings in an article's own header, and wrappers that contain the
    main heading and most of the page's text, such as a form around the whole page.
    """
    _count_element_chars(page.elements, page.blocks)
    root, title_ancestors = page.elements[0], set()
    for element in reversed(page.elements):
        if element.tag in ("h1", "main") or element in title_ancestors:
            title_ancestors.update((element, element.parent))
    boilerplate, header_elements = set(), set()
    for element in page.elements[1:]:
        tag, parent = element.tag, element.parent
        roles = ({tag} & _BOILERPLATE_TAGS) | (element.labels & _BOILERPLATE_WORDS)
        may_wrap = tag == "form" or tag not in _BOILERPLATE_TAGS
        wraps_page = (
            may_wrap and element in title_ancestors and 2 * element.chars > root.chars
        )
        is_article_header = roles == {"header"} and (
            element.article or parent.named_article
        )
        is_heading = roles == {"header"} and tag in _HEADING_TAGS
        if parent in boilerplate or (
            roles and not (wraps_page or is_article_header or is_heading)
        ):
            boilerplate.add(element)
        elif is_article_header or parent in header_elements:
            header_elements.add(element)
    boilerplate.update(
        element for element in header_elements if element.tag not in _HEADING_TAGS
    )
    return [block for block in page.blocks if block.element not in boilerplate]


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    _count_element_chars(elements, blocks)
    for block in blocks:
        n_commas = sum(map(block.text.count, _COMMAS))
        points = (
            min(len(block.text) / 25, 1) + n_commas + min(len(block.text) // 100, 3)
        )
        points *= 1 - block.link_chars / len(block.text)
        container = block.element.container
        for weight in _ANCESTOR_WEIGHTS:
            container.points += points * weight
            if not container.parent:
                break
            container = container.parent.container


def _find_best_container(elements: list[_Element]) -> _Element:
    """Return the top-scoring container, expanded to its article or to wrappers that add no text."""

    def adjusted_score(element: _Element) -> float:
        return element.score + _ARTICLE_BONUS * element.named_article * (
            1 - element.link_density
        )

    best = max(
        (el for el in elements if el.chars and el.container is el), key=adjusted_score
    )
    if best.article:
        return best.article
    while best.parent and best.parent.chars == best.chars and not best.named_article:
        best = best.parent
    return best


def _is_article_continuation(best: _Element, sibling: _Element, precedes: bool) -> bool:
    """Return whether a sibling of the best container is part of the same article."""
    if not sibling.chars or sibling.link_density > _PROSE_LINKS:
        return False
    if best.tag in ("article", "main"):
        is_article_part = (
            sibling.named_article and sibling.score >= _SIBLING_SHARE * best.score
        )
        return is_article_part or (precedes and sibling.tag == "h1")
    if (
        sibling.tag in _HEADING_TAGS
        or sibling.tag == "header"
        or "header" in sibling.labels
    ):
        return precedes
    if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _COMPOUND_TAGS:
        return sibling.chars >= _SIBLING_CHARS
    same_markup = bool(best.classes or best.tag == "section")
    same_markup &= (sibling.tag, sibling.classes) == (best.tag, best.classes)
    return same_markup or sibling.score >= max(
        _SIBLING_SHARE * best.score, _SIBLING_POINTS
    )
