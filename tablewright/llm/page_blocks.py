"""Leaf text blocks of an HTML page and the features that tell article from clutter."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that do not start a new block.
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr del".split())
# Elements without text for readers.
SILENT = frozenset("script style noscript template head title svg iframe object canvas select textarea".split())
# Elements that can stand in a head; any other start tag ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class names and ids, by what they mark.
CLUTTER = re.compile(r"\b(?:ads?|adverts?|advertisement|banner|bar|breadcrumbs?|cookies?|consent|copyright|footer|form|gdpr|head|header|legal|login|masthead|menu|meta|modal|nav|navbar|navigation|newsletter|notice|notification|overlay|pager|pagination|popup|privacy|promo|promoted|recommend(?:ed|ations)?|related|search|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|tags|teaser|toolbar|topbar|warning|widget|alert)\b")
COMMENTS = re.compile(r"\b(?:comments?|commentlist|discussion|disqus|replies|reply|respond|responses|reviews?|thread)\b")
CONTENT = re.compile(r"\b(?:article|blog|body|content|entry|main|post|story|text)\b")
WORD_BREAK = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")
SENTENCE = re.compile(r"[.!?…。](?:[\"'»”)\]]*)(?:\s|$)")
PLACES = ("article", "main", "nav", "header", "footer", "aside", "form", "figure", "table", "ul", "ol", "section", "dialog",
          "details", "button")
TAGS = ("p", "h1", "h2", "h3", "h4", "li", "div", "td", "blockquote", "pre", "figcaption", "dd", "section", "article")


# End tags that pages may leave out: a start tag closes the nearest of these elements, unless one of the limits lies in between.
CELLS, TABLE = ("td", "th"), ("table",)
ROWS, GROUPS = (*CELLS, "tr"), (*CELLS, "tr", "thead", "tbody", "tfoot")
IMPLIED = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "td": (CELLS, TABLE), "th": (CELLS, TABLE),
    "tr": (ROWS, TABLE), "thead": (GROUPS, TABLE), "tbody": (GROUPS, TABLE), "tfoot": (GROUPS, TABLE), "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",))}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
                           "hgroup hr main menu nav ol p pre search section table ul".split())
PARAGRAPH_LIMITS = ("table", "td", "th", "caption", "button", "object")


class Above(NamedTuple):
    """What is known of all elements above a text, added up as they open."""

    tag: str = ""
    block: str = "div"
    places: frozenset = frozenset()
    header_in_article: bool = False
    marks: frozenset = frozenset()
    label: str | None = None
    silent: bool = False
    link: bool = False


class BlockReader(HTMLParser):
    """Collects blocks as (text, linked characters, what is above it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Above] = [Above()]
        self.count: Counter[str] = Counter()
        self.blocks: list[tuple[str, int, Above]] = []
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.open[-1]))
        self.parts, self.linked = [], 0

    def close_nearest(self, tags: tuple[str, ...], limits: tuple[str, ...] = ()) -> None:
        """Close the elements from the outermost of ``tags`` on that is open within the nearest of ``limits``."""
        left, cut = sum(self.count[t] for t in tags), None
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if not left or tag in limits:
                break
            if tag in tags:
                left, cut = left - 1, i
                if not limits:
                    break
        if cut:
            self.count.subtract(a.tag for a in self.open[cut:])
            del self.open[cut:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or tag not in IN_HEAD and self.open[-1].tag == "head":
            self.close_nearest(("head",))
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
        if tag in ENDS_PARAGRAPH:
            self.close_nearest(("p",), PARAGRAPH_LIMITS)
        if tag in IMPLIED:
            self.close_nearest(*IMPLIED[tag])
        if tag in VOID:
            return
        known, above = dict(attrs), self.open[-1]
        names = WORD_BREAK.sub(" ", f"{known.get('class') or ''} {known.get('id') or ''} {known.get('role') or ''}".lower()) if known else ""
        marks = {kind for kind, words in (("clutter", CLUTTER), ("comments", COMMENTS), ("content", CONTENT)) if names and words.search(names)}
        places = above.places | {tag} if tag in PLACES else above.places
        header = above.header_in_article or tag == "header" and "header" not in above.places and "article" in above.places
        self.count[tag] += 1
        self.open.append(Above(tag, above.block if tag in INLINE else tag, places, header, above.marks | marks if marks else above.marks,
                               known.get("data-label") or above.label, above.silent or tag in SILENT, above.link or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.close_nearest((tag,))

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.close_nearest(("head",))
        if self.open[-1].silent:
            return
        self.parts.append(data)
        if self.open[-1].link:
            self.linked += len(data.strip())


def read_blocks(html: str) -> list[tuple]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


NAMES = [f"in_{p}" for p in PLACES] + [f"tag_{t}" for t in TAGS] + [
    "tag_other", "clutter", "comments", "content", "content_clean", "linked_all", "linked_half", "linked_some", "words_1_3",
    "words_4_9", "words_10_24", "words_25", "sentence", "marks_rights", "heading_in_content", "header_in_article"]
AT = {name: i for i, name in enumerate(NAMES)}


def features(block: tuple) -> list[int]:
    """Numbers of the binary features that hold for a block."""
    text, linked, above = block
    tag, marks = above.block, above.marks
    found = [AT[f"in_{t}"] for t in above.places]
    found.append(AT.get(f"tag_{tag}", AT["tag_other"]))
    found += [AT[m] for m in marks]
    inside = bool(above.places & {"article", "main"}) or "content" in marks
    if inside and not marks & {"clutter", "comments"}:
        found.append(AT["content_clean"])
    share = linked / len(text)
    if share > 0.2:
        found.append(AT["linked_all" if share > 0.8 else "linked_half" if share > 0.5 else "linked_some"])
    words = text.count(" ") + 1
    found.append(AT["words_1_3" if words < 4 else "words_4_9" if words < 10 else "words_10_24" if words < 25 else "words_25"])
    if SENTENCE.search(text):
        found.append(AT["sentence"])
    if "©" in text or "(c)" in text.lower():
        found.append(AT["marks_rights"])
    if tag in ("h1", "h2", "h3", "h4") and inside:
        found.append(AT["heading_in_content"])
    if above.header_in_article:
        found.append(AT["header_in_article"])
    return found
