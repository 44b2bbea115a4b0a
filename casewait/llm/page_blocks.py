"""Text blocks of a web page, with the elements that hold them.

A small tolerant reader: it follows open elements through missing and stray
end tags, skips scripts, styles and comments, and leaves out the parts of a page
that are not its content (menus, adverts, forms, reader comments, ...).

Tags say for sure what such a part is. Names (classes, ids and roles) only
hint at it: "widget" may stand on a box at the side or on every paragraph. So
a page is read first, and names that hold most of its text are then ignored.
Inside an article, ids are made from headings ("related-work"), so they don't
count there, and names of common words only hide what doesn't read like prose.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text to skip, up to their own end tag.
RAW = frozenset("script style title textarea noscript iframe template svg math select object video audio canvas".split())
# Elements that start a new text block.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table "
    "tbody tfoot thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag ends these open elements, looked for up to the named boundary.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Elements that are not part of the content.
ASIDE = frozenset("nav footer aside form button menu dialog search head".split())
# Words in a class, id or role that hint at the same.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer form "
    "gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notices notification pager pagination "
    "popup promo promoted promotion recommended related reply replies respond search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription tags toolbar topbar widget widgets".split()
)
# Those that also name topics, page builders' boxes and the like, so holding most of the text is enough to ignore them.
COMMON_WORDS = frozenset(
    "alert banner discussion notice notices notification promo promoted promotion recommended related search share "
    "sharing social sponsored subscription tags widget widgets".split()
)
# Characters outside links in one block that make such a part of an article prose.
PROSE_TEXT = 200
HEADER_WORDS = frozenset(["header"])
ARTICLE_WORDS = frozenset("article entry post story".split())

NEXT = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
WORDS = re.compile(r"[a-z]+")
NUMBERS = re.compile(r"[0-9]+")


@dataclass(slots=True)
class Element:
    """An open or closed element: its tag-class path from the body, and what it and those around it are.

    ``hints`` are the names around it with an aside word, ``header_hints`` those with a header word.
    ``names_article`` is true of an article's own element. ``within`` elements are in an article or main element (or are one),
    and ``plain`` ones also have no such name from there on.
    """

    tag: str
    path: str
    parent: Element | None
    aside: bool = False
    header: bool = False
    article: bool = False
    names_article: bool = False
    within: bool = False
    plain: bool = False
    hints: frozenset[str] = frozenset()
    header_hints: frozenset[str] = frozenset()


@dataclass(slots=True)
class Block:
    """One block of text, the element it stands in, and how much of it is link text."""

    holder: Element
    text: str
    links: int


@dataclass(slots=True)
class _Piece:
    """A block before names are judged: its parts are texts with their element and whether they are link text."""

    holder: Element | None = None
    parts: list[tuple[str, Element, bool]] = field(default_factory=list)


def _opened(tag: str, attributes: str, parent: Element | None) -> Element:
    found = {}
    if "=" in attributes or "hidden" in attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            found.setdefault(name.lower(), "".join(values))
    classes = sorted({NUMBERS.sub("#", c) for c in entities.unescape(found.get("class", "")).split()})
    label = ".".join([tag, *classes])
    within = tag in ("article", "main") or (parent is not None and parent.within)
    naming = ("class", "role") if within else ("class", "id", "role")
    named = " ".join(found.get(k, "") for k in naming).lower() if tag not in ("html", "body", "main") else ""
    words = set(WORDS.findall(named))
    hints, header_hints = (
        frozenset(n for n in NUMBERS.sub("#", named).split() if not kind.isdisjoint(WORDS.findall(n))) if words & kind else frozenset()
        for kind in (ASIDE_WORDS, HEADER_WORDS)
    )
    hidden = "hidden" in found or "display:none" in found.get("style", "").replace(" ", "").lower()
    inside = parent is not None
    return Element(
        tag,
        label if not inside or parent.tag in ("html", "body") and tag != "body" else f"{parent.path}>{label}",
        parent,
        aside=(inside and parent.aside) or tag in ASIDE or hidden,
        header=(inside and parent.header) or tag == "header",
        article=(inside and parent.article) or tag in ("article", "main") or bool(words & ARTICLE_WORDS),
        names_article=tag == "article" or bool(words & ARTICLE_WORDS),
        within=within,
        plain=((inside and parent.plain) or tag in ("article", "main")) and not hints and not header_hints,
        hints=parent.hints | hints if inside else hints,
        header_hints=parent.header_hints | header_hints if inside else header_hints,
    )


def _is_heading(holder: Element) -> bool:
    return holder.article and holder.tag in HEADINGS


def _ignored_names(pieces: list[_Piece]) -> frozenset[str]:
    """Names that hint at an aside or header, but hold most of the page's text outside links.

    Unless all their hints are common words, they must also hold the page's
    headline or a plain article: long reader comments stay out. Inside an
    article, names of common words are ignored wherever they hold prose. Longer
    names of the same kind (widget, widget-title) go with them.
    """
    total, held, proven, prose = 0, Counter(), set(), set()
    for piece in pieces:
        if piece.holder.header and not _is_heading(piece.holder):
            continue
        long = sum(len(text.strip()) for text, _, linked in piece.parts if not linked) >= PROSE_TEXT
        for text, element, linked in piece.parts:
            if long and element.within:
                prose |= element.hints
            size = 0 if linked else len(text.strip())
            total += size
            for name in element.hints | element.header_hints:
                held[name] += size
                if size and (element.plain or piece.holder.tag == "h1"):
                    proven.add(name)
    hints = {name: (ASIDE_WORDS | HEADER_WORDS).intersection(WORDS.findall(name)) for name in held}
    most = [n for n in held if hints[n] <= COMMON_WORDS and (2 * held[n] > total or n in prose) or 2 * held[n] > total and n in proven]
    return frozenset(n for n in held for m in most if n == m or n.startswith((f"{m}-", f"{m}_")) and hints[n] <= hints[m])


def content_blocks(page: str | None) -> Iterator[Block]:
    """Yield the page's content blocks in order, white space collapsed and references decoded.

    Text in headers is content only as the heading of an article. A null page has no blocks.
    """
    pieces = list(_pieces(page or ""))
    ignored = _ignored_names(pieces)
    for piece in pieces:
        holder = piece.holder
        if (holder.header or holder.header_hints - ignored) and not _is_heading(holder):
            continue
        # Asides inside a block, such as a label in a paragraph, don't count.
        parts = [(text, linked) for text, element, linked in piece.parts if not element.hints - ignored]
        text = " ".join(entities.unescape("".join(t for t, _ in parts)).split())
        if text:
            yield Block(holder, text, sum(len(t) for t, linked in parts if linked))


def _pieces(page: str) -> Iterator[_Piece]:
    """The page's blocks of text in order, without those that tags mark as asides."""
    root = Element("body", "body", None)
    stack, now, at = [root], _Piece(), 0

    def close() -> Iterator[_Piece]:
        nonlocal now
        if now.parts:
            now.holder = next(e for e in reversed(stack) if e.tag in BLOCK)
            yield now
            now = _Piece()

    def add(text: str) -> None:
        if text and not stack[-1].aside:
            now.parts.append((text, stack[-1], any(e.tag == "a" for e in reversed(stack[-4:]))))

    while tag := NEXT.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            at_open = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            crossed = any(e.tag in BLOCK for e in stack[at_open + 1 :])
            if name in BLOCK:
                yield from close()
            if at_open and (name in BLOCK or name in ("td", "th") or not crossed):
                del stack[at_open:]
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            add(" ")
            continue
        if name in BLOCK:
            yield from close()
            last_p = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in BLOCK), 0)
            if stack[last_p].tag == "p":
                del stack[last_p:]
        elif name in ("br", "td", "th", "img"):
            add(" ")
        if name in ENDS:
            ended, until = ENDS[name]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in until:
                    break
                if stack[i].tag in ended:
                    del stack[i:]
                    break
        if name not in VOID and name not in ("html", "body"):
            stack.append(_opened(name, tag[3], stack[-1]))
    add(page[at:])
    yield from close()
