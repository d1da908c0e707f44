"""The text blocks of a web page and what its markup says about them."""

from __future__ import annotations

import re
from html import unescape

# Elements that stand on lines of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
SPACED = frozenset(["br", "td", "th", "img", "wbr"])
# Elements that a sibling of the same name closes when their own end tag is missing.
SELF_ENDING = frozenset(["p", "li", "dd", "dt", "tr", "option"])
# Elements that are never part of an article.
UNWANTED = frozenset(["nav", "footer", "aside", "button", "select", "menu", "dialog"])
# Words in class names, ids and roles that mark the same by convention.
UNWANTED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments commentlist "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices overlay pager pagination popup promo promotion recommendations recommended related "
    "replies reply respond share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
HEADER_NAMES = frozenset(["header", "site-header", "page-header", "global-header", "main-header", "top-header"])
# "with-sidebar" or "tag-ads" describe the page, not the element.
DESCRIPTIVE = frozenset(["category", "has", "no", "tag", "with", "without"])

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|iframe|textarea|svg|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>"""
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)""", re.IGNORECASE)

# How far the markup vouches for a text; a form is unwanted, but an article inside one is not.
REFUSED, IN_FORM, OPEN, IN_MAIN, IN_ARTICLE = range(-2, 3)


def _named_unwanted(element: str, attributes: str, standing: int) -> bool:
    if _HIDDEN.search(attributes):
        return True
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split()
    if element in ("article", "main"):
        return not UNWANTED_NAMES.isdisjoint(names)
    for name in names:
        parts = re.split(r"[-_]+", name)
        if DESCRIPTIVE.isdisjoint(parts) and (parts[0] in UNWANTED_NAMES or parts[-1] in UNWANTED_NAMES):
            return True
        if name in HEADER_NAMES and standing < IN_MAIN:
            return True
    return False


def _standing(element: str, attributes: str, around: int) -> int:
    if around == REFUSED or element in ("html", "body"):
        return around
    if element in UNWANTED or (element == "header" and around < IN_MAIN) or (attributes and _named_unwanted(element, attributes, around)):
        return REFUSED
    if element == "form":
        return IN_FORM
    return max(around, {"article": IN_ARTICLE, "main": IN_MAIN}.get(element, around))


def _opened(elements: list[tuple[str, int]], element: str) -> int:
    """Where the element that an end tag closes stands, or 0; a stray ``</div>`` leaves an article open."""
    for place in range(len(elements) - 1, 0, -1):
        name = elements[place][0]
        if name == element:
            return place
        if name in ("article", "main") and element not in ("article", "main", "body", "html"):
            return 0
    return 0


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The texts of a page's blocks in order, and whether its markup names them as the article.

    With ``article`` elements (else ``main``) only their text counts. Menus, footers, forms,
    scripts and the like are left out by element, and by name where only a class says so.
    Character references are decoded and white space becomes single spaces. Tags left open or
    closed twice are put up with.
    """
    blocks: list[tuple[int, str]] = []
    held: list[str] = []
    # Open elements with the standing of their text. Inline elements change neither.
    elements: list[tuple[str, int]] = [("", OPEN)]
    at = 0

    def end_block() -> None:
        text = " ".join("".join(held).split())
        if text:
            blocks.append((elements[-1][1], text))
        held.clear()

    def add_text(text: str) -> None:
        if text and elements[-1][1] >= OPEN:
            held.append(unescape(text) if "&" in text else text)

    for tag in _MARKUP.finditer(html):
        add_text(html[at : tag.start()])
        at = tag.end()
        element = (tag[3] or "").lower()
        if element in SPACED:
            held.append(" ")
        if element not in BLOCKS:
            continue
        end_block()
        if tag[2]:
            place = _opened(elements, element)
            if place:
                del elements[place:]
        elif element != "hr":
            if elements[-1][0] == "p" or (element in SELF_ENDING and elements[-1][0] == element):
                elements.pop()
            elements.append((element, _standing(element, tag[4], elements[-1][1])))
    add_text(html[at:])
    end_block()
    best = max((standing for standing, _ in blocks), default=OPEN)
    return [text for standing, text in blocks if standing == best], best > OPEN
