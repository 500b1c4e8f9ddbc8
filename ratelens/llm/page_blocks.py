"""Text blocks of an HTML page and the containers that hold them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)                                              # comment
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"]*"|'[^']*')*+)>        # tag with its attributes
      | <[!?/][^>]*>                                                   # doctype and the like
      | <[a-zA-Z][^<>]*>                                               # tag with an open quote""",
    re.VERBOSE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)

# Elements whose content is no text of the page.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "select"}
# Elements that may hold an article.
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "blockquote", "details", "figure"}
_BLOCKS = _CONTAINERS | set(
    "address aside dd dialog dl dt fieldset figcaption footer form h1 h2 h3 h4 h5 h6 head header hr li menu nav ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_SOLE = {"hr"}
# Elements that end an open element of the same kind, and the ones beyond which they do not look for it.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_ARTICLE = {"article", "main"}
# Elements, and words in classes, ids and roles, that mark what stands beside an article.
_BESIDE = {"nav", "menu", "header", "footer", "aside", "form", "fieldset", "dialog", "head"}
_BESIDE_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe".split()
)
_NOT_BESIDE = {"has", "with", "no", "without"}  # as in "has-sidebar"


class Container(NamedTuple):
    path: str  # tags and classes from the root, numbers left out
    parent: int
    tag: str
    inside: bool  # part of an article element above


class Page(NamedTuple):
    containers: list[Container]
    blocks: list[tuple[int, str, int]]  # container, text, and how much of the text is in links


def _words(names: str) -> set[str]:
    return set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))


def _is_beside(tag: str, attributes: str, inside: bool) -> tuple[bool, str]:
    """Whether an element stands beside the article, and its classes without numbers."""
    classes, names = "", set()
    if attributes:
        for kind, *values in _NAMES.findall(attributes):
            value = "".join(values)
            names |= _words(value)
            if kind.lower() == "class":
                classes = "".join(f".{c}" for c in sorted(set(re.sub(r"\d+", "#", value.lower()).split())))
        if _HIDDEN.search(attributes):
            return True, classes
    if tag in ("html", "body", "main"):
        return False, classes
    if tag == "header" and inside:
        return False, classes
    return tag in _BESIDE or bool(names & _BESIDE_NAMES and not names & _NOT_BESIDE), classes


def parse_page(html: str) -> Page:
    """The containers and text blocks of a page, in page order, without what stands beside an article.

    Left out are scripts, styles, menus, page headers, footers, sidebars,
    notices, adverts, forms, reader comments and hidden elements.  Broken
    markup is read as browsers do: missing end tags are implied.
    """
    containers, blocks = [Container("", -1, "", False)], []
    stack = [("", 0, False)]  # tag, container, beside the article
    pieces: list[str] = []
    links = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal links
        text = " ".join(unescape("".join(pieces)).split())
        if text and not stack[-1][2]:
            blocks.append((stack[-1][1], text, links))
        pieces.clear()
        links = 0

    while (start := html.find("<", at)) >= 0:
        tag = _TAG.match(html, start)
        end = start if tag else start + 1  # a sign without a tag is text
        if end > at:
            pieces.append(html[at:end])
            if in_link:
                links += end - at
        at = tag.end() if tag else end
        if not tag or not tag[2]:
            continue
        name = tag[2].lower()
        if name in _RAW:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif name == "a":
            in_link = not tag[1]
        elif name == "br":
            pieces.append(" ")
        elif name in _BLOCKS:
            end_block()
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
                continue
            if stack[-1][0] == "p":
                stack.pop()
            if name in _ENDS:
                same, limits = _ENDS[name]
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in limits:
                        break
                    if stack[i][0] in same:
                        del stack[i:]
                        break
            if name in _SOLE:
                continue
            _, above, hidden = stack[-1]
            inside = containers[above].inside or containers[above].tag in _ARTICLE
            beside, classes = (True, "") if hidden else _is_beside(name, tag[3], inside)
            if not beside and name in _CONTAINERS:
                containers.append(Container(f"{containers[above].path}/{name}{classes}", above, name, inside))
                above = len(containers) - 1
            stack.append((name, above, beside))
    pieces.append(html[at:])
    end_block()
    return Page(containers, blocks)


def main_container(page: Page) -> int:
    """The container that most likely is the article; 0, the whole page, if it has no text.

    A container scores its text, less what is in links.  Half of a score counts
    for the container above, and all of it within an article element.
    """
    scores = [0.0] * len(page.containers)
    for container, text, links in page.blocks:
        scores[container] += len(text) - 2 * min(links, len(text))
    for i in range(len(scores) - 1, 0, -1):
        container = page.containers[i]
        scores[container.parent] += max(scores[i], 0) * (1 if container.inside and container.tag not in _ARTICLE else 0.5)
    return max(range(len(scores)), key=scores.__getitem__)


def text_under(page: Page, path: str) -> str:
    """The blocks of all containers with this path, a line each."""
    chosen = [False] * len(page.containers)
    for i, container in enumerate(page.containers):
        chosen[i] = container.path == path or (container.parent >= 0 and chosen[container.parent])
    return "\n".join(text for container, text, _ in page.blocks if chosen[container])
