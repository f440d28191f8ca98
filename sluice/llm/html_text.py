"""The main text of web pages by tree scoring.

Paragraphs give points for their length and commas to the elements around them, less for text in
links. The element with the most points holds the article; neighbours that score well join it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A comment, a declaration or a tag. As in browsers, a quote opens a value only after ``=``.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([A-Za-z][^\s/>]*)"
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|$)|'[^']*+(?:'|$)|[^\s>]*+))*+)(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]+))|([^\s=/"'>]+)""")
_SPACE = re.compile(r"\s+")
_NAME_PART = re.compile(r"[a-z]+|\d+", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Never part of an article.
_DROPPED = frozenset("head script style noscript template nav footer aside form button select option textarea input iframe object embed svg math canvas video audio dialog menu title xmp noembed noframes map".split())
_DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
#: Parts of class names and ids that mark page furniture, notices, adverts and reader comments.
_DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense adslot banner banners breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies disqus disclaimer feedback footer footnav gdpr header login masthead menu menus modal nav navbar navigation newsletter "
    "notice notices overlay pager pagination popup promo promoted promotion recommended related replies reply respond search share sharing "
    "sidebar signup skyscraper social sponsor sponsored subscribe subscription toolbar topbar widget widgets".split())
#: Those of them that mark what readers wrote, which can be longer than the article.
_READER_NAMES = frozenset("comment comments commentlist disqus replies reply respond".split())
#: Those that mark adverts, which no wrapper around a page is named after.
_ADVERT_NAMES = frozenset("ad ads adv advert adverts advertisement advertising adsense adslot promo promoted promotion skyscraper sponsor sponsored".split())
#: Elements that end without a tag, each with those whose start ends it; any block ends a paragraph.
_ENDS = {"p": frozenset(), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: A neighbour joins the best container with this share of its points, or as a paragraph of this length.
_NEIGHBOUR_SHARE = 0.2
_NEIGHBOUR_CHARS = 80
_SENTENCE_END = re.compile(r"[.!?…。！？][\"'»”’)\]]*\s*$")


@dataclass(eq=False, slots=True)
class _Node:
    tag: str
    parent: _Node | None = None
    dropped: bool = False
    may_wrap: bool = False  # a form or a name of furniture, which can also stand around the whole page
    text_points: float = 0.0
    children: list = field(default_factory=list)  # elements and texts in page order
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0.0
    holds_blocks: bool = False
    holds_article: bool = False
    holds_paragraphs: bool = False

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


def _attributes(text: str) -> dict[str, str]:
    return {(m[1] or m[5]).lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)}


def _may_wrap(tag: str, attributes: dict[str, str]) -> bool:
    """Whether only a form's tag or a name makes the element furniture, and it is no advert and no reader comment."""
    names = {n.lower() for n in _NAME_PART.findall(attributes.get("class", "") + " " + attributes.get("id", ""))}
    others = {k: v for k, v in attributes.items() if k not in ("class", "id")}
    return not names & (_READER_NAMES | _ADVERT_NAMES) and not _is_furniture("div" if tag == "form" else tag, others)


def _is_furniture(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _DROPPED:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    if attributes.get("role", "").lower() in _DROPPED_ROLES:
        return True
    if tag in ("html", "body", "article", "main") and not re.search(r"comment|repl", attributes.get("class", "") + attributes.get("id", ""), re.I):
        return False
    names = {n.lower() for n in _NAME_PART.findall(attributes.get("class", "") + " " + attributes.get("id", ""))}
    return bool(names & _DROPPED_NAMES)


def _ended_by(tag: str, here: _Node) -> _Node | None:
    """The innermost open element that the start of the block ``tag`` ends, if any."""
    while here.tag in _INLINE or here.tag in _ENDS:
        if here.tag == "p" or tag in _ENDS.get(here.tag, ()):
            return here
        here = here.parent
    return None


def _tree(page: str) -> tuple[_Node, list[_Node]]:
    """The page's root and all elements, each after its parent. Unclosed and stray tags are mended."""
    root = _Node("#root")
    nodes, here, at = [root], root, 0
    opened: Counter[str] = Counter()  # so that no tag without a partner searches all open elements

    def end(node: _Node) -> _Node:
        """End ``node`` and all that is open inside it."""
        inner = here
        while inner is not node:
            opened[inner.tag] -= 1
            inner = inner.parent
        opened[node.tag] -= 1
        return node.parent

    while at < len(page):
        m = _TOKEN.search(page, at)
        if text := page[at : m.start() if m else len(page)]:
            here.children.append(html.unescape(text))
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if opened[tag]:
                node = here
                while node.tag != tag:
                    node = node.parent
                here = end(node)
            continue
        while tag not in _INLINE and any(opened[t] for t in _ENDS) and (ended := _ended_by(tag, here)):
            here = end(ended)
        node = _Node(tag, here)
        if tag != "br":
            attributes = _attributes(m[3]) if m[3].strip(" /\t\n") else {}
            node.dropped = _is_furniture(tag, attributes)
            node.may_wrap = node.dropped and _may_wrap(tag, attributes)
        here.children.append(node)
        nodes.append(node)
        if tag in _RAW:
            close = re.compile(rf"</{tag}\s*(?:>|$)", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in _VOID and not m[3].endswith("/"):
            here = node
            opened[tag] += 1
    return root, nodes


def _keep_wrappers(nodes: list[_Node]) -> None:
    """Keep the forms and named wrappers whose paragraphs hold most of the page's text, by length and commas."""
    for node in reversed(nodes):
        if node.tag != "a":
            node.text_points += sum(min(len(c) / 100, 3) + c.count(",") for c in node.children if isinstance(c, str) and not c.isspace())
        if node.parent is not None and (node.may_wrap or not node.dropped):
            node.parent.text_points += node.text_points
            node.parent.holds_paragraphs |= node.holds_paragraphs or node.tag in ("p", "article")
    for node in nodes:
        if node.may_wrap and node.holds_paragraphs and node.text_points > nodes[0].text_points / 2:
            node.dropped = False


def _measure(nodes: list[_Node]) -> None:
    """Characters, links and inner blocks of every element, children before parents."""
    for node in reversed(nodes):
        own = sum(len(_SPACE.sub(" ", c)) for c in node.children if isinstance(c, str) and not c.isspace())
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.links = node.chars, 1
        up = node.parent
        if up is None:
            continue
        up.holds_article |= node.holds_article or node.tag in ("article", "main", "h1")
        if node.dropped and node.holds_article and node.tag not in _DROPPED:
            node.dropped = False  # a wrapper named after what else it holds
        if not node.dropped:
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.links += node.links
            up.holds_blocks |= node.holds_blocks or node.tag not in _INLINE


def _is_menu(node: _Node) -> bool:
    """A block of links rather than of sentences."""
    return node.tag not in _INLINE and node.links >= 3 and node.link_density() > 0.5


def _score(nodes: list[_Node]) -> _Node | None:
    """Pass every paragraph's points to the elements around it and return the best one."""
    for node in nodes:
        if node.parent is not None and (node.parent.dropped or _is_menu(node)):
            node.dropped = True
        if node.dropped or node.holds_blocks or node.tag in _INLINE or node.tag in _HEADINGS or node.parent is None or not node.chars:
            continue
        commas = sum(c.count(",") + c.count("،") + c.count("、") + c.count("，") for c in node.children if isinstance(c, str))
        points = (1 + min(node.chars / 100, 3) + commas) * (1 - node.link_density())
        up, share = node.parent, 1.0
        while up is not None and share > 0.1:
            up.points += points * share
            up, share = up.parent, share / 2
    scored = [n for n in nodes if n.points > 0 and not n.dropped]
    return max(scored, key=lambda n: n.points * (1 - n.link_density()), default=None)


def _own_text(node: _Node) -> str:
    """The last text directly inside ``node``."""
    return next((c for c in reversed(node.children) if isinstance(c, str) and not c.isspace()), "")


def _kept(best: _Node) -> list[_Node]:
    """The best container, or the article element around it, with the neighbours that belong to it."""
    up = best
    while up is not None and up.tag not in ("article", "main"):
        up = up.parent
    if up is not None or best.parent is None:
        return [up or best]
    bar, out = max(2.0, _NEIGHBOUR_SHARE * best.points), []
    for node in best.parent.children:
        if isinstance(node, str) or node.dropped:
            continue
        text_like = node.tag in ("p", "blockquote", "pre", "ul", "ol", "table", "figure") and node.link_density() < 0.25
        sentence = node.tag == "p" and not node.links and _SENTENCE_END.search(_own_text(node))
        if node is best or node.points >= bar or node.tag in _HEADINGS or text_like and node.chars >= _NEIGHBOUR_CHARS or sentence:
            out.append(node)
    return out


def main_text(page: str | None) -> str:
    """The article of ``page``: its blocks, in page order, joined by an empty line; empty if it has none."""
    if not page:
        return ""
    _, nodes = _tree(page)
    if any(n.may_wrap for n in nodes):
        _keep_wrappers(nodes)
    _measure(nodes)
    best = _score(nodes)
    if best is None:
        best = nodes[0]
    blocks: list[list[str]] = [[]]
    stack: list = list(reversed(_kept(best)))
    while stack:
        item = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.tag == "br":
            blocks[-1].append(" ")
        elif not item.dropped:
            edge = [] if item.tag in _INLINE else [None]
            stack += edge + item.children[::-1] + edge
    texts = (_SPACE.sub(" ", "".join(b)).strip() for b in blocks)
    return "\n\n".join(t for t in texts if t)


@F.pandas_udf(StringType())
def _main_texts(pages):
    return pages.map(main_text)


def extract_text(pages: DataFrame, column: str | Column = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of ``column``, and ``n_chars``, its code points.

    A null, empty or textless page gives an empty text. Broken markup is read as browsers do: open
    elements end where they must, cut tags are dropped. Earlier columns of the two names are replaced.
    Repeated pages are repeated in the result, and an empty table gives no rows.
    """
    source = F.col(column) if isinstance(column, str) else column
    return pages.withColumn("text", _main_texts(F.coalesce(source.cast("string"), F.lit("")))).withColumn("n_chars", F.length("text").cast("long"))
