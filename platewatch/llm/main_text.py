"""The main text of web pages by two passes of block rules.

A page is cut into blocks at its block tags.  The first pass judges each block
on its own by stop-word density, length and link density.  Short or unclear
blocks stay open, and in the second pass take the label of the nearest decided
neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_texts, table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in is that for it was on are as with his they at be this from by or an a not have but which you were we
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
le la les de des et du un une que en est pour qui dans sur pas plus par avec ce il au se sont ne son elle
el los las y del que en un una por con no se su para es al lo como más pero sus o este ha si
""".split())

WORD = re.compile(r"[^\W\d_]+")
#: A comment, a declaration, or a tag with its name and attributes; each may be cut off by the end of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
                        |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""", re.S | re.X)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}  # hold text, never tags
BLOCKS = set("""address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure
                footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table
                tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MAIN = {"article", "main"}
AROUND = {"nav", "footer", "aside", "form", "button", "select", "noscript", "template", "svg", "dialog", "menu", "head"}
#: Words in a class, id or role that name something other than the main text.
ASIDE_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    cookie cookies disqus footer menu nav navbar navigation newsletter notice pagination popup promo related reply
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())

LINKS = 0.33  # over this share of linked characters, a block is a list of links
SHORT, LONG = 70, 200  # characters
FEW, MANY = 0.12, 0.25  # shares of stop words


@dataclass
class Block:
    place: int  # which main element it belongs to; 0 is outside of any
    aside: bool
    text: list[str] = field(default_factory=list)
    linked: int = 0


def blocks(page: str) -> list[tuple[int, bool, str, float]]:
    """Each block's main element (0 for none), whether its tags set it aside, its text and its share of linked characters."""
    found: list[Block] = [Block(0, False)]
    open_tags: list[tuple[str, int, bool]] = []
    count: Counter[str] = Counter()  # of the open tags, by name
    mains = at = raw_end = 0
    for tag in MARKUP.finditer(page):
        if tag.start() < raw_end:
            continue
        if tag.start() > at:
            piece = html.unescape(page[at:tag.start()])
            found[-1].text.append(piece)
            if count["a"]:
                found[-1].linked += len("".join(piece.split()))
        at, name = tag.end(), (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>]|\Z)[^>]*", re.I).search(page, at)
            raw_end = at = min(end.end() + 1, len(page)) if end else len(page)
            continue
        if name not in BLOCKS and name not in AROUND and name != "a":
            continue
        if name in ("a", "p") and not tag[1] and open_tags and open_tags[-1][0] == "a":
            count[open_tags.pop()[0]] -= 1  # a link that was never closed
        place, aside = open_tags[-1][1:] if open_tags else (0, False)
        if tag[1]:
            while count[name]:
                count[other := open_tags.pop()[0]] -= 1
                if other == name:
                    break
        elif name not in VOID and name != "p":
            if name in MAIN and not place:
                place = mains = mains + 1
            aside = aside or name in AROUND or name == "header" and not place or any(
                not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", "".join(filter(None, m)).lower()))
                for m in NAMED.findall(tag[3])) and name not in ("html", "body", "a")
            open_tags.append((name, place, aside))
            count[name] += 1
        if name != "a":
            place, aside = open_tags[-1][1:] if open_tags else (0, False)
            found.append(Block(place, aside))
    if at < len(page):
        found[-1].text.append(html.unescape(page[at:]))
    joined = [(b, " ".join("".join(b.text).split())) for b in found]
    return [(b.place, b.aside, text, b.linked / len(text)) for b, text in joined if text]


def first_label(aside: bool, text: str, links: float) -> bool | None:
    """Whether a block belongs to the main text, judged on its own; None if that is unclear."""
    if aside or links > LINKS:
        return False
    if len(text) < SHORT:
        return None
    words = WORD.findall(text.lower())
    density = sum(map(STOP_WORDS.__contains__, words)) / max(1, len(words))
    if density >= MANY or density >= FEW and len(text) >= LONG:
        return True
    return None


def main_text(page: str | None) -> str:
    """The blocks of the main text in page order, joined by one space."""
    found = blocks(page or "")
    labels = [first_label(*b[1:]) for b in found]
    undecided = all(label is None for label in labels)
    settled = list(labels)
    for step in (1, -1):  # the distance and label of the nearest decided block before and after each
        near: dict[int, tuple[int, bool]] = {}
        for i in range(len(found))[::step]:
            place = found[i][0]
            if labels[i] is not None:
                near[place] = (i, labels[i])
            elif step == 1:
                settled[i] = near.get(place)
            else:
                sides = [n for n in (settled[i], near.get(place)) if n]
                # Without a decided neighbour, what stands in a main element belongs to it.
                settled[i] = min(sides, key=lambda n: (abs(n[0] - i), not n[1]))[1] if sides else bool(place) or undecided
    return " ".join(text for (*_, text, _), kept in zip(found, settled, strict=True) if kept)


def extract_main_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """Columns ``keep`` beside ``text``, the main text of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out.  Character references are decoded, and white
    space inside a block becomes one space.  Neighbours count within one main
    element (``article`` or ``main``) or outside of all.  A page without any
    decided block keeps its unclear ones.  A null or empty page gives an empty
    text; repeated rows repeat, and an empty table gives an empty result.  A
    page is worked on as a whole, so a task needs room for its longest page.
    """
    return map_texts(pages, html_col, keep, "text string", lambda: lambda texts: [[main_text(t) for t in texts]])


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_main_text(table(spark, folder, "pages"), ["page_id", "url"]).withColumn(
        "n_chars", F.length("text").cast("bigint"))
