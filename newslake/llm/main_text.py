"""Main text of web pages by two-pass block rules.

A page becomes a list of text blocks. Structure removes what is never article text: menus,
footers, forms, scripts, adverts, notices, comment sections. The first pass decides the other
blocks by link density, length and the density of stop words. Blocks too short to judge
then take the label of the nearest decided neighbour. Where no block is good by these rules,
link density and length alone decide.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.session import bound_arrow_batches, spread

#: Frequent function words of English, French, German, Spanish and Portuguese.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he in is it of on or that the this to was were with
au aux avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une
als auf aus das dem den der die ein eine einen er es für im ist mit nicht sich sie und von zu
al como con del el las lo los más no para por se su una y
ao com da das do dos e em mais não na nas o os ou um uma
""".split())

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements whose content is not markup and never text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg math object".split())
#: Elements that end a block but hold no others open: their end tags are often missing.
BREAKS = frozenset("p li h1 h2 h3 h4 h5 h6 hr dt dd tr pre blockquote address figcaption caption option".split())
CONTAINERS = frozenset("html body div section article main nav header footer aside form menu ul ol dl table tbody thead tfoot figure details dialog fieldset center select datalist".split())
CELLS = frozenset("br td th".split())
FURNITURE = frozenset("nav footer aside form menu dialog fieldset select datalist".split())
MENUS = frozenset("nav header footer menu".split())
_ROLE = r"""(?:ads?|adsbygoogle|advert\w*|banner|breadcrumbs?|byline|comments?|comment-?list|contentinfo|cookies?|consent|disclaimer|disqus|footer|header|masthead|menu|
    modal|nav|navbar|navigation|newsletter|notices?|pagination|paywall|popup|promo\w*|recommend\w*|related|replies|respond|responses?|search|share|sharing|sidebar|skip|
    social|sponsor\w*|subscribe|subscription|tags|toolbar|widget)"""
_BESIDE = r"(?:reader|user|site|page|main|post|entry|article|top|bottom|left|right|primary|secondary|area|bar|box|buttons?|form|icons?|inline|links?|list|posts|section|signup|slot|unit|\d+)"
_WITHIN = r"(?:container|wrapper|wrap|block|body|content|inner|item|thread|holder|text)"
#: Classes, ids and roles that name furniture and at most its place before and its parts after: "sidebar-content" is a
#: piece of a sidebar, while "content-sidebar-wrap" and "has-sidebar" hold what stands beside one.
ROLES = re.compile(rf"(?:^|\s)(?:{_BESIDE}[_-]+)*{_ROLE}(?:[_-]+(?:{_ROLE}|{_BESIDE}|{_WITHIN}))*(?:$|\s)", re.I | re.X)

LONG, SHORT = 140, 60
LINKED, STOPPED = 0.5, 0.2


@dataclass
class TextBlock:
    text: str
    linked: float  # part of the characters that lie in links
    article: int  # 0 outside articles, else 1 and one more for each piece of furniture around the article


def text_blocks(page: str) -> list[TextBlock]:
    """The blocks of a page outside its furniture, in page order."""
    blocks: list[TextBlock] = []
    parts: list[str] = []
    in_links = 0
    link = False
    open_: list[tuple[str, bool, int]] = []  # element, whether it is furniture, its text's ``article``
    at = 0

    def close() -> None:
        nonlocal in_links, parts
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(TextBlock(text, min(1.0, in_links / len(text)), open_[-1][2] if open_ else 0))
        parts, in_links = [], 0

    while match := TOKEN.match(page, at):
        at = match.end()
        end, name, attributes = match.groups()
        hidden = bool(open_) and open_[-1][1]
        if name is None:
            piece = match[0]
            if not hidden and not piece.startswith(("<!", "<?")):
                parts.append(piece)
                in_links += len(piece.strip()) if link else 0
            continue
        name = name.lower()
        if name in RAW:
            if not end and not attributes.endswith("/"):
                stop = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = stop.end() if stop else len(page)
        elif name == "a":
            link = not end
        elif name in CELLS:
            parts.append(" ")
        elif name in BREAKS:
            close()
            link = False
        elif name in CONTAINERS:
            close()
            link = False
            if end:
                names = [o[0] for o in open_]
                if name in names:
                    del open_[len(names) - 1 - names[::-1].index(name):]
                continue
            article = open_[-1][2] if open_ else 0
            own = " ".join(v.strip("\"'") for _, v in ATTRIBUTE.findall(attributes))
            if name in ("article", "main"):
                # An article within a menu or header means that an end tag is missing.
                # Within other furniture it counts where the page has no better one.
                within = [h and o not in MENUS for o, h, _ in open_]
                hidden, article = False, 1 + sum(h and not before for before, h in zip([False, *within], within, strict=False))
            elif name not in ("html", "body"):
                hidden = hidden or name in FURNITURE or name == "header" and not article or bool(ROLES.search(own))
            open_.append((name, hidden, 0 if hidden else article))
    close()
    return blocks


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by empty lines; empty if there is none."""
    blocks = text_blocks(page or "")
    best = min((b.article for b in blocks if b.article), default=0)
    blocks = [b for b in blocks if b.article == best]
    words = [[w.strip(".,;:!?\"'()") for w in block.text.lower().split()] for block in blocks]
    stops = [sum(w in STOP_WORDS for w in own) for own in words]
    plain = [i for i, block in enumerate(blocks) if block.linked <= LINKED]
    # Whether the page is in a language that the stop words cover.
    known = sum(stops[i] for i in plain) >= STOPPED / 2 * sum(len(words[i]) for i in plain)
    labels: list[bool | None] = []
    for block, own, n in zip(blocks, words, stops, strict=True):
        if block.linked > LINKED:
            labels.append(None if block.article and len(block.text) < SHORT else False)
        elif len(block.text) >= LONG and n >= STOPPED * len(own):
            labels.append(True)
        elif len(block.text) < LONG or block.article:
            labels.append(None)  # in an article, few stop words alone speak against nothing
        else:
            labels.append(not known or n >= STOPPED / 2 * len(own))
    if not any(labels):
        # A page of short paragraphs: links and length alone decide.
        for least in (SHORT, 1):
            good = [i for i in plain if len(blocks[i].text) >= least]
            if good:
                for i in good:
                    labels[i] = True
                break
    decided = [i for i, label in enumerate(labels) if label is not None]
    before = after = 0
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None and decided:
            while after < len(decided) and decided[after] < i:
                before, after = after, after + 1
            near = [decided[j] for j in {min(before, len(decided) - 1), min(after, len(decided) - 1)}]
            least = min(abs(j - i) for j in near)
            label = any(labels[j] for j in near if abs(j - i) == least)
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 500):
            part = batch.slice(a, 500)
            texts = [main_text(page.as_py()) for page in part.column("html")]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    ``text`` is the article: character references decoded, white space within a block one
    space, blocks joined by an empty line; empty for a null or empty page and where no block is
    article text. ``n_chars`` counts code points. Repeated rows are extracted each on its own; other
    columns are ignored.
    """
    bound_arrow_batches(pages.sparkSession, 16 << 20)
    rows = spread(pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")))
    return (rows.mapInArrow(_extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
