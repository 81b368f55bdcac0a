"""The main text of a web page, found by composite text density.

Every element gets a density: its characters per tag, lowered by the share of
them that are links. An article is where the densities of an element's children
add up to the most. The lowest density on the way from there up to the body is
the threshold that any other part of the page must reach to belong to it.

What is never article text is left out first: menus, page headers and footers,
sidebars, notices, adverts, forms, reader comments, scripts and styles, known by
their elements, roles, class names and ids.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold readable text.
UNREAD = frozenset("audio canvas head iframe math noscript object script style svg template title video".split())
# Elements, roles and words in class names and ids that mark what surrounds an article.
AROUND = frozenset("aside button dialog footer form menu nav select textarea".split())
ROLES = frozenset("alertdialog banner complementary contentinfo dialog navigation search".split())
NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
replies share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table
tbody td tfoot th thead tr ul""".split())
# A start tag of these ends an open element of the others, up to the nearest of their container.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}


class _Page(HTMLParser):
    """The elements of a page in order, each with its parent, and the text between them by element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.around = ["html"], [0], [False]
        # Pieces of text with the element each is in; None separates blocks.
        self.texts: list[tuple[int, str | None]] = []
        self.open, self.count_open = [0], Counter(["html"])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and tag in self.tags:
            return
        if tag in BLOCKS:
            self._end({"p"}, {"td", "th", "table", "button"})
            self.texts.append((self.open[-1], None))
        if tag in ENDS:
            self._end(*ENDS[tag])
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.around.append(tag in AROUND or _marks_surroundings(attrs))
        if tag == "br":
            self.texts.append((self.open[-1], " "))
        if tag not in EMPTY:
            self.open.append(len(self.tags) - 1)
            self.count_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.texts.append((self.open[-1], None))
        if tag not in ("html", "body"):
            self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, and all in it, unless one of ``within`` comes first."""
        if not any(self.count_open[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[at]]
            if tag in tags:
                self.count_open.subtract(self.tags[node] for node in self.open[at:])
                del self.open[at:]
                return
            if tag in within:
                return


def _marks_surroundings(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        value = value or ""
        if name in ("class", "id"):
            if not NAMES.isdisjoint(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())):
                return True
        elif name == "role" and value.strip().lower() in ROLES or name == "hidden":
            return True
        elif name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True
    return False


def _density(chars: int, tags: int, link_chars: int, links: int, linked: float) -> float:
    """Characters per tag, more if few of them are links; ``linked`` is the page's share of characters in links.

    One is added inside the logarithms, so that it is defined for pages without links.
    """
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + linked * chars + math.e)
    return chars / max(tags, 1) * math.log(1 + chars / max(link_chars, 1) * max(tags, 1) / max(links, 1)) / math.log(1 + base)


def extract(html: str) -> str:
    """The main text of one page; empty if it has none."""
    page = _Page()
    page.feed(html)
    # A tag or comment that the end of the page cuts off is no text.
    if not re.match(r"<[!/?A-Za-z]", page.rawdata):
        page.close()
    tags, parents, n = page.tags, page.parents, len(page.tags)

    # What surrounds the article, unless the page's heading or main part is in it; then it is only a wrapper.
    wraps = [tag in ("h1", "main") for tag in tags]
    for node in range(n - 1, 0, -1):
        wraps[parents[node]] |= wraps[node]
    inside, left_out, link = [False] * n, [False] * n, [False] * n
    for node in range(1, n):
        up, tag = parents[node], tags[node]
        inside[node] = inside[up] or tag in ("article", "main")
        link[node] = link[up] or tag == "a"
        left_out[node] = (left_out[up] or tag in UNREAD or page.around[node] and not wraps[node]
                          or tag == "header" and not inside[up] and not wraps[node])

    chars, count, link_chars, links = [0] * n, [0] * n, [0] * n, [0] * n
    for node, text in page.texts:
        if text and not left_out[node]:
            size = len(text.strip())
            chars[node] += size
            link_chars[node] += size * link[node]
    for node in range(n - 1, 0, -1):
        if not left_out[node]:
            up = parents[node]
            chars[up] += chars[node]
            link_chars[up] += link_chars[node]
            count[up] += count[node] + 1
            links[up] += links[node] + (tags[node] == "a")
    if not chars[0]:
        return ""
    linked = link_chars[0] / chars[0]
    density = [_density(c, t, lc, a, linked) if c else 0.0 for c, t, lc, a in zip(chars, count, link_chars, links, strict=True)]
    total = [0.0] * n
    for node in range(1, n):
        total[parents[node]] += density[node]

    marked = [False] * n
    if articles := [node for node in range(n) if tags[node] == "article" and chars[node]] or [
            node for node in range(n) if tags[node] == "main" and chars[node]]:
        marked[max(articles, key=lambda node: total[node] + density[node])] = True
    else:
        # The densest subtree below each element, the element itself if none is denser.
        densest = list(range(n))
        for node in range(n - 1, 0, -1):
            if total[densest[node]] >= total[densest[parents[node]]] and total[densest[node]] > total[parents[node]]:
                densest[parents[node]] = densest[node]
        node, threshold = densest[0], density[0]
        while node:
            threshold = min(threshold, density[node])
            node = parents[node]
        reached = [True] * n
        for node in range(n):
            reached[node] = reached[parents[node]] and density[node] >= threshold
            if reached[node] and chars[node]:
                marked[densest[node]] = True
    for node in range(1, n):
        marked[node] |= marked[parents[node]]

    blocks = [""]
    for node, text in page.texts:
        if text is None:
            blocks.append("")
        elif marked[node] and not left_out[node]:
            blocks[-1] += text
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def main_text(html: Column) -> Column:
    """The main text of a page: one line per block, white space inside a block as one space.

    Character references are decoded. A null or empty page, and one without
    readable text, has an empty text.
    """
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "") for page in pages], pa.string())

    return text(html.cast("string"))
