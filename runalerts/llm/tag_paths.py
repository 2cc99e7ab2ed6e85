"""Main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root. Articles put long, punctuated text on
few paths; menus, notices and footers put short text on others. Per page and path the text
length and the punctuation are summed and divided by the number of text nodes, both ratios are
smoothed over neighbouring paths, fused into one score, and compared with the page's best path.
Paths over the threshold are content, and so are their siblings in the same container, which
brings in headings and short lists. So are headlines and other text that stand beside that container,
anywhere up to the <article> or <main> around it; on pages without these, headlines alone. Containers whose tag, class, id or role says that they hold
something else (menus, adverts, comments, forms) score nothing, nor do paths made of links.

Such names also stand on wrappers of the whole page, as in "with-sidebar". So a container is never
left out if it holds the page's <main> or longest <article>, or on a page without these, if it
holds most of the text. Comments and teasers are often articles too, which is why not any will do.

Defined results: NULL, empty and text-free pages give an empty text. Unclosed tags end with
their container; paths are numbered, so that thousands of them, each inside the last, cost no more
than others. Repeated rows give the same text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.2
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br img".split()
)
NO_TEXT_TAGS = set("head title script style noscript template button select option textarea iframe svg object audio video canvas".split())
OTHER_TAGS = set("nav header footer aside form dialog menu".split())
OTHER_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist "
    "consent contentinfo cookie cookies complementary disqus footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notification popup promo promoted related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
MAIN_TAGS = {"article", "main"}
# Names that say what a page has or lacks, such as "no-comments", do not say what the container holds.
_STATES = re.compile(r"(?<!\S)(?:with|without|has|have|no|not|is|hide|show)[-_]\S*")
_NAMES = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟]")


class _Tree:
    """Numbered nodes below a root 0, which carry a value and know the node above them."""

    def __init__(self) -> None:
        self.above, self.value = [0], [""]

    def add(self, above: int, value: str) -> int:
        self.above.append(above)
        self.value.append(value)
        return len(self.above) - 1

    def chain(self, node: int) -> Iterator[int]:
        """The node and those above it, without the root."""
        while node:
            yield node
            node = self.above[node]


class _Open(NamedTuple):
    """An open tag: its path, whether page text can never stand in it, and the innermost doubted container."""

    tag: str
    path: int
    other: bool
    doubted: int


class _Node(NamedTuple):
    """A piece of text: where it stands, the number of its block, and whether it is a link."""

    path: int
    other: bool
    doubted: int
    block: int
    text: str
    linked: bool


class _Page(HTMLParser):
    """Text nodes in page order, the paths of tags they hang on, and containers that may hold something else."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Open("", 0, False, 0)]
        self.open: Counter = Counter()
        self.block = 0
        self.nodes: list[_Node] = []
        self.paths, self.containers = _Tree(), _Tree()
        self.known: dict[tuple[int, str], int] = {}
        self.outer = [0]  # for each path its outermost <article> or <main>

    def _path(self, above: int, tag: str) -> int:
        if tag in INLINE:
            return above
        if (above, tag) not in self.known:
            path = self.known[above, tag] = self.paths.add(above, tag)
            self.outer.append(self.outer[above] or (path if tag in MAIN_TAGS else 0))
        return self.known[above, tag]

    def _add(self, text: str, linked: bool) -> None:
        _, path, other, doubted = self.stack[-1]
        self.nodes.append(_Node(path, other, doubted, self.block, text, linked))

    def settled(self) -> list[_Node]:
        """The nodes that can be content: those outside containers of something else."""
        sizes, above = [0] * len(self.containers.above), self.containers.above
        for node in self.nodes:
            if not node.other and not node.linked:
                sizes[node.doubted] += len(node.text.strip())
        for number in range(len(sizes) - 1, 0, -1):
            sizes[above[number]] += sizes[number]
        mains = [number for number, tag in enumerate(self.containers.value) if tag in MAIN_TAGS]
        if full := [number for number in mains if sizes[number]]:
            best = max(full, key=lambda number: (self.containers.value[number] == "main", sizes[number]))
            kept = {*mains, *self.containers.chain(best)}
        else:
            kept = {*mains, *(number for number, size in enumerate(sizes) if size > sizes[0] / 2)}
        fine = [True] * len(sizes)
        for number in range(1, len(sizes)):
            fine[number] = fine[above[number]] and number in kept
        return [node for node in self.nodes if not node.other and fine[node.doubted]]

    def _close(self, place: int) -> None:
        self.open.subtract(entry.tag for entry in self.stack[place:])
        del self.stack[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.block += 1
            # A new paragraph or list item ends the open one of its kind, if no container stands between.
            for place in range(len(self.stack) - 1, 0, -1):
                name = self.stack[place].tag
                if name == "p" or name == tag == "li":
                    self._close(place)
                if name not in INLINE:
                    break
        if tag == "br":
            self._add(" ", False)
        if tag in VOID:
            return
        said = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        named = tag not in ("html", "body", "article", "main") and not OTHER_NAMES.isdisjoint(_NAMES.findall(_STATES.sub(" ", said)))
        _, path, other, doubted = self.stack[-1]
        if tag in OTHER_TAGS and not (tag == "header" and self.outer[path]) or named or tag in MAIN_TAGS:
            doubted = self.containers.add(doubted, tag)
        self.stack.append(_Open(tag, self._path(path, tag), other or tag in NO_TEXT_TAGS or hidden, doubted))
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if self.open[tag] > 0:
            self._close(next(place for place in range(len(self.stack) - 1, 0, -1) if self.stack[place].tag == tag))

    def handle_data(self, data: str) -> None:
        self._add(data, self.open["a"] > 0)


def content_paths(page: _Page, nodes: list[_Node], threshold: float = THRESHOLD) -> set[int]:
    """The paths whose smoothed and fused ratios reach the threshold, with their siblings and headlines."""
    tree = page.paths
    sums: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for node in nodes:
        if size := len(node.text.strip()):
            own = sums[node.path]
            own[0] += size
            own[1] += len(_PUNCTUATION.findall(node.text))
            own[2] += 1
            own[3] += size * node.linked
    paths = [p for p, own in sums.items() if own[3] <= own[0] / 2]
    if not paths:
        return set()
    ratios = [(sums[p][0] / sums[p][2], (1 + sums[p][1]) / sums[p][2]) for p in paths]
    scores = {}
    for i, path in enumerate(paths):
        near = ratios[max(0, i - 1) : i + 2]
        length, marks = ((2 * ratios[i][k] + sum(r[k] for r in near)) / (2 + len(near)) for k in (0, 1))
        scores[path] = length * marks * (10 if page.outer[path] else 1) * sums[path][0] ** 0.5
    best = max(scores.values())
    homes = {
        p if tree.value[p] in ("article", "main", "body") else tree.above[p] for p, s in scores.items() if s >= threshold * best
    }
    within, around = [node in homes for node in range(len(tree.above))], set()
    for node in range(1, len(within)):
        within[node] |= within[tree.above[node]]
    for home in homes:
        for node in tree.chain(home):
            if node in around:
                break
            around.add(node)

    def beside(path: int) -> bool:
        above = tree.above[path]
        return above in around and (page.outer[above] > 0 or tree.value[path] == "h1")

    return {p for p in paths if within[p] or beside(p)}


def main_text(html: str | None) -> str:
    """The page's article: blocks in page order, white space inside a block as single spaces."""
    page = _Page()
    page.feed(html or "")
    page.close()
    nodes = page.settled()
    chosen = content_paths(page, nodes)
    blocks: dict[int, list[str]] = defaultdict(list)
    for node in nodes:
        if node.path in chosen:
            blocks[node.block].append(node.text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(text for text in joined if text)


def extract(html: Column) -> Column:
    """Main text of each page."""

    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return F.arrow_udf(extracted, "string")(html.cast("string"))
