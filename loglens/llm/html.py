"""Main text of web pages by a recurrent labeller of their blocks.

A page is read as its sequence of text blocks in page order. Each block is
described by the tags and class names on its path, by its hashed words, by its
length and by how much of it is link text. A bidirectional LSTM in numpy reads the
whole sequence and labels every block as main text or not, so that a block is
judged in the context of the entire page.

Training pages label themselves: blocks inside an article or main element are main
text unless something on their path is named as a menu, notice, advertisement and
so on. Varied copies teach the labeller what those names mean where it has not met
them: runs of blocks move into containers of other names, and content containers
are renamed or removed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")
# Elements that hold no other elements: all up to their end tag is their content, and never text of the page.
RAW = frozenset("script style title textarea iframe".split())
# Elements with others inside whose content is never text of the page.
UNSEEN = frozenset("noscript template svg select option button object".split())
# Elements that do not interrupt a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = ("article", "main", "content", "post", "entry", "story", "body-text")
# Names of what surrounds the main text of a page.
AROUND = (
    "nav menu navigation breadcrumb header masthead footer aside sidebar widget ad ads advert advertisement sponsored promo banner "
    "cookie consent notice alert popup modal newsletter subscribe signup login search form comment comments reply discussion disqus "
    "share social related recommended copyright legal pagination tags"
).split()
SURROUNDING = frozenset(AROUND)
MOST = 0.8  # share of the text that an element must hold to count as the frame of all of it
PATH, WORDS, HIDDEN = 512, 64, 24
LEAST_STEPS = 200  # updates of the labeller, however few pages there are


@dataclass
class Block:
    """A text block: its words joined by single spaces, the names on its path, and the share of link text."""

    text: str
    path: frozenset[str]
    links: float


def names(tag: str, attributes: str) -> frozenset[str]:
    """The tag and the words of its class, id and role."""
    if "=" not in attributes:
        return frozenset([tag])
    found = " ".join(value for match in NAMES.findall(attributes) for value in match)
    return frozenset([tag, *WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", found).lower())])


@dataclass
class Element:
    """An element with the place of its parent in the page's list of elements, and the names of its own."""

    tag: str
    parent: int
    names: frozenset[str]


def frames(elements: list[Element], sizes: list[int]) -> set[int]:
    """The elements around the page's main text and what surrounds it alike, whose names thus don't tell them apart.

    These are html, body and all that encloses the page's article or main element:
    the one inside the fewest elements named as surroundings, then the longest. A
    page without one is framed by the elements that hold most of its text.
    `sizes` gives the length of the text in each element.
    """
    found = {i for i, element in enumerate(elements) if element.tag in ("html", "body")}
    depth, marked = [0] * len(elements), []
    for i, element in enumerate(elements[1:], 1):
        surrounds = not SURROUNDING.isdisjoint(element.names)
        depth[i] = depth[element.parent] + (surrounds and i not in found)
        if element.tag in ("article", "main") and sizes[i] and not surrounds:
            marked.append(i)
    if not marked:
        return found | {i for i, size in enumerate(sizes) if size > MOST * sizes[0]}

    def above(i: int) -> set[int]:
        out = set()
        while i := elements[i].parent:
            out.add(i)
        return out

    first = min(marked, key=lambda i: (depth[i], -sizes[i]))
    found |= above(first)
    for i in marked:  # an article that fills the main element
        if i > first and sizes[i] > MOST * sizes[first] and first in (enclosing := above(i)):
            found |= enclosing
    return found


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and stray tags are tolerated."""
    found: list[tuple[str, int, float]] = []
    elements = [Element("", 0, frozenset())]
    open_tags: list[tuple[str, int]] = [("", 0)]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    unseen = 0  # place among the open tags of the outermost element whose content is not text of the page

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, open_tags[-1][1], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while match := TOKEN.search(page, at):
        start, end_tag, tag, attributes = match.start(), *match.groups()
        if start > at and not unseen:
            parts.append(page[at:start])
            linked += in_link * (start - at)
        at = match.end()
        if not tag:
            continue
        tag = tag.lower()
        drawn = tag == "svg" or (unseen and open_tags[unseen][0] == "svg")
        if drawn and attributes.endswith("/"):
            continue  # only elements of drawings and formulas can close themselves
        if tag in RAW and not end_tag:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if tag in INLINE:
            if tag == "a" and not unseen:
                in_link = not end_tag
            if (tag in EMPTY or tag == "mtd") and not unseen:
                parts.append(" ")
            continue
        if end_tag:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if not unseen or 0 < depth < unseen:
                flush()
            if depth:
                del open_tags[depth:]
                unseen = unseen if depth > unseen else 0
            continue
        if unseen and (open_tags[unseen][0] == "option" or open_tags[unseen][0] == tag == "button"):
            del open_tags[unseen:]  # its end tag may be left out
            unseen = 0
        if unseen or tag in UNSEEN:
            if tag not in EMPTY:
                if tag == "option" and open_tags[-1][0] == tag:
                    open_tags.pop()
                unseen = unseen or len(open_tags)
                open_tags.append((tag, open_tags[-1][1]))
            continue
        flush()
        if tag not in EMPTY:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th") and open_tags[-1][0] == tag:
                open_tags.pop()  # its end tag may be left out
            elements.append(Element(tag, open_tags[-1][1], names(tag, attributes)))
            open_tags.append((tag, len(elements) - 1))
    if not unseen:
        parts.append(page[at:])
    flush()

    sizes = [0] * len(elements)
    for text, i, _ in found:
        sizes[i] += len(text)
    for i in range(len(elements) - 1, 0, -1):
        sizes[elements[i].parent] += sizes[i]
    around_all, paths = frames(elements, sizes), [frozenset()]
    for i, element in enumerate(elements[1:], 1):
        above, own = paths[element.parent], element.names - SURROUNDING if i in around_all else element.names
        paths.append(above if own <= above else above | own)
    return [Block(text, paths[i], links) for text, i, links in found]


def word_shares(texts: list[str]) -> np.ndarray:
    """For each text (words joined by single spaces), the share of its words in each of WORDS hash buckets, and their log count."""
    data = np.frombuffer(("\n".join(texts).lower() + "\n").encode(), np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)  # inside the word
    weights = np.cumprod(np.full(int(place.max()) + 1, 0x01000193, np.uint32), dtype=np.uint32)  # FNV's prime
    sums = np.add.reduceat(data * weights[place], starts, dtype=np.uint32)
    hashed = ((sums * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
    text = np.cumsum(data[ends] == 10) - (data[ends] == 10)
    counts = np.bincount(text * WORDS + hashed % WORDS, minlength=len(texts) * WORDS).reshape(-1, WORDS)
    total = counts.sum(axis=1, keepdims=True)
    return np.concatenate([counts / total, np.log1p(total) / 5], axis=1)


def features(pages: list[list[Block]], paths: dict[frozenset[str], np.ndarray]) -> list[np.ndarray]:
    """For each page, one row per block."""
    every = [block for page in pages for block in page]
    out = np.zeros((len(every), PATH + WORDS + 2), np.float32)
    if every:
        out[:, PATH:-1] = word_shares([block.text for block in every])
    for row, block in zip(out, every):
        if block.path not in paths:
            paths[block.path] = np.unique([zlib.crc32(name.encode()) % PATH for name in block.path]).astype(np.int64)
        row[paths[block.path]] = 1
        row[-1] = block.links
    return np.split(out, np.cumsum([len(page) for page in pages])[:-1])


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(place, page, feature) filled with zeros, and the number of blocks of each page."""
    sizes = np.array([len(page) for page in pages])
    out = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        out[: len(page), i] = page
    return out, sizes


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def turned(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each page's blocks in reverse order, padding left in place."""
    place = np.arange(len(x))[:, None]
    return x[np.where(place < sizes, sizes - 1 - place, place), np.arange(len(sizes))]


def lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states for every place, and what the backward pass needs."""
    inputs = x @ w + b
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, steps = [], []
    for gates in inputs:
        gates = gates + h @ u
        i, f, o = (sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before = (h, c)
        c = f * c + i * g
        h = o * np.tanh(c)
        states.append(h)
        steps.append((i, f, o, g, c, *before))
    return np.array(states), steps


def lstm_gradients(x: np.ndarray, u: np.ndarray, steps: list, back: np.ndarray) -> list[np.ndarray]:
    """Gradients of w, u and b, given those of the hidden states."""
    through = np.zeros((*back.shape[:2], 4 * HIDDEN), np.float32)
    dh = dc = np.zeros_like(back[0])
    du = np.zeros_like(u)
    for t in range(len(steps) - 1, -1, -1):
        i, f, o, g, c, h_before, c_before = steps[t]
        dh, tanh_c = dh + back[t], np.tanh(c)
        dc = dc + dh * o * (1 - tanh_c**2)
        gates = np.concatenate(
            [dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1
        )
        through[t] = gates
        du += h_before.T @ gates
        dh, dc = gates @ u.T, dc * f
    flat = through.reshape(-1, 4 * HIDDEN)
    return [x.reshape(-1, x.shape[2]).T @ flat, du, flat.sum(axis=0)]


class Labeller:
    """Bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        width = PATH + WORDS + 2

        def weights(rows: int, columns: int) -> np.ndarray:
            return random.normal(0, (2 / (rows + columns)) ** 0.5, (rows, columns)).astype(np.float32)

        one = lambda: [weights(width, 4 * HIDDEN), weights(HIDDEN, 4 * HIDDEN), np.zeros(4 * HIDDEN, np.float32)]
        self.parameters = [*one(), *one(), weights(2 * HIDDEN, 1), np.zeros(1, np.float32)]

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, tuple]:
        ahead, ahead_steps = lstm(x, *self.parameters[:3])
        reverse = turned(x, sizes)
        behind, behind_steps = lstm(reverse, *self.parameters[3:6])
        both = np.concatenate([ahead, turned(behind, sizes)], axis=2)
        return (both @ self.parameters[6] + self.parameters[7])[:, :, 0], (both, ahead_steps, reverse, behind_steps)

    def gradients(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        scores, (both, ahead_steps, reverse, behind_steps) = self.forward(x, sizes)
        inside = np.arange(len(x))[:, None] < sizes
        error = ((sigmoid(scores) - labels) * inside / inside.sum()).astype(np.float32)[:, :, None]
        back = error @ self.parameters[6].T
        return [
            *lstm_gradients(x, self.parameters[1], ahead_steps, back[:, :, :HIDDEN]),
            *lstm_gradients(reverse, self.parameters[4], behind_steps, turned(back[:, :, HIDDEN:], sizes)),
            (both * error).sum(axis=(0, 1))[:, None], error.sum(axis=(0, 1)),
        ]

    def main_text(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks are main text."""
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        start = 0
        while start < len(order):  # pages of like length together, in batches of bounded size
            stop = start + 1
            while stop < len(order) and len(pages[order[stop]]) * (stop + 1 - start) <= 20_000:
                stop += 1
            group = order[start:stop]
            if len(pages[group[-1]]):
                x, sizes = padded([pages[i] for i in group])
                scores = self.forward(x, sizes)[0]
                for column, i in enumerate(group):
                    out[i] = scores[: sizes[column], column] > 0
            start = stop
        return out


def own_label(block: Block) -> bool:
    return any(name in block.path for name in CONTENT) and not any(name in block.path for name in AROUND)


def varied(page: list[Block], labels: np.ndarray, random: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The page with its content container renamed, some of its blocks moved into other containers, and at times a frame with such a name around all."""
    away, labels = frozenset(CONTENT) | frozenset(AROUND), labels.copy()
    new = frozenset(["div", str(random.choice(CONTENT))] if random.random() < 0.7 else ["div"])
    kept = random.random() < 0.5
    out = [Block(b.text, b.path if kept else (b.path - away) | new, b.links) if label else b for b, label in zip(page, labels)]
    for _ in range(int(random.integers(0, 4))):
        start = int(random.integers(0, len(page)))
        around = frozenset([str(random.choice(["div", "section", "aside", "form", "ul", "p"])), str(random.choice(AROUND))])
        for i in range(start, min(len(page), start + int(random.integers(1, 5)))):
            out[i] = Block(out[i].text, out[i].path | around, out[i].links)
            labels[i] = False
    if random.random() < 0.2:
        frame = frozenset(["div", str(random.choice(AROUND))])
        out = [Block(b.text, b.path | frame, b.links) for b in out]
    return out, labels


def train(pages: list[str], copies: int = 4, epochs: int = 5, rate: float = 0.01, seed: int = 5) -> Labeller | None:
    """A labeller taught by those `pages` that mark their main text; None if none does."""
    random = np.random.default_rng(seed)
    examples, paths = [], {}
    for page in map(blocks, pages):
        labels = np.array([own_label(block) for block in page], bool)
        if labels.any():
            for copy in range(copies + 1):
                seen, truth = varied(page, labels, random) if copy else (page, labels)
                examples.append((features([seen], paths)[0], truth))
    if not examples:
        return None
    labeller = Labeller(seed)
    first = [np.zeros_like(p) for p in labeller.parameters]
    second = [np.zeros_like(p) for p in labeller.parameters]
    step, size = 0, 32
    epochs = max(epochs, -(-LEAST_STEPS // -(-len(examples) // size)))  # few pages are seen more often
    for epoch in range(epochs):
        # pages of like length share a batch, so that little of it is padding
        order = sorted(random.permutation(len(examples)), key=lambda i: len(examples[i][1]))
        for start in random.permutation(range(0, len(order), size)):
            batch = [examples[i] for i in order[start : start + size]]
            x, sizes = padded([seen for seen, _ in batch])
            labels = np.zeros(x.shape[:2], np.float32)
            for i, (_, truth) in enumerate(batch):
                labels[: len(truth), i] = truth
            step += 1
            pace = rate * (1 - epoch / epochs)
            for p, m, v, g in zip(labeller.parameters, first, second, labeller.gradients(x, sizes, labels)):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return labeller


def train_on(pages: DataFrame, html: str = "html", sample: int = 300, longest: int = 200_000, seed: int = 5) -> Labeller | None:
    """Train on a random sample of at most `sample` different pages of up to `longest` characters each.

    The pages with the smallest hashes are drawn. Only hashes are compared to find
    them, so that no other page leaves its task.
    """
    usable = pages.where(F.length(html).between(1, longest)).select(F.xxhash64(F.lit(seed), html).alias("draw"), F.col(html).alias("html"))
    last = usable.select("draw").distinct().orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    drawn = usable.where(F.col("draw") <= F.lit(last)).groupBy("draw").agg(F.min("html").alias("html")).orderBy("draw")
    return train([row.html for row in drawn.collect()], seed=seed)


def extract(html: Column, labeller: Labeller | None) -> Column:
    """The main text of each page: its blocks in order, joined by line feeds; empty if there is none.

    Character references are decoded and white space inside a block becomes one
    space. A null page is empty. Without a labeller, blocks count as main text
    unless something on their path is named as surrounding it.
    """

    @F.arrow_udf("string")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        paths: dict[frozenset[str], np.ndarray] = {}
        for batch in batches:
            out: list[str] = []
            for start in range(0, len(batch), 200):
                pages = [blocks(page or "") for page in batch[start : start + 200].to_pylist()]
                if labeller:
                    main = labeller.main_text(features(pages, paths))
                else:
                    main = [[not any(name in block.path for name in AROUND) for block in page] for page in pages]
                out += ["\n".join(b.text for b, keep in zip(page, kept) if keep) for page, kept in zip(pages, main)]
            yield pa.array(out, pa.string())

    return compute(html)
