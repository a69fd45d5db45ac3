"""Main text of web pages.

A page is read into its leaf blocks of text.  A linear-chain conditional
random field labels them as article or not, from the elements around a block
and from its text, and Viterbi decoding finds the likeliest labels of the page
as a whole."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagcalc.llm.spread import map_texts

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt s samp small span strike strong sub sup time tt u var wbr br img".split())
INLINE |= set("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics annotation annotation-xml".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style template noscript title iframe svg object canvas textarea select".split())
#: Any other element ends the head, whose end tag may be left out.
HEAD = set("head html base basefont bgsound link meta title noscript noframes style script template".split())
#: A start tag ends these open elements, whose end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


class Blocks(HTMLParser):
    """Splits a page into leaf blocks: the text between two tags of block
    elements, white space as one space, character references decoded."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.parts: list[str] = []
        self.linked = self.unseen = 0
        self.in_link = self.in_head = False
        self.feed(page)
        self.close()
        self.end_block()

    def handle_starttag(self, tag, attributes):
        if self.in_head and (tag == "body" or tag not in HEAD and not self.unseen):
            self.handle_endtag("head")
        self.in_head = self.in_head or tag == "head"
        if tag in UNSEEN:
            self.unseen += tag not in EMPTY
        if tag in INLINE:
            self.in_link = tag == "a" or self.in_link
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag not in ("html", "body"):
            ended = ENDS.get(tag, ()) if tag in ENDS else {"p"}
            if self.open and self.open[-1][0] in ended | {"p"}:
                self.open.pop()
        if tag not in EMPTY:
            named = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role"))
            words = {f"name {w.lower()}" for w in NAMES.findall(named)}
            self.open.append((tag, (f"in {tag}", *sorted(words)), any(k == "main" for k, _ in attributes)))

    def handle_startendtag(self, tag, attributes):
        if tag in EMPTY or tag not in UNSEEN:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag):
        if tag == "head" and self.in_head:
            self.in_head, self.unseen = False, 0
        if tag in UNSEEN:
            self.unseen = max(0, self.unseen - 1)
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if self.in_head and not self.unseen and data.strip():
            self.handle_endtag("head")
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) * self.in_link

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            around = {f for _, features, _ in self.open for f in features}
            own = self.open[-1][0] if self.open else "none"
            size = min(6, (text.count(" ") + 1).bit_length())
            links = min(4, 4 * self.linked // len(text))
            self.found.append(Block(text, [*sorted(around), f"own {own}", f"words {size}", f"links {links}", f"sentence {text[-1] in '.!?:…'}", f"copyright {'©' in text}"], any(main for *_, main in self.open)))
        self.parts, self.linked, self.in_link = [], 0, False


@dataclass
class ChainField:
    """Scores of the labels 0 (other) and 1 (article): a weight for each
    feature in favour of 1, and one for each pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    steps: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in b.features) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of all blocks together (Viterbi)."""
        best, back = [0.0, 0.0], []
        for i, score in enumerate(self.scores(blocks)):
            came = [max((0, 1), key=lambda a: best[a] + self.steps[a][b]) for b in (0, 1)] if i else [0, 1]
            best = [best[came[b]] + (self.steps[came[b]][b] if i else 0.0) + b * score for b in (0, 1)]
            back.append(came)
        label, labels = int(best[1] > best[0]), []
        for came in reversed(back):
            labels.append(label)
            label = came[label]
        return labels[::-1]

    def learn(self, pages: list[list[Block]], passes: int = 12, rate: float = 0.2, decay: float = 1e-3) -> ChainField:
        """Climb the likelihood of the pages' labels, a page at a time."""
        for _ in range(passes):
            for blocks in pages:
                score, n = self.scores(blocks), len(blocks)
                forward, backward = [[0.0, score[0]]], [[0.0, 0.0]]
                both = lambda x, y: max(x, y) + math.log1p(math.exp(-abs(x - y)))
                for s in score[1:]:
                    f = forward[-1]
                    forward.append([both(f[0] + self.steps[0][b], f[1] + self.steps[1][b]) + b * s for b in (0, 1)])
                for s in reversed(score[1:]):
                    g = backward[-1]
                    backward.append([both(self.steps[a][0] + g[0], self.steps[a][1] + s + g[1]) for a in (0, 1)])
                backward.reverse()
                total = both(*forward[-1])
                for i, block in enumerate(blocks):
                    off = block.main - math.exp(forward[i][1] + backward[i][1] - total)
                    for f in block.features:
                        self.weights[f] += rate * (off - decay * self.weights[f])
                change = [[0.0, 0.0], [0.0, 0.0]]
                for i in range(1, n):
                    change[blocks[i - 1].main][blocks[i].main] += 1
                    for a in (0, 1):
                        for b in (0, 1):
                            change[a][b] -= math.exp(forward[i - 1][a] + self.steps[a][b] + b * score[i] + backward[i][b] - total)
                for a in (0, 1):
                    for b in (0, 1):
                        self.steps[a][b] += rate * change[a][b] / n
        return self


def labelled_pages(copies: int = 12, seed: int = 7) -> list[str]:
    """Training pages: every layout, filled with made-up words of varying
    number.  Elements that hold the article carry the attribute `main`."""
    layouts = re.findall(r"<page>(.*?)</page>", Path(__file__).with_name("page_layouts.html").read_text(), re.S)
    draw = random.Random(seed)

    def words(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(1, 10))) for _ in range(n))

    def fill(found: re.Match) -> str:
        size = int(found[2])
        return words(size) if found[1] == "[" else words(max(1, round(size * draw.uniform(0.3, 2)))).capitalize() + draw.choice([".", ".", "?", "", " |", "..."])

    return [re.sub(r"([\[{])(\d+)[\]}]", fill, layout) for _ in range(copies) for layout in layouts]


def train(pages: list[str]) -> ChainField:
    return ChainField().learn([blocks for page in pages if (blocks := Blocks(page).found)])


def main_text(page: str, model: ChainField) -> str:
    blocks = Blocks(page).found
    return "\n".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)


def extract_pages(pages: DataFrame, model: ChainField) -> DataFrame:
    """Add `text`, the article of the whole `html`, a line per block; empty if
    the page has none or is null.  Other columns pass through, except one
    called `text`, which is replaced."""
    weights, steps = dict(model.weights), model.steps
    pages = pages.drop("text").withColumn("html", F.col("html").cast("string"))
    fields = StructType([*pages.schema, StructField("text", StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ChainField(weights, steps)
        for batch in batches:
            texts = [main_text(html.as_py() or "", model) for html in batch["html"]]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return map_texts(pages, extract, fields)
