"""Spelling variants: words that differ by one inserted, deleted or replaced
character, grouped under the spelling that is used most.

Every word has a vector of letter-group counts.  One insertion or deletion
changes one count by one; a replacement raises one count and lowers another.
So the vectors of near words differ by a surplus of one, a deficit of one, or
both, whatever the order of the letters.  The vectors form a trie, one level
for each group; a depth-first search goes down it with a budget of one surplus
and one deficit, and the words at the leaves are compared letter by letter.

The top levels of the trie (length and three coarse counts) divide the work
among tasks: a word visits the cells that its budget reaches.  A large cell is
cut into blocks, each searched by every block of its visitors, so a task's
share is bounded whatever the words are."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcalc.session import cut_lineage

#: A word is a run of these characters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letter groups of the trie, frequent letters first; any other character belongs to one of OTHERS more groups.
GROUPS = "entaiorhuscldgbfmzwyxqvpkj"
OTHERS = 6
#: Coarse groups whose counts choose a word's cell.
COARSE = ["eiu", "nrl", "ta"]
#: Letters of the words in a block, at most (one longer word is a block alone), and pairs that the search holds at a time.
BLOCK_LETTERS = 400_000
PAIRS = 1 << 20

NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def words_of(docs: DataFrame) -> DataFrame:
    """A row for every word of every text, with A-Z in lower case: doc_id,
    word.  A null text has none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


def count_words(words: DataFrame, least_length: int, least_n: int) -> DataFrame:
    """Distinct words of at least `least_length` characters that occur at least
    `least_n` times: word, n."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_n)


# ---------------------------------------------------------------- cells


def _moves() -> list[tuple[int, ...]]:
    """Changes of (length, coarse counts) that one edit can make, each up to
    its reverse: the words of every near pair meet in one cell only."""
    found = set()
    for change in product((-1, 0, 1), repeat=len(COARSE)):
        if change.count(1) <= 1 and change.count(-1) <= 1:
            if -1 not in change:
                found.add((1, *change))
            if change >= (0,) * len(change):
                found.add((0, *change))
    return sorted(found)


def _cell(counts: list[Column]) -> Column:
    return F.struct(*[c.cast("int").alias(f"c{i}") for i, c in enumerate(counts)])


def _blocks(words: DataFrame) -> DataFrame:
    """Words as residents of their own cell and visitors of the cells that one
    edit reaches: block, visiting, own (whether the cell is the word's own),
    word, n.  Every visitor meets every resident of a cell in one block."""
    length = F.length("word")
    counts = [length - F.length(F.translate("word", letters, "")) for letters in COARSE]
    homes = words.select("word", "n", F.lit(True).alias("own"), _cell([length, *counts]).alias("cell"))
    moves = F.explode(F.array(*[F.struct(F.lit(not any(move)).alias("own"), _cell([F.lit(m) for m in move]).alias("by")) for move in _moves()]))
    moved = _cell([F.col(f"cell.c{i}") + F.col(f"move.by.c{i}") for i in range(len(COARSE) + 1)])
    visits = homes.withColumn("move", moves).select("word", "n", "move.own", moved.alias("cell"))
    # How many blocks the residents and the visitors of a cell fill.
    blocks = F.ceil(F.sum(length) / BLOCK_LETTERS).cast("int")
    inside = cut_lineage(homes.groupBy("cell").agg(blocks.alias("home_blocks")))
    outside = cut_lineage(visits.groupBy("cell").agg(blocks.alias("visit_blocks")))
    sizes = cut_lineage(inside.join(outside, "cell"))  # written, so that Spark can broadcast it or split a cell's rows

    def spread(rows: DataFrame, mine: str, theirs: str, visiting: bool) -> DataFrame:
        own_block = F.pmod(F.xxhash64("word"), F.col(mine)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(theirs) - 1))
        rows = rows.join(sizes, "cell").select("cell", own_block.alias("_mine"), each.alias("_theirs"), F.lit(visiting).alias("visiting"), "own", "word", "n")
        first, second = ("_theirs", "_mine") if visiting else ("_mine", "_theirs")
        # The cell is part of the key, not a key of its own: the join's partitions by cell would do for that, and keep a cell's blocks together.
        return rows.select(F.struct("cell", F.col(first).alias("home"), F.col(second).alias("visit")).alias("block"), "visiting", "own", "word", "n")

    return spread(homes, "home_blocks", "visit_blocks", False).unionByName(spread(visits, "visit_blocks", "home_blocks", True))


# --------------------------------------------------------------- search


class _Words:
    """Words of a block: their letters as rows of `letters` (padded with 0),
    and the trie of their letter-group counts."""

    def __init__(self, words: pa.Array):
        self.words = words
        texts = words.to_pylist()
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        row = np.repeat(np.arange(len(texts)), self.sizes)
        column = np.arange(len(codes)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.letters = np.zeros((len(texts), int(self.sizes.max())), np.uint32)
        self.letters[row, column] = codes
        groups = len(GROUPS) + codes % OTHERS
        for i, letter in enumerate(GROUPS):
            groups[codes == ord(letter)] = i
        width = len(GROUPS) + OTHERS
        counts = np.bincount(row * width + groups, minlength=len(texts) * width).reshape(-1, width)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        # Words of equal vectors share a leaf; a node is a distinct beginning of the vectors.
        new = np.ones(len(counts), bool)
        new[1:] = (counts[1:] != counts[:-1]).any(axis=1)
        self.leaf_starts = np.append(np.flatnonzero(new), len(counts))
        counts = counts[new]
        self.levels, node = [], np.zeros(len(counts), np.int64)
        for level in range(width):
            keys, index = np.unique(node * STEP + counts[:, level], return_inverse=True)
            self.levels.append((keys, np.searchsorted(keys, np.arange(node[-1] + 2) * STEP)))
            node = index

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All children of the nodes: index into `nodes`, child, its count."""
        keys, starts = self.levels[level]
        counts = starts[nodes + 1] - starts[nodes]
        parent, child = _expand(starts[nodes], counts)
        return parent, child, keys[child] % STEP

    def child(self, level: int, nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The child of each node with the given count, or -1."""
        keys = self.levels[level][0]
        wanted = nodes * STEP + counts
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (counts >= 0), at, -1)


#: Larger than any count of letters in a word.
STEP = 1 << 32


def _expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index i repeated counts[i] times, beside starts[i], starts[i] + 1, ..."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts - starts, counts)


def _pairs_within_budget(visitors: _Words, homes: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves whose counts differ by at most one surplus and one
    deficit, by a depth-first search down both tries at once.  Node pairs go
    down together in bundles of at most PAIRS, the deepest bundle first."""
    levels = len(homes.levels)
    start = np.zeros(1, np.int64)
    stack = [(0, start, start, start)]
    while stack:
        level, a, b, spent = stack.pop()
        if len(a) > PAIRS:
            half = len(a) // 2
            stack += [(level, a[half:], b[half:], spent[half:]), (level, a[:half], b[:half], spent[:half])]
        elif level == levels:
            yield a, b
        elif len(a):
            parent, child, count = visitors.children(level, a)
            found = []
            for change, cost in ((0, 0), (1, 1), (-1, 2)):
                able = np.flatnonzero(spent[parent] & cost == 0)
                other = homes.child(level, b[parent[able]], count[able] + change)
                hit = other >= 0
                able = able[hit]
                found.append((child[able], other[hit], spent[parent[able]] | cost))
            stack.append((level + 1, *map(np.concatenate, zip(*found))))


def _one_edit_apart(a: _Words, i: np.ndarray, b: _Words, j: np.ndarray) -> np.ndarray:
    """Whether the words i of a and j of b differ by exactly one edit: their
    common beginning and end together cover all but one letter of the longer."""
    width = min(a.letters.shape[1], b.letters.shape[1])
    x, y = a.letters[i], b.letters[j]
    longest = np.maximum(a.sizes[i], b.sizes[j])
    same = x[:, :width] == y[:, :width]
    ahead = np.where(same.all(axis=1), width, same.argmin(axis=1))
    back = np.arange(1, width + 1)
    ends = np.take_along_axis(x, np.maximum(a.sizes[i][:, None] - back, 0), 1) == np.take_along_axis(y, np.maximum(b.sizes[j][:, None] - back, 0), 1)
    behind = np.where(ends.all(axis=1), width, ends.argmin(axis=1))
    equal = (a.sizes[i] == b.sizes[j]) & (ahead >= longest)
    return ~equal & (np.abs(a.sizes[i] - b.sizes[j]) <= 1) & (ahead + behind >= longest - 1)


def _near_in_block(table: pa.Table) -> pa.Table:
    """Both directions of every near pair of a visitor and a resident."""
    table = table.combine_chunks()
    visiting = table["visiting"].to_numpy(zero_copy_only=False)
    rows = [np.flatnonzero(visiting), np.flatnonzero(~visiting)]
    if not all(map(len, rows)):
        return NEAR.empty_table()
    parts = [table.take(r) for r in rows]
    a, b = (_Words(p["word"].combine_chunks()) for p in parts)
    own = parts[0]["own"].to_numpy(zero_copy_only=False)
    left, right = [], []
    for leaf_a, leaf_b in _pairs_within_budget(a, b):
        for i, j in _members(a, leaf_a, b, leaf_b):
            # One edit leaves the first or the last letter of a word as it is, unless it has only one.
            first, last = a.letters[i, 0] == b.letters[j, 0], a.letters[i, a.sizes[i] - 1] == b.letters[j, b.sizes[j] - 1]
            near = np.flatnonzero(first | last | (a.sizes[i] + b.sizes[j] == 2))
            i, j = i[near], j[near]
            near = _one_edit_apart(a, i, b, j)
            left.append(i[near])
            right.append(j[near])
    i, j = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
    first, second = (p.select(["word", "n"]) for p in parts)
    x, y = first.take(i), second.take(j)
    # Within a word's own cell, its partner visits as well and gives the other direction.
    other = np.flatnonzero(~own[i])
    both = [[x["word"], y["word"], y["n"]], [y["word"].take(other), x["word"].take(other), x["n"].take(other)]]
    return pa.concat_tables([pa.table(columns, NEAR) for columns in both])


def _members(a: _Words, leaf_a: np.ndarray, b: _Words, leaf_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of words in the pairs of leaves, about PAIRS words of ten letters at a time."""
    count_a, count_b = np.diff(a.leaf_starts)[leaf_a], np.diff(b.leaf_starts)[leaf_b]
    part = np.cumsum(count_a * count_b) // max(1, 10 * PAIRS // b.letters.shape[1])
    for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
        at, i = _expand(a.leaf_starts[leaf_a[rows]], count_a[rows])
        again, j = _expand(b.leaf_starts[leaf_b[rows]][at], count_b[rows][at])
        yield a.order[i[again]], b.order[j]


# --------------------------------------------------------------- forms


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words (word, n) that differ by exactly one
    inserted, deleted or replaced character, in both directions: word, near,
    near_n."""
    blocks = _blocks(words)
    return blocks.groupBy("block").applyInArrow(_near_in_block, "word string, near string, near_n long")


def group_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of `words` (word, n; each word once).

    A word's form is its near word with the largest n (of equal ones the first
    in code-point order), if that n is at least twice its own; otherwise it has
    none and is its own root.  As n at least doubles from form to form, every
    word has a root, found in a few passes.  Null and empty words have no near
    words.

    Columns: word, form, root, n, n_near (near words), form_n."""
    words = cut_lineage(words.select("word", F.col("n").cast("long").alias("n")))
    near = near_words(words.where("word <> ''")).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    found = words.join(near, "word", "left")
    usual = -F.col("best.less") >= 2 * F.col("n")
    found = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    return found.join(_roots(found.where("form is not null").select("word", "form")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: word, root.  Every pass doubles
    the number of steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if not roots.where("moved").limit(1).count():
            return roots.select("word", "root")
        roots = roots.select("word", "root")
