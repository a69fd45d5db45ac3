"""Language identification by cross-parsing.

Running text of each language is kept in a suffix automaton.  A text is parsed
into the longest phrases that the automaton contains, across words; the
language that needs the fewest phrases, each weighed by the information it
takes to point into the reference text, wins.

Texts are parsed as bytes of UTF-8, so an automaton's table is small for any
script, and many pieces of text take each step together."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcalc.llm.spread import limit_batches, returning_memory, uniform
from tagcalc.llm.words import text_bytes, text_slices
from tagcalc.session import cut_lineage

UNDETERMINED = "und"
NO_LETTERS = r"\P{L}+"
#: Bytes that are parsed in one go; a phrase ends with its piece.
PIECE = 512


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the
    substrings of `text`; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for letter in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at < 0:
            continue
        target = moves[at][letter]
        if length[target] != length[at] + 1:
            copy = len(moves)
            moves.append(dict(moves[target]))
            link.append(link[target])
            length.append(length[at] + 1)
            while at >= 0 and moves[at].get(letter) == target:
                moves[at][letter] = copy
                at = link[at]
            link[target] = copy
            target = copy
        link[new] = target
    return moves


class Parser:
    """Counts the longest-match phrases of texts in each language's text."""

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        texts = [references[name].encode() for name in self.languages]
        self.bits = np.log2([len(text) + 2.0 for text in texts])
        # Bytes that no reference has share code 0 and lead nowhere.
        self.code = np.zeros(256, np.int16)
        used = sorted(set(b"".join(texts)))
        self.code[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        tables, self.start = [], []
        for text in texts:
            moves = suffix_automaton(text)
            table = np.zeros((len(moves), self.width), np.int32)
            first = sum(map(len, tables))
            self.start.append(first)
            for state, ways in enumerate(moves):
                table[state, self.code[list(ways)]] = [first + to for to in ways.values()]
            tables.append(table)
        self.table = np.concatenate(tables).reshape(-1)
        self.start = np.array(self.start)[:, None]

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases of each text (its bytes lie between two bounds) in each
        language.  A phrase goes on while the automaton has a way; a byte that
        the language lacks is a phrase alone."""
        pieces = -(-np.diff(bounds) // PIECE)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        starts = bounds[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        sizes = np.minimum(bounds[owner + 1] - starts, PIECE)
        order = np.argsort(-sizes, kind="stable")
        owner, starts, sizes = owner[order], starts[order], sizes[order]
        at = np.repeat(self.start, len(owner), axis=1)
        count = np.zeros(at.shape, np.int64)
        codes = self.code[data]
        for step in range(sizes.max(initial=0)):
            alive = np.searchsorted(-sizes, -step)  # pieces longer than `step`
            code = codes[starts[:alive] + step]
            to = self.table[at[:, :alive] * self.width + code]
            fresh = (to == 0) | (at[:, :alive] == self.start)
            count[:, :alive] += fresh
            begun = self.table[self.start * self.width + code]
            at[:, :alive] = np.where(fresh, np.where(begun == 0, self.start, begun), to)
        return np.array([np.bincount(owner, weights=c, minlength=len(pieces)) for c in count])

    def classify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and, from 0 (tie) to 1, how far the next one trails."""
        letters = plain_letters(texts)
        known = pc.not_equal(letters, "").to_numpy(zero_copy_only=False)
        costs = self.phrases(*text_bytes(letters)) * self.bits[:, None]
        best = costs.argmin(axis=0)
        ranked = np.sort(costs, axis=0)
        trail = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(ranked) > 1 else np.ones(len(letters))
        return [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known)], np.where(known, trail, 0.0)


def plain_letters(texts: pa.Array) -> pa.Array:
    """Texts in lower case with one space for everything between letters."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), NO_LETTERS, " "), " ")


@lru_cache(maxsize=1)
def load_parser(references: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(dict(references))


def learn_texts(labelled: DataFrame, documents: int = 60, letters: int = 400) -> dict[str, str]:
    """Reference text of each language: up to `letters` characters from each of
    about `documents` labelled documents drawn per language.  Both bounds hold
    whatever the size of the table.  Rows without a language are not used."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    counts = cut_lineage(labelled.groupBy("lang").count())  # written, so that Spark knows its size and need not shuffle texts to it
    drawn = labelled.join(counts, "lang").where(uniform("doc_id") * F.col("count") < documents)
    found = drawn.select("lang", F.left(F.trim(F.regexp_replace(F.lower("text"), NO_LETTERS, " ")), F.lit(letters)).alias("text"))
    references: dict[str, list[str]] = {}
    for row in found.collect():
        references.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(sorted(texts)) for lang, texts in references.items()}


def language_of(text: str, references: dict[str, str]) -> Column:
    """A struct of `lang` and `score` for a whole text.  A text that is null or
    has no letters is `und` with score 0; so is every text if there is nothing
    to learn from."""
    learned = tuple(sorted(references.items()))

    @returning_memory
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            langs, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            if learned and len(batch):
                found = [load_parser(learned).classify(part["text"]) for part in text_slices(pa.record_batch([batch], ["text"]), "text")]
                langs, scores = [lang for f in found for lang in f[0]], np.concatenate([f[1] for f in found])
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    limit_batches(SparkSession.active())
    # Marked as not deterministic, so that a filter on the result does not run it again.
    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(F.col(text).cast("string"))
