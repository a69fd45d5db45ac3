"""Token counts of whole texts, merging only what has to be merged.

Byte-level BPE cuts a text into pre-tokens (a word with the space before it, a
run of digits, ...) and merges each alone.  A pre-token that is a token itself
needs no merging, so every string of the vocabulary is tried once, before any
text is read; those proved to encode alone as one token are counted by looking
them up, and only the other pre-tokens are merged.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tagcalc.llm.spread import map_texts
from tagcalc.llm.tokens import byte_letters

#: How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of a text that are cut into pre-tokens at a time.
PART = 1 << 20
#: Merged pre-tokens that a task remembers, and the longest one.
REMEMBERED, LONGEST = 200_000, 64
#: A character before a space that another one follows: no pre-token goes on across its end.
WORD_END = re.compile(r"[^\s](?= [^\s])")


def whole_tokens(path: str) -> list[str]:
    """The texts that encode alone as one token: every string of the vocabulary
    is tried."""
    tokenizer = Tokenizer.from_file(path)
    letters = byte_letters()
    found = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        try:
            text = bytes(letters[c] for c in token).decode()
        except (KeyError, UnicodeDecodeError):  # part of a character, never a pre-token
            continue
        if len(tokenizer.model.tokenize(token)) == 1:
            found.append(text)
    return sorted(found)


def settled(text: str) -> bool:
    """Whether all characters have long been in Unicode.  Libraries of
    different age disagree on whether new ones are letters."""
    return text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text))


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file does, given the texts
    that are `whole` tokens.  The library itself encodes texts with an added
    token, such as an end mark, written in them and texts with characters new
    to Unicode; so it does all texts if the file is not plain byte-level BPE."""

    def __init__(self, path: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_file(path)
        self.whole = frozenset(whole)
        self.merged: dict[str, int] = {}
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        cut = self.tokenizer.pre_tokenizer
        self.plain = self.tokenizer.normalizer is None and isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space

    def count(self, text: str) -> int:
        if not self.plain or any(mark in text for mark in self.marks) or not settled(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        total = 0
        for part in parts(text):
            pieces = PRE_TOKEN.findall(part)
            rest = [piece for piece in pieces if piece not in self.whole]
            total += len(pieces) - len(rest) + sum(map(self._merge, rest))
        return total

    def _merge(self, piece: str) -> int:
        n = self.merged.get(piece)
        if n is None:
            n = len(self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))
            if len(piece) <= LONGEST:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                self.merged[piece] = n
        return n


def parts(text: str) -> Iterator[str]:
    """Cut a long text before a space between two other characters, about
    every PART characters, so that its pre-tokens don't all exist at once."""
    start = 0
    while len(text) - start > PART and (cut := WORD_END.search(text, start + PART)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokens of every document's whole text for a byte-level BPE file of the
    `tokenizers` library, without special tokens around it.

    A null text counts as empty: 0 bytes and 0 tokens.  Repeated rows give
    repeated rows, an empty table an empty one; columns other than `doc_id` and
    `text` are ignored.

    Columns: doc_id, n_bytes (of the text in UTF-8), n_tokens."""
    whole = whole_tokens(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_file, whole)
        for batch in batches:
            texts = batch["text"].fill_null("")
            n_tokens = pa.array((counter.count(text.as_py()) for text in texts), pa.int64())
            yield pa.record_batch([batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    docs = docs.select("doc_id", "text")
    return map_texts(docs, count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
