"""Byte-level BPE token ids of whole texts, fast enough for a whole corpus."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

#: How byte-level BPE splits text before merging; possessive, so no character is tried twice.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: What SPLIT takes for white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: SPLIT steps back through a run of white space before another character, which fails beyond a million.
LONG_RUN = 100_000
LONG_SPACE = re.compile(f"[{SPACE}](?<![{SPACE}]{{2}})[{SPACE}]{{{LONG_RUN - 1},}}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, the others for U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def cut_long_spaces(text: str) -> Iterator[str]:
    """Parts of a text without a long run of white space before another
    character.  The cuts are before the last character of such runs, where
    SPLIT cuts as well, so the parts have the same ids as the whole."""
    start = 0
    for run in LONG_SPACE.finditer(text) if len(text) > LONG_RUN else ():
        if run.end() < len(text):
            yield text[start : run.end() - 1]
            start = run.end() - 1
    yield text[start:]


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """A function from text to its ids as little-endian unsigned 32-bit
    integers, for a byte-level BPE file of the `tokenizers` library whose ids
    follow the order of its merges.  `tokenizers` reads the file; the merging
    runs in `tiktoken`, which gives the same ids several times faster.
    An added token of the file, such as an end mark, that is written in a text
    gets its own id."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    added = {token.content: (i, token) for i, token in tokenizer.get_added_tokens_decoder().items()}
    if any(token.lstrip or token.rstrip or token.single_word for _, token in added.values()):  # these depend on the text around them
        return lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    letters = byte_letters()
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
    encode = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    ids_of = {content: array("I", [i]).tobytes() for content, (i, _) in added.items()}
    marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None

    def ids(text: str) -> bytes:
        parts = marks.split(text) if marks else [text]
        return b"".join(ids_of.get(part) or b"".join(array("I", encode(p)).tobytes() for p in cut_long_spaces(part)) for part in parts)

    return ids


def id_width(path: str, *others: int) -> int:
    """Bytes that hold any id of a tokenizer file and the others: 2 or 4."""
    from tokenizers import Tokenizer

    return 2 if max(Tokenizer.from_file(path).get_vocab_size(), *others) < 1 << 16 else 4
