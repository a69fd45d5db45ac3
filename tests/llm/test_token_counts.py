"""Token counts against the tokenizer itself, over made-up texts."""

import random

import pytest
from tokenizers import Tokenizer

from tagcalc.llm import token_counts
from tagcalc.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def make_texts():
    draw = random.Random(8)
    letters = [chr(i) for i in range(0x3000)] + list(" \n\t\x1c\x85\xa0'sdltrevm12ab.,!?") * 400
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(3000)]
    return texts + ["", None, "<|endoftext|> it's <|endoftext|>", "new \U0001fae8 \U00016ea0a ՘b", "Word " * 400_000, " " * 1_200_000 + "x", "a" * 100_000, "日本語" * 1000]


def test_counts_equal_the_library(spark, library):
    texts = make_texts()
    rows = [(i if i % 50 else None, text, -1) for i, text in enumerate(texts)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(6), tokenizer_file()).collect()
    size = lambda text: (len((text or "").encode()), library(text))
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in found) == sorted((i or -1, *size(text)) for i, text, _ in rows)


def test_whole_tokens_encode_alone_as_one(library):
    whole = token_counts.whole_tokens(tokenizer_file())
    assert len(whole) > 40_000 and all(library(text) == 1 for text in random.Random(1).sample(whole, 3000))


def test_no_texts(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0
