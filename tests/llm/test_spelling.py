"""Spelling groups against comparing all pairs of words.  The words are made
up for the tests."""

import random

from tagcalc.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def make_words(seed, size, letters="abcdeéÿ×"):
    draw = random.Random(seed)
    words = {"".join(draw.choices(letters, k=draw.randint(1, 7))) for _ in range(size)}
    for word in list(words)[: size // 2]:
        at = draw.randrange(len(word) + 1)
        words.add(word[:at] + draw.choice(letters) + word[at + draw.randint(0, 1) :])
    words |= {"x" * n for n in range(1, 9)} | {"long" * 5_000, "long" * 5_000 + "s", "日本語", "日本", "😀a", "😀b"}
    return {word: draw.choice([1, 1, 2, 3, 4, 4, 9, 20, 50]) for word in sorted(words)}


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    counts = make_words(3, 1200)
    near = {a: [b for b in counts if abs(len(a) - len(b)) < 2 and a != b and len(a) < 100 and one_edit(a, b)] for a in counts}
    near["long" * 5_000], near["long" * 5_000 + "s"] = ["long" * 5_000 + "s"], ["long" * 5_000]
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    words = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()], "word string, n int, form string").repartition(5)
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == want
    # Small blocks: every block of a cell must still meet all visitors.
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 60)
    monkeypatch.setattr(spelling, "PAIRS", 50)
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == want


def test_words_without_neighbours(spark):
    rows = spelling.group_variants(spark.createDataFrame([(None, 3), ("", 9), ("a", 2), ("bcd", 1)], "word string, n long")).collect()
    assert {tuple(r) for r in rows} == {(None, None, None, 3, 0, None), ("", None, "", 9, 0, None), ("a", None, "a", 2, 0, None), ("bcd", None, "bcd", 1, 0, None)}
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_and_their_counts(spark):
    rows = [(1, "Ça VA, ça va! ÉTÉ", 0), (None, "x1ça÷b_ça", 0), (2, None, 0), (3, "", 0)]
    words = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string, word int"))
    assert sorted(r["word"] for r in words.collect()) == sorted(["Ça", "va", "ça", "va", "ÉtÉ", "x", "ça÷b", "ça"])
    assert {tuple(r) for r in spelling.count_words(words, 2, 2).collect()} == {("va", 2), ("ça", 2)}
