"""Operators against brute-force versions on small tables with odd rows.
All texts and pages here are made up for the tests."""

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagcalc.llm import exact_dedup, extraction, language, mixing, near_dedup, nearest, packing, passages, queries, sharding, token_files
from tagcalc.llm.perfect_hash import PerfectHash
from tagcalc.llm.spread import drop_matching, map_texts, uniform
from tagcalc.llm.tokens import load_encoder
from tagcalc.session import cut_lineage

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score int"


def corpus(seed=3):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéü", k=draw.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared, base = text(60), text(400)
    texts = [text(draw.randint(1, 200)) for _ in range(60)]
    texts += [texts[0], texts[0].upper(), texts[1], texts[1]]
    for rate in (0.002, 0.01, 0.03, 0.05, 0.08, 0.12) * 6:
        texts.append(" ".join(draw.choice(vocabulary) if draw.random() < rate else w for w in base.split()))
    texts += [text(20) + "  " + shared + "\n" + text(9), shared, shared + " " + text(30), text(5) + " " + shared + " " + shared]
    texts += [None, None, "", "", " \t\n", "x", "X", "x", "\x1c\xa0 ", "日本語 " * 3, text(30_000), " ".join(["same"] * 200), " ".join(["same"] * 120)]
    draw.shuffle(texts)
    return [(7 * i - 50, t, None if i % 9 == 0 else "en", [None, "a", "b", "ü", "c"][i % 5] if i % 3 else "b", i) for i, t in enumerate(texts)]


ROWS = corpus()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_shards_take_their_share_and_grow_by_moving_into_the_new_one_only(spark, empty):
    keys = spark.range(30_000).selectExpr("id as key")
    rows = sharding.shard_records(keys, "key", [1, 2, 0, 1]).withColumn("grown", sharding.shard_of("key", [1, 2, 0, 1, 1])).collect()
    places = defaultdict(list)
    for r in rows:
        places[r["shard"]].append(r["slot"])
        assert r["grown"] in (r["shard"], 4)
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    assert {k: round(len(v) / 7_500) for k, v in places.items()} == {0: 1, 1: 2, 3: 1}
    assert sharding.shard_records(empty, "doc_id", [1, 1]).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_of("key", [0, 0])


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("text", [" " * 1_200_000 + "x", "a" + "\n" * 1_100_000 + " b " + "\u3000 " * 600_000 + "\x1c" + " " * 150_000, "\t" * 100_000 + "1" + " " * 99_999 + "!"], ids=["spaces", "several kinds", "about the limit"])
def test_ids_of_long_white_space(encode, text):
    assert np.frombuffer(load_encoder(queries.tokenizer_file())(text), "<u4").tolist() == encode(text)[:-1]


@pytest.mark.parametrize("text", ["<|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n", "<|endoftext|", " " * 1_100_000 + "<|endoftext|>" + " " * 1_100_000 + "x"], ids=["alone", "several", "cut short", "in white space"])
def test_ids_of_end_marks_in_texts(encode, text):
    assert np.frombuffer(load_encoder(queries.tokenizer_file())(text), "<u4").tolist() == encode(text)[:-1]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    again = PerfectHash.from_arrays(PerfectHash.build(keys).to_arrays())
    assert sorted(again.number(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).number(keys)) == len(keys)


def test_token_files_return_every_document(spark, docs, encode, scratch_dir, empty):
    odd = spark.createDataFrame([(None, "no key", None, None, 0), (10**15, "twice", None, None, 0), (10**15, "<|endoftext|> it's", None, None, 0)], SCHEMA)
    layout = token_files.write_token_files(docs.union(odd), queries.tokenizer_file(), 2, scratch_dir + "/ids")
    found = by_id(token_files.read_token_files(layout, docs.select("doc_id")))
    start = len(encode("no key"))
    for doc_id, text, *_ in ROWS:
        ids = encode(text)
        assert np.frombuffer(found[doc_id]["token_ids"], "<u4").tolist() == ids and found[doc_id]["start"] == start
        start += len(ids)
    files = token_files.TokenFiles(layout)
    assert files.get(ROWS[3][0]).tolist() == encode(ROWS[3][1])
    assert files.get(-(10**12)) is None
    assert sorted(files.get(10**15).tolist()) == sorted(encode("twice") + encode("<|endoftext|> it's"))
    layout = token_files.write_token_files(empty, queries.tokenizer_file(), 2, scratch_dir + "/none")
    assert token_files.read_token_files(layout, docs.select("doc_id")).count() == 0


def test_token_files_go_where_spark_writes(spark):
    assert token_files.store_path(spark, "/shared/ids") == "file:/shared/ids"
    assert token_files.arrow_uri("s3a://bucket/ids") == "s3://bucket/ids"
    assert token_files.arrow_uri("hdfs://name/ids") == "hdfs://name/ids"


def test_language_is_right_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = queries.identify_languages(spark, folder).join(queries.read(spark, folder, "documents").select("doc_id", "lang", "n_chars"), "doc_id").where("held_out").collect()
    right = sum(r["lang_pred"] == r["lang"] for r in found)
    assert len(found) > 200 and right / len(found) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def count_phrases(text, reference):
    """Longest matches from left to right, by searching the reference."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in reference:
            end += 1
        count, at = count + 1, end
    return count


def test_language_counts_longest_matches():
    """Across words, and for texts of several pieces."""
    draw = random.Random(6)
    make = lambda letters, n: "".join(draw.choices(letters, k=n))
    references = {"a": make("abcdé ", 3000), "b": make("abxyü ", 2000)}
    parser = language.Parser(references)
    texts = [make("abcdxé ", draw.randint(1, 400)) for _ in range(50)] + ["", references["a"][100:350], make("abz ", 3 * language.PIECE + 7)]
    data = [text.encode() for text in texts]
    found = parser.phrases(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for text, *counts in zip(data, *found):
        pieces = [text[i : i + language.PIECE] for i in range(0, len(text), language.PIECE)]
        assert counts == [sum(count_phrases(piece, references[name].encode()) for piece in pieces) for name in "ab"]


def test_language_of_odd_texts(spark):
    references = {"en": "the cat sat on the mat and ran", "de": "die katze sitzt auf der matte und"}
    texts = ["The CAT sat!", "Die Katze sitzt.", None, "", "12 ...", "½ ² ①", "the cat sat on the mat " * 50_000, "ÿ"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "n int, text string")
    found = [tuple(r) for r in rows.select("n", language.language_of("text", references).alias("f")).select("n", "f.lang", "f.score").orderBy("n").collect()]
    assert [lang for _, lang, _ in found[:7]] == ["en", "de", "und", "und", "und", "und", "en"] and found[7][1] != "und"
    assert all(score == 0 for _, lang, score in found if lang == "und") and all(0 <= score <= 1 for *_, score in found)


def test_language_without_labels(docs, empty):
    assert language.learn_texts(empty) == {}
    assert docs.select(language.language_of("text", {}).alias("x")).where("x.lang <> 'und'").count() == 0


def fill(sizes, share):
    """Targets by raising the common level until all words are shared out."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], weight[s] * level) for s in sizes) < share * sum(sizes.values()) else (low, level)
    return {s: min(2 * sizes[s], weight[s] * low) for s in sizes}


def test_mix_meets_its_targets(spark, docs, empty):
    rows = by_id(mixing.mix(docs, [5, 2, 1], 1.5, 2))
    sizes, taken = Counter(), Counter()
    for doc_id, text, _, source, _ in ROWS:
        assert rows[doc_id]["size"] == len(WORD.findall(text or "")) and 0 <= rows[doc_id]["copies"] <= 2
        sizes[source] += rows[doc_id]["size"]
        taken[source] += rows[doc_id]["size"] * rows[doc_id]["copies"]
    targets = fill(sizes, 1.5)
    for r in rows.values():
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]], rel=1e-6)
    smallest = {s: min((r["size"] for r in rows.values() if r["source"] == s and r["size"]), default=0) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] + smallest[s] for s in sizes if s != ROWS[[len(r[1] or "") for r in ROWS].index(max(len(r[1] or "") for r in ROWS))][3])
    assert by_id(mixing.mix(docs.repartition(3), [5, 2, 1], 1.5, 2)) == rows
    assert mixing.mix(empty, [5, 2, 1], 1.5, 2).count() == 0


def test_mix_passes_over_documents_that_do_not_fit(spark):
    """Sources of many short documents and one with a third of all words,
    each against going through its documents one by one."""
    rows = [(1000 * s + i, "w " * (2_000 if i == 0 else 1 + i * 7 % 19), f"s{s:02}") for s in range(20) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = {r["doc_id"]: r["u"] for r in docs.select("doc_id", uniform("doc_id").alias("u")).collect()}
    sources = defaultdict(list)
    for r in mixing.mix(docs, [1], 0.5, 1).collect():
        sources[r["source"]].append(r)
    for found in sources.values():
        left, taken = found[0]["target"], set()
        for r in sorted(found, key=lambda r: order[r["doc_id"]]):
            if r["size"] <= left:
                left -= r["size"]
                taken.add(r["doc_id"])
        chosen = {r["doc_id"] for r in found if r["copies"]}
        assert taken <= chosen and len(chosen - taken) <= 1
        assert abs(sum(r["size"] * r["copies"] for r in found) - found[0]["target"]) <= 1


def test_mix_prefers_what_it_is_told_to(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'w w w' as text", "'s' as source")
    rows = mixing.mix(docs, [1], 0.3, 1, F.when(F.col("doc_id") % 2 == 0, 1.6).otherwise(0.4)).where("copies > 0").collect()
    assert sum(r["copies"] for r in rows) == 1200
    assert sum(r["doc_id"] % 2 == 0 for r in rows) > 850


def test_mix_takes_long_documents_less_often(spark, scratch_dir):
    rows = [(i, "w " * (10 if i % 50 else 20_000), "s") for i in range(6000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    taken = defaultdict(list)
    for r in queries.mix_sources(spark, scratch_dir).collect():
        taken[r["size"]].append(r["taken"] // r["size"])
    short, long = (np.mean(taken[size]) for size in (10, 20_000))
    assert short > 1.9 and 1.4 < long < 1.6  # half of the words are taken twice, mostly from long documents, as they hold nearly all


def test_nearest_equals_brute_force(spark, empty):
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(size=(700, 6)) * 3)
    vectors[100:130] = vectors[0]
    df = spark.createDataFrame([(i * 3, v.tolist()) for i, v in enumerate(vectors)] + [(9999, [1.0, 2.0])], "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in nearest.top_products(df, df["vec_id"] % 20 == 0, 7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    for i in range(0, 700, 20):
        scores = vectors @ vectors[i]
        best = sorted((j for j in range(700) if j != i), key=lambda j: (-scores[j], j))[:7]
        assert found[i * 3] == [(n + 1, j * 3, int(scores[j])) for n, j in enumerate(best)]
    assert len(found) == 35
    assert nearest.top_products(df.limit(0), df["vec_id"] > 0, 7).count() == 0


def test_nearest_skips_most_blocks_of_clustered_vectors():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 32)) * 64
    vectors = np.floor(centres[draw.integers(0, 40, 8_000)] + draw.normal(size=(8_000, 32)) * 12)
    ids, asked = np.arange(8_000) * 3, np.arange(0, 8_000, 40)
    query, found, score, scored = nearest.block_top(vectors[asked], ids[asked], vectors, ids, 10)
    assert scored < 0.5
    products = vectors[asked] @ vectors.T
    products[np.arange(len(asked)), asked] = -np.inf
    for i, q in enumerate(asked):
        best = np.lexsort((ids, -products[i]))[:10]
        assert set(zip(found[query == ids[q]], score[query == ids[q]])) == set(zip(ids[best], products[i][best]))


def test_nearest_shares_blocks_among_queries():
    """Vectors without clusters, so that every query scores most blocks: none
    of them gets a copy of a block.  k is larger than a block."""
    vectors = np.floor(np.random.default_rng(5).normal(size=(3_000, 32)) * 4)
    ids, k = np.arange(3_000)[::-1] * 3, nearest.BLOCK_ROWS + 6
    tracemalloc.start()
    query, found, score, _ = nearest.block_top(vectors, ids, vectors, ids, k)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < vectors.nbytes * nearest.BLOCK_ROWS / 2
    for i in range(0, 3_000, 100):
        products = vectors @ vectors[i]
        products[i] = -np.inf
        best = np.lexsort((ids, -products))[:k]
        assert set(zip(found[query == ids[i]], score[query == ids[i]])) == set(zip(ids[best], products[best]))


def test_unusable_vectors(spark):
    rows = [([1.0],), ([],), (None,), ([None, 1.0],), ([float("nan")],), ([float("inf")],)]
    df = spark.createDataFrame(rows, "v array<double>")
    assert [r[0] for r in df.select(nearest.usable("v")).collect()] == [True] + [False] * 5


def test_extraction_finds_articles_in_unseen_pages():
    model = extraction.train(extraction.labelled_pages())
    for page in extraction.labelled_pages(copies=3, seed=99):
        want = "\n".join(b.text for b in extraction.Blocks(page).found if b.main)
        assert extraction.main_text(re.sub(r" main(?=>)", "", page), model) == want


def test_extraction_reads_broken_markup(spark):
    model = extraction.train(extraction.labelled_pages())
    html = "<nav><a href=x>Home</a></nav><article><h1>On &amp; off</h1><script>var t='</p>'</script><p>One <b>bold\n  word<br>more and more of it.<p>Two &lt; three, and so it goes on.</article><footer>&copy; us"
    rows = [(1, html, "old"), (2, None, None), (3, "", None), (4, "<p><<<", None)]
    found = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, html string, text string"), model)
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts[1] == "On & off\nOne bold word more and more of it.\nTwo < three, and so it goes on."
    assert texts[2] == texts[3] == ""


def test_extraction_reads_pages_that_leave_out_the_end_of_the_head():
    rest = "<article><h1>On</h1><p>One more of it, and so it goes on.</p></article>"
    texts = lambda page: [b.text for b in extraction.Blocks(page).found]
    want = ["On", "One more of it, and so it goes on."]
    for head in ("<title>T</title>", "<title>T</title><body>", "<noscript><img src=x></noscript><title>T</title></head><body>", "<noscript><p>no<body>", "<meta charset=x>\n<style>p {}</style>\n"):
        assert texts(f"<html><head>{head}{rest}") == want, head
    assert texts("<head><title>T</title>Words <b>first</b><p>then") == ["Words first", "then"]


def test_extraction_keeps_formulas():
    page = "<article><p>So <math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow></math> holds.</p></article>"
    assert [b.text for b in extraction.Blocks(page).found] == ["So x=2 holds."]


def fold(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_exact_copies_equal_brute_force(docs, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[fold(text)].append(doc_id)
    found = by_id(exact_dedup.find_copies(docs))
    for doc_id, text, *_ in ROWS:
        group = groups[fold(text)]
        r = found[doc_id]
        assert (r["keep_id"], r["group_size"], bytes(r["digest"])) == (max(group), len(group), hashlib.sha256(fold(text).encode()).digest())
    assert exact_dedup.find_copies(empty).count() == 0


def test_filters_merge_without_loss():
    draw = np.random.default_rng(2)
    values = draw.integers(0, 50, 300)
    whole = exact_dedup.merge_counts(values, np.ones(300, np.int64))
    parts = [exact_dedup.merge_counts(v, np.ones(100, np.int64)) for v in np.split(values, 3)]
    merged = exact_dedup.merge_counts(*(np.concatenate(x) for x in zip(*parts)))
    assert all((a == b).all() for a, b in zip(whole, merged))


def test_fingerprints_are_counted_across_merges(monkeypatch):
    monkeypatch.setattr(exact_dedup, "LEAST_MERGE", 10)
    values = np.random.default_rng(2).integers(0, 200, 1_000).astype(np.uint64)
    for pieces in ([], np.array_split(values, 90), [values[:0], values]):
        found = exact_dedup.count_prints(iter(pieces))
        want = np.unique(np.concatenate([*pieces, values[:0]]), return_counts=True)
        assert [x.tolist() for x in found] == [x.tolist() for x in want]


def resident_mb(pid):
    with open(f"/proc/{pid}/statm") as statm:
        return int(statm.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_idle_workers_hold_no_free_memory(spark):
    measure = resident_mb

    def fill(batches):
        import sys

        import pyarrow as pa

        for batch in batches:
            before = measure(os.getpid())
            blocks = [b"x" * 64_000 for _ in range(5000)]
            sys.outlives_the_task = blocks[-1]  # the last block stays in use, so that the heap can't just shrink
            yield pa.RecordBatch.from_pydict({"pid": [os.getpid()], "before": [before], "full": [measure(os.getpid())]})

    row = map_texts(spark.range(1).coalesce(1), fill, "pid long, before double, full double").first()
    assert row["full"] > row["before"] + 200
    for _ in range(50):  # the worker ends its task after the row has arrived
        if (left := resident_mb(row["pid"])) < row["before"] + 100:
            break
        time.sleep(0.1)
    assert left < row["before"] + 100


def test_packing_leaves_no_gaps(docs, encode, empty):
    pieces = packing.cut_documents(docs, queries.tokenizer_file(), 2, 64)
    rows = packing.pack(pieces, 64).collect()
    of, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        of[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, *_ in ROWS:
        parts, at = [of[doc_id][i] for i in range(len(of[doc_id]))], 0
        for i, r in enumerate(parts):
            assert r["start"] == at and (r["length"] == 64 or i == 0)
            at += r["length"]
        assert np.frombuffer(b"".join(r["token_ids"] for r in parts), "<u4").tolist() == encode(text)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 64 + 1
    assert packing.pack(packing.cut_documents(empty, queries.tokenizer_file(), 2, 64), 64).count() == 0


def test_packing_moves_ids_in_two_bytes_each(docs, monkeypatch):
    moved = []
    monkeypatch.setattr(packing, "cut_lineage", lambda df: moved.append(cut_lineage(df)) or moved[-1])
    packed = packing.pack_documents(docs, queries.tokenizer_file(), 2, 64)
    assert moved[0].where("octet_length(token_ids) <> 2 * length").count() == 0
    assert packed.where("octet_length(token_ids) <> 4 * length").count() == 0


def shingles(text, size):
    words = WORD.findall(fold(text))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_equal_brute_force(docs, empty, size):
    sets = {doc_id: shingles(text, size) for doc_id, text, *_ in ROWS}
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    found = by_id(near_dedup.near_copies(docs, size, 80))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == {d: (len(sets[d]), top(d)) for d in sets}
    assert near_dedup.near_copies(empty).count() == 0


def test_passages_equal_brute_force(spark, docs, scratch_dir):
    words = {doc_id: WORD.findall(text or "") for doc_id, text, *_ in ROWS}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 49):
            first.setdefault(tuple(words[d][i : i + 50]), d)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = by_id(queries.remove_repeated_passages(spark, scratch_dir))
    changed = 0
    for d, w in words.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < d for j in range(i, i + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        changed += 0 < len(gone) < len(w)
        assert (found[d]["n_words"], found[d]["n_removed"], found[d]["kept_sha256"]) == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert changed > 3


def test_passages_of_an_empty_table(empty):
    assert all(part.count() == 0 for part in passages.repeated_passages(empty))


def test_drop_matching_keeps_null_keys(spark):
    rows = spark.createDataFrame([(i if i % 10 else None, i) for i in range(1000)], "k long, v long")
    left = drop_matching(rows, spark.range(300).selectExpr("id as k"), "k").collect()
    assert sorted(r["v"] for r in left) == [i for i in range(1000) if i % 10 == 0 or i >= 300]


def test_checksums_of_packed_pieces(spark, docs, scratch_dir, encode):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    texts = {r[0]: r[1] for r in ROWS}
    for r in queries.pack_documents(spark, scratch_dir).collect():
        ids = np.array(encode(texts[r["doc_id"]]) if len(texts[r["doc_id"]] or "") < 9000 else [], "<u4")[r["start"] : r["start"] + r["length"]]
        assert not len(ids) or zlib.crc32(ids.tobytes()) == r["ids_crc32"]


ODD = [(None, None, None, None, None), (None, "a b c d e f", None, None, None), (1, "a b c d e f", "en", None, 1), (1, "a b c d e f", "en", None, 1), (2, None, None, "s", None)]


def test_rows_without_ids_and_repeated_rows(spark, scratch_dir):
    docs = spark.createDataFrame(ODD, SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for query in (queries.shard_documents, queries.identify_languages, queries.mix_sources, queries.exact_copies, queries.pack_documents, queries.near_duplicates, queries.remove_repeated_passages):
        assert query(spark, scratch_dir).count() == len(ODD), query.__name__
    assert queries.store_token_ids(spark, scratch_dir).count() == 2


def test_pipeline_passes_on_what_it_keeps(spark, docs, scratch_dir):
    """Also with columns named like those that the stages work with."""
    pipeline = pytest.importorskip("corpus_pipeline")
    for name in ("found", "copies", "copy", "doc", "size", "target", "_near", "content"):
        docs = docs.withColumn(name, F.col("doc_id"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    seen, kept = {r[0] for r in ROWS}, docs
    for name, stage in pipeline.STAGES:
        kept = stage(spark, kept, scratch_dir)
        if name != pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns, name
        left = {r["doc_id"] for r in kept.select("doc_id").collect()}
        assert left <= seen and left, name
        seen = left
    assert os.path.exists(scratch_dir)


def test_pipeline_ends_in_token_ids(spark, docs, scratch_dir, encode):
    pipeline = pytest.importorskip("corpus_pipeline")
    parts = defaultdict(dict)
    for r in pipeline.pack_sequences(spark, docs, scratch_dir).collect():
        parts[r["doc_id"]][r["piece"]] = r["token_ids"]
    for doc_id, text, *_ in ROWS:
        assert np.frombuffer(b"".join(ids for _, ids in sorted(parts[doc_id].items())), "<u4").tolist() == encode(text)


def test_pipeline_keeps_documents_without_known_languages(spark, docs, scratch_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    kept = by_id(pipeline.identify_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), scratch_dir))
    assert set(kept) == {r[0] for r in ROWS if any(c.isalpha() for c in r[1] or "")}
    assert all(r["lang"] is None for r in kept.values())
