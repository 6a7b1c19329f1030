"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

The texts are made up for the tests.
"""

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from encore.llm import (byte_bpe, components, contamination, language_id, line_dedup, lm_scoring, repeated_passages,
                        simhash, text_bytes, token_files, toxicity, vector_search)
from encore.session import fresh_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYLLABLES = ["ka", "lo", "mi", "ter", "un", "ös", "ra", "ven", "tho", "el"]
ODD = [None, "", " ", "\n\n", "x", "é" * 50, "a" * 30_000, "Word word WORD", "'s 't' ''ll", "12 ٣ ½ 漢字　!?", "\x00\x1c\x85 tab\tend ",
       "word " * 5000]
SCHEMA = "doc_id long, text string, lang string, score string, n_words int"


def prose(draw, n):
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


def table(spark, texts, first=0):
    """Documents with two more columns that share their names with results; row 0 and 1 stand there twice."""
    rows = [(i, t, "en", None, None) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows + rows[:2] + [(None, "a row without an id", None, None, None)], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    return ODD + ["".join(draw.choices(["'", "s", "ll", "re", " ", "  ", "\n", "7", "é", "漢", "!", "\xa0", "don't"], k=25)) for _ in range(300)]


def test_byte_bpe_matches_tiktoken_and_decodes(spark, texts):
    path = byte_bpe.default_rank_path()
    tokens = byte_bpe.read_ranks(spark, path)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(table(spark, texts), tokens, keep=["doc_id", "text", "score"])
    for row in byte_bpe.decode(encoded.withColumn("same", F.col("ids")), tokens).collect():
        text = row["text"] or ""
        assert row["same"] == known.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        assert row["token_starts"] == np.cumsum([0, *[len(tokens[i]) for i in row["same"]]])[:-1].tolist()
    assert byte_bpe.encode(empty(spark), tokens).count() == 0


def test_long_words_with_equal_hashes_keep_their_own_tokens(spark):
    # Every polynomial hash modulo 2**64 is the same for a Thue-Morse word and its complement.
    first = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    second = first.translate(str.maketrans("ab", "ba"))
    tokens = byte_bpe.read_ranks(spark, byte_bpe.default_rank_path())
    docs = spark.createDataFrame([(1, f"{first} {second}"), (2, second), (3, first)], "doc_id long, text string").coalesce(1)
    found = byte_bpe.decode(byte_bpe.encode(docs, tokens, keep=["doc_id", "text"]), tokens)
    assert all(bytes(r["decoded"]).decode() == r["text"] for r in found.collect())


def test_texts_come_in_pieces_of_the_given_size(spark):
    docs = spark.createDataFrame([(i, "x" * 40) for i in range(20)] + [(20, "x" * 500)], "doc_id long, text string").coalesce(1)

    def start():
        return lambda texts: [np.full(len(texts), sum(map(len, texts.to_pylist())), np.int32)]

    found = text_bytes.map_texts(docs, "text", ["doc_id"], "together int", start, limit=100)
    assert {r["doc_id"]: r["together"] for r in found.collect()} == dict.fromkeys(range(20), 80) | {20: 500}


@pytest.mark.parametrize("width", [1, 7, 8, 15, 16, 17, 31])
def test_bit_packing_reads_any_range(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-1003 // 8) * width
    for start, count in ((0, 1003), (5, 1), (13, 700), (1003, 0)):
        assert token_files.unpack_bits(packed, width, start, count).tolist() == ids[start:start + count].tolist()


def test_token_files_read_back_what_the_library_encodes(spark, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        json = file.read()
    library = Tokenizer.from_str(json)
    library.encode_special_tokens = True
    folder, docs = fresh_dir(spark, "token-test"), table(spark, texts)
    token_files.write_token_files(docs, json, folder, end_id=2)
    start = 0
    want = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert len(got) == len(want)
    for row, (doc, text) in zip(got, want):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert token_files.read_document(spark, folder, 7) == [library.encode(texts[7], add_special_tokens=False).ids + [2]]
    nothing = fresh_dir(spark, "token-test")
    token_files.write_token_files(empty(spark), json, nothing, end_id=2)
    assert token_files.read_token_files(spark, nothing).count() == 0


def test_pieces_are_encoded_once_for_all_tasks_of_a_worker(spark, monkeypatch):
    encoded = []
    monkeypatch.setattr(token_files, "_encoder", lambda json: lambda found: encoded.extend(found) or [[len(p)] for p in found])
    for _ in range(2):
        ids, _ = token_files._known_pieces("a tokenizer").lookup(np.frombuffer(b"one two", np.uint8), np.array([0, 3]), np.array([3, 7]))
        assert ids.tolist() == [3, 4]
    assert sorted(encoded) == [b" two", b"one"]


def test_passages_match_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    items = [(1, prose(draw, 40)), (2, "Only Three words"), (3, None), (4, "..."), (1, prose(draw, 13)), (5, prose(draw, 14))]
    parts = [" ".join(t.split()[3:20]).replace("k", "K") + "." for _, t in items if t and len(t) > 20]
    docs = ODD + [f"{prose(draw, 5)} {draw.choice(parts)}\n{draw.choice(parts)} {prose(draw, k)}" for k in range(0, 600, 40)] + ["only three, WORDS"]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    runs = {}
    for item, text in items:
        words = word.findall((text or "").translate(lower))
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            runs.setdefault(tuple(words[k:k + size]), set()).add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = set()
    for group_bytes in (contamination.GROUP_BYTES, 150):  # in one broadcast, and in several
        monkeypatch.setattr(contamination, "GROUP_BYTES", group_bytes)
        found = contamination.find_passages(table(spark, docs), benchmark).where("doc_id is not null").collect()
        assert len(found) == len(docs) + 2
        for row in found:
            words = word.findall((docs[row["doc_id"]] or "").translate(lower))
            hit, held = set(), set()
            for run, names in runs.items():
                for k in range(len(words) - len(run) + 1):
                    if tuple(words[k:k + len(run)]) == run:
                        hit |= set(range(k, k + len(run)))
                        held |= names
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(held))
            if not hit or 20 * len(hit) < len(words):
                clean.add(row["doc_id"])
    kept = contamination.remove_contaminated(table(spark, docs), benchmark)
    assert kept.columns == table(spark, docs).columns
    assert {r["doc_id"] for r in kept.collect()} == clean | {None} and 0 < len(clean) < len(docs)
    assert contamination.find_passages(empty(spark), benchmark.limit(0)).count() == 0


def test_simhash_components_match_brute_force(spark):
    draw = random.Random(4)
    base = [prose(draw, 120).split() for _ in range(5)]
    docs = list(ODD)
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[draw.randrange(len(copy))] = "changed"
            docs.append(" ".join(copy))
    prints = []
    for text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = simhash.near_duplicate_groups(table(spark, docs)).where("doc_id is not null").collect()
    assert len(rows) == len(docs) + 2
    for row in rows:
        assert (row["fingerprint"] % 2 ** 64, row["component_id"]) == (prints[row["doc_id"]], group[row["doc_id"]])
    kept = simhash.drop_near_duplicates(table(spark, docs)).where("doc_id is not null")
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicate_groups(empty(spark)).count() == 0


@pytest.mark.parametrize("shard", [8, 1024])
def test_dealt_shards_lose_no_link(spark, monkeypatch, shard):
    monkeypatch.setattr(simhash, "SHARD", shard)
    draw = random.Random(6)
    values = {0, *(sum(1 << b for b in draw.sample(range(64), 2)) for _ in range(200)), *(draw.getrandbits(64) for _ in range(50))}
    df = spark.createDataFrame([(v - 2 ** 64 if v >> 63 else v,) for v in values], "fingerprint long")
    roots = components.connected(simhash.near_links(df)).groupBy("root").count().collect()
    near_zero = sum(v.bit_count() <= 4 for v in values)
    assert [r["count"] for r in roots] == [near_zero - 1]


def test_connected_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r["node"], r["root"]) for r in components.connected(links).collect()} == {(i, 0) for i in range(1, 301)}


def test_lines_match_brute_force(spark):
    draw = random.Random(7)
    pool = [prose(draw, draw.randint(3, 25)) for _ in range(25)]
    pool += [" ".join(w if draw.random() > 0.08 else "other" for w in line.split()) for line in pool for _ in range(6)]
    docs = ODD + ["\n".join(draw.choices(pool, k=draw.randint(1, 6))) for _ in range(80)]
    word = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
    seen, want = [], set()
    for i, text in enumerate(docs):
        for k, line in enumerate((text or "").split("\n")):
            words = set(word.findall(line.lower() if line.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), line)))
            if not words:
                continue
            if any(len(words & s) >= 0.8 * len(words | s) for s in seen):
                want.add((i, k))
            seen.append(words)
    found = line_dedup.later_matches(table(spark, docs))
    assert {(r["doc"], r["line"]) for r in found.collect()} == want
    shorter = line_dedup.remove_later_lines(table(spark, docs))
    assert shorter.count() == len(docs) + 3 and shorter.columns == table(spark, docs).columns
    for row in shorter.where("doc_id is not null").collect():
        text = docs[row["doc_id"]]
        lines = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (row["doc_id"], k) not in want)
        assert row["text"] == lines
    assert line_dedup.later_matches(empty(spark)).count() == 0


def test_written_lines_are_read_back_as_they_were_found(spark, texts):
    docs = ["one two\n\nthree", *texts]
    rarity = np.full(1 << line_dedup.SLOT_BITS, 3, np.uint8)
    rows = spark.createDataFrame([(i, -i, t or "") for i, t in enumerate(docs)], "doc long, version long, text string").coalesce(1)
    written = line_dedup._packed_lines(rows, spark.sparkContext.broadcast(rarity)).toArrow().combine_chunks().to_batches()[0]
    found = line_dedup._lines(*text_bytes.text_bytes(pa.array(docs)), rarity)
    assert len(found.row) > 100 and written.column(1).to_pylist() == [-i for i in range(len(docs))]
    for was, now in zip(found, line_dedup._unpacked(written)):
        assert was.tolist() == now.tolist()


def test_short_lines_and_lines_without_blanks_match(spark):
    draw = random.Random(14)
    for first, last in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x20000, 0x20100)):
        long, other = ("".join(chr(draw.randint(first, last)) for _ in range(60)) for _ in range(2))
        docs = [f"All rights reserved.\n{long}\n--\n{long[:2]}", other, f"all rights, reserved\n{long[:30]}x{long[31:]}\n--\n{other[::-1]}\n{long[:2]}",
                "rights reserved", long]
        found = line_dedup.later_matches(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
        assert {(r["doc"], r["line"]) for r in found.collect()} == {(2, 0), (2, 1), (2, 4), (4, 0)}


def test_repeated_passages_survive_shifts(spark):
    draw = random.Random(8)

    def words(n):
        return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyzé", k=6)) for _ in range(n))

    passage = words(70)
    docs = ODD + [words(draw.randint(5, 90)) + " " + (passage if k % 2 else "") + words(40) for k in range(30)]
    holders = [i for i in range(len(ODD), len(docs)) if passage in docs[i]]
    found = repeated_passages.repeated_passages(table(spark, docs)).collect()
    assert {r["doc_id"] for r in found} == set(holders[1:]) and {r["first_doc"] for r in found} == {holders[0]}
    for row in found:
        assert docs[row["doc_id"]].encode()[row["first_byte"]:row["end_byte"]] in docs[row["first_doc"]].encode()
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(table(spark, docs)).collect()}
    assert cut[holders[0]] == docs[holders[0]] and all(len(cut[i]) < len(docs[i]) - 150 for i in holders[1:])
    assert repeated_passages.repeated_passages(empty(spark)).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(9)
    vectors = draw.standard_normal((3000, 24)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[10] = vectors[11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, []), (5040, [0.0] * 24), (5060, [float("nan")] * 24), (5080, [None] * 24), (5100, [1.0]), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for query, found in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert [(-s, v) for _, v, s in found] == sorted((-s, v) for _, v, s in found)
        assert np.allclose([s for _, _, s in found], scores[[v for _, v, _ in found]])
        hits += len({v for _, v, _ in found} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(got)
    few = vector_search.nearest(df.where("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4
    assert vector_search.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_code_index_finds_all_codes_within_the_radius():
    draw = np.random.default_rng(5)
    codes = draw.integers(0, 256, (1001, 4), dtype=np.uint8)
    codes[7] = codes[8]
    for radius in (0, 2, 3, 4, 11, 32):
        index = vector_search.MultiIndex(codes, radius)
        for code in codes[:20]:
            apart = np.bitwise_count(codes ^ code).astype(int).sum(axis=1)
            assert index.within(code).tolist() == np.flatnonzero(apart <= radius).tolist()
    assert vector_search.MultiIndex(codes[:0], 11).within(codes[0]).tolist() == []


def test_nearest_vectors_in_tight_groups(spark):
    draw = np.random.default_rng(6)
    middles = np.linalg.qr(draw.standard_normal((24, 24)))[0]
    vectors = np.repeat(middles[:20], 30, axis=0) + 0.001 * draw.standard_normal((600, 24))
    # Vector 600 has no near one, so its radius must widen; row 1 stands there twice.
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, middles[20]])] + [(1, vectors[1].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest(df, F.col("vec_id").isin(0, 600)).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    own_group = sorted((-float(vectors[i] @ vectors[0]), i) for i in [1, *range(1, 30)])[:20]
    assert [i for _, i in got[0]] == [i for _, i in own_group]
    assert len(got[600]) == 20 and got[600] == sorted(got[600]) and 600 not in {i for _, i in got[600]}


def test_toxicity_on_unseen_documents(spark):
    draw = random.Random(10)
    rude = ["grumblesnark", "grumblesnit", "grumblesnoot"]  # stand for insults
    rows = [(i, " ".join([*prose(draw, 40).split(), *(draw.choices(rude, k=4) if i % 4 == 0 else [])])) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows[:600]] + [(1, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    unseen = docs.where("doc_id >= 600").unionByName(spark.createDataFrame([(-1, None), (-2, "..."), (-3, "")], "doc_id long, text string"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(unseen, model).collect()}
    assert sum((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(600, 800)) >= 190
    assert scores[-1] == scores[-2] == scores[-3] == pytest.approx(0.25, abs=0.01)
    none = toxicity.train(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score(docs, none).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_language_on_unseen_documents(spark):
    draw = random.Random(11)
    sounds = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "tze", "ung"], "cc": ["éau", "oux", "lle"]}
    rows = [(i, " ".join("".join(draw.choices(s, k=3)) for _ in range(30)), lang) for i in range(120) for lang, s in sounds.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 80"))
    found = language_id.predict(docs.where("doc_id >= 80"), model, keep=["lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "é")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] == "und" for r in language_id.predict(odd, model).collect()} == {1: True, 2: True, 3: True, 4: False}
    assert language_id.keep_known_languages(odd, model).columns == odd.columns
    nothing = language_id.predict(odd, language_id.train(docs.limit(0))).collect()
    assert {(r["lang_pred"], r["score"]) for r in nothing} == {("und", 0.0)}


def test_backpropagation_matches_finite_differences():
    draw = np.random.default_rng(1)
    reader = language_id.Reader(*(draw.standard_normal(s) * 0.5 for s in ((3, 256, 3), (3, 3, 3))))
    values, wanted = draw.integers(0, 256, (6, 4)), draw.standard_normal((6, 4, 3)).astype(np.float32)
    steps = []
    reader.read(values, steps)
    seen, kept = reader.learn(values, steps, wanted)
    for weights, found in ((reader.seen, seen), (reader.kept, kept)):
        for at in zip(*np.nonzero(np.abs(found) > 0.05)):
            losses = []
            for move in (0.01, -0.01):
                weights[at] += move
                losses.append(float((reader.read(values) * wanted).sum()))
                weights[at] -= move
            assert (losses[0] - losses[1]) / 0.02 == pytest.approx(found[at], rel=0.05, abs=0.01)


def test_likeness_prefers_target_documents(spark):
    draw = random.Random(12)
    words = {True: prose(draw, 60).split(), False: prose(draw, 60).split()}
    rows = [(i, " ".join(draw.choices(words[i % 2 == 0] * 3 + words[i % 2 == 1], k=50)), i % 2 == 0 if i < 300 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    found = {r["doc_id"]: r["score"] for r in lm_scoring.score(docs, F.col("good")).collect()}
    middle = np.median([found[i] for i in range(300)])
    assert sum((found[i] > middle) == (i % 2 == 0) for i in range(300, 400)) >= 95
    assert lm_scoring.score(docs.limit(0), F.col("good")).count() == 0


def test_likeness_does_not_tell_a_random_target_set(spark):
    draw = random.Random(15)
    words = prose(draw, 2000).split()
    rows = [(i, " ".join(draw.choices(words, k=60)), draw.random() < 0.4) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    found = lm_scoring.score(docs, F.col("good"), keep=["good"]).collect()
    order = np.argsort(np.argsort([r["score"] for r in found]))
    good = np.array([r["good"] for r in found])
    above = (order[good].sum() - good.sum() * (good.sum() - 1) / 2) / good.sum() / (~good).sum()
    assert 0.4 < above < 0.6


@pytest.mark.parametrize("most, held", [(1 << 20, 1 << 21), (60, 1 << 21), (3, 500)])
def test_likeness_matches_models_without_the_document(spark, monkeypatch, most, held):
    monkeypatch.setattr(lm_scoring, "HELD", held)
    draw = random.Random(13)
    common, rare = prose(draw, 30).split(), prose(draw, 300).split()
    rows = [(i, " ".join(draw.choices(common * 20 + rare, k=draw.randint(1, 80))), [True, False, False, None][i % 4], 1.0) for i in range(150)]
    rows += rows[:2] + [(-1, None, None, None), (-2, "", False, None), (-3, "never seen", None, None), (-4, "word " * 5000, True, 2.0),
                        (-5, rows[0][1], False, None), (None, "no id", False, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean, score double").repartition(3)

    def counted(texts):
        single, pair = collections.Counter(), collections.Counter()
        for words in texts:
            if words:
                single.update([None, *words])
                pair.update(zip([None, *words], [*words, None]))
        return single, pair

    texts = [((t or "").split(), good) for _, t, good, _ in rows]
    every = len({w for words, good in texts if good is not None and words for w in [None, *words]})
    want = {}
    for k, (words, good) in enumerate(texts):
        losses = []
        for side in (True, False):
            single, pair = counted(w for j, (w, g) in enumerate(texts) if g is side and j != k)

            def chance(before, now):
                share = (single[now] + 1) / (single.total() + every + 1)
                return (pair[before, now] + lm_scoring.PRIOR * share) / (single[before] + lm_scoring.PRIOR)

            losses.append(np.mean([-np.log(chance(*p)) for p in zip([None, *words], [*words, None])]) if words else 0)
        want[rows[k][0]] = (len(words), *losses)
    found = lm_scoring.score(docs, F.col("good"), keep=["doc_id", "score"], most=most).collect()
    assert len(found) == len(rows) and found[0].__fields__ == ["doc_id", "score", "n_tokens", "target_loss", "background_loss", "score"]
    for doc, _, *values, difference in found:
        assert values == pytest.approx(want[doc], abs=1e-9)
        assert difference == pytest.approx(values[2] - values[1], abs=1e-12)
