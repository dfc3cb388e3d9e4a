"""Each operator against a brute-force version, an exact round trip or held-out examples, on rows made up for the test."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadscope.llm import fingerprint, language, lines, mixing, near, packing, quality, repetition, sketch, substrings, toxicity
from leadscope.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, row string, size string"


def rows_of(spark, texts, source="s"):
    """Documents with two extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(k, t, source, len(t or ""), "r", "x") for k, t in enumerate(texts)], SCHEMA)


def odd_texts() -> list[str | None]:
    """Made-up texts: repeats, near copies, null, empty, blank, one-word, very long and non-ASCII ones."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    edited = [t.replace(" ", "  ", 1).replace("w1", "W1") + " end" for t in base[:15]]
    passage = " ".join(words[:25])
    shared = [f"{t}\n{passage} {t[:20]}" for t in base[20:30]]
    return [*base, *edited, *shared, *base[:5], None, "", " \n\t ", "one", "One", "été ñu 中文 😀", "a " * 3000, passage, passage]


def collected(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_near_groups_match_all_pairs(spark):
    texts = odd_texts()
    sets = []
    for text in texts:
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:  # spread the smallest id until nothing changes
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = collected(near.near_groups(rows_of(spark, texts)))
    assert [found[k]["n_shingles"] for k in range(len(sets))] == [len(s) for s in sets]
    assert [found[k]["component_id"] for k in range(len(sets))] == root
    kept = near.keep_first(rows_of(spark, texts))
    assert kept.columns == rows_of(spark, []).columns
    assert {r["doc_id"] for r in kept.collect()} == set(root)


def test_large_blocks_match_one_block(spark, monkeypatch):
    draw = random.Random(9)
    base = [f"v{k}" for k in range(60)]
    texts = []
    for _ in range(60):  # made-up near copies, some so changed that only other copies link them
        copy = base[:]
        for place in draw.sample(range(40, 60), draw.randint(0, 4)):
            copy[place] = f"x{draw.randint(0, 3)}"
        texts.append(" ".join(copy))
    texts += [" ".join(base[:30] + [f"y{k % 3}{n}" for n in range(25 + k)]) for k in range(12)]
    whole = {k: r["component_id"] for k, r in collected(near.near_groups(rows_of(spark, texts))).items()}
    monkeypatch.setattr(near, "BLOCK", 4)
    cut = {k: r["component_id"] for k, r in collected(near.near_groups(rows_of(spark, texts))).items()}
    assert cut == whole
    assert 1 < len(set(whole.values())) < len(texts)


def test_trie_join_matches_all_pairs():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 40, draw.integers(3, 30))) for _ in range(150)]
    groups = near.Forest(len(sets))
    for a, x in enumerate(sets):
        for b in range(a):
            both = len(np.intersect1d(x, sets[b]))
            if 160 * both >= 60 * (len(x) + len(sets[b])):
                groups.join(a, b)
    assert near.trie_join(sets, np.array([len(s) for s in sets]), 60) == [groups.find(k) for k in range(len(sets))]


def test_trie_join_links_long_sets_through_a_short_one():
    draw = np.random.default_rng(11)
    for _ in range(20):
        core = draw.permutation(200)  # each set lacks five of them and has elements that no other set has
        sets = [np.sort(np.delete(core, np.arange(5 * k, 5 * k + 5))) for k in range(3)]
        assert near.trie_join(sets, np.array([235, 200, 235]), 75) == [0, 0, 0]


def test_only_sets_with_shared_values_are_kept(spark, monkeypatch):
    draw = np.random.default_rng(7)
    sets = [draw.integers(0, 2**62, 40) for _ in range(600)]  # made-up hashes; every tenth set shares some with the one before
    for k in range(10, 600, 10):
        sets[k][: k % 40] = sets[k - 1][: k % 40]
    monkeypatch.setattr(sketch, "_PENDING", 2000)  # several batches in each task

    def values(part):
        held = part.column("values")
        return part.column("key").to_numpy(), np.full(len(held), 10), np.repeat(np.arange(len(held)), 40), held.flatten().to_numpy().view(np.uint64)

    rows = spark.createDataFrame([(k, s.tolist()) for k, s in enumerate(sets)], "key long, values array<long>").repartition(3)
    found = {r["key"] for r in sketch.mostly_repeated(rows, values, 24_000).collect()}
    shared = {k - d for k in range(10, 600, 10) if k % 40 >= 30 for d in (0, 1)}
    assert shared <= found and len(found) < len(shared) + 6
    bits = sketch.marked(spark.createDataFrame([(int(s[0]),) for s in sets[:300]], "key long"))
    hit = sketch.maybe_repeated(bits, np.array([s[0] for s in sets]).view(np.uint64))
    assert hit[:300].all() and hit[300:].mean() < 0.2


def test_repeated_windows_are_removed(spark):
    texts = odd_texts()
    found, seen = collected(substrings.remove_repeats(rows_of(spark, texts))), set()
    for k, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        left = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert (found[k]["n_words"], found[k]["n_removed"], found[k]["text"]) == (len(words), len(gone), left)


def test_repetition_statistics(spark):
    texts = [*odd_texts(), "a b c d e f a b c d e f g h i", "same line\nsame line\n\n \nother | #"]
    found = collected(repetition.repetition_rules(rows_of(spark, texts)))
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[at : at + 5]) for at in range(len(words) - 4))
        twice = {at + j for at in range(len(words) - 4) if windows[tuple(words[at : at + 5])] > 1 for j in range(5)}
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        row, n = found[k], len(words)
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (n, sum(map(len, words)), len(twice))
        assert (row["n_symbols"], row["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)))
        assert row["base_failed"] == (n < 10 or 100 * len(twice) > 20 * n) and not (row["base_failed"] and row["kept"])


def test_mix_meets_targets(spark):
    texts = [f"{'word ' * (k % 40 + 1)}" for k in range(600)] + [None, ""]
    docs = rows_of(spark, texts).withColumn("source", F.when(F.col("doc_id") % 7 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3)))
    taken = mixing.mix(docs).toPandas()
    assert len(taken) == len(texts) and (taken.taken <= 3 * taken["size"]).all()
    for _, own in taken.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.max()) <= 1 and own.target.max() <= 3 * own.source_size.max()
    again = mixing.mix(docs).toPandas()
    assert sorted(zip(taken.doc_id, taken.taken)) == sorted(zip(again.doc_id, again.taken))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == taken.taken.sum()


def test_mix_counts_rows_with_null_and_repeated_ids(spark):
    rows = [(None if k % 3 == 0 else k // 7, f"w{k} " * (k % 9 + 1), "ab"[k % 2]) for k in range(400)] + [(5, "same " * 4, "a")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("own", F.lit(1))
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in "ab"}
    targets = mixing.share_out(sizes, (5, 2, 1), 3)
    mixed = mixing.mixed_documents(docs).collect()
    for source, target in targets.items():
        assert abs(sum(len(r["text"].split()) for r in mixed if r["source"] == source) - target) <= 12  # at most three rows alike are cut
    assert any(r["doc_id"] is None for r in mixed)


def test_shares_stop_at_the_cap():
    assert mixing.share_out({"a": 10, "b": 100, None: 90}, (5, 2, 1), 3) == {"a": 30.0, "b": pytest.approx(340 / 3), None: pytest.approx(170 / 3)}


def test_packed_pieces_are_whole_and_gapless(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    texts = [*odd_texts(), "stop<|endoftext|>go", "don't     x\r\n\n y"]
    placed = packing.pack(packing.pieces(rows_of(spark, texts), path, length=64, with_ids=True), length=64).toPandas()
    for doc, own in placed.sort_values("piece").groupby("doc_id"):
        ids = [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert np.concatenate(own.ids.tolist()).tolist() == ids and (own.length.iloc[1:] == 64).all()
        assert [zlib.crc32(np.array(i, "<u4")) for i in own.ids] == own.ids_crc32.tolist()
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64


def test_fingerprints_stay_close_to_edits(spark):
    draw = random.Random(1)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(200)) for _ in range(20)] + [None, ""]
    docs = rows_of(spark, texts).withColumn("edited", F.concat("text", F.lit(" more"))).withColumn("other", F.reverse("text"))
    found = collected(fingerprint.fingerprints(docs, {"edited": "edited", "other": "other"}))
    assert all(found[k]["near_edited"] > 0.8 > found[k]["near_other"] for k in range(20))
    assert found[20]["fingerprint"] == found[21]["fingerprint"]


def test_fingerprints_tell_short_texts_apart(spark):
    pairs = [("cat", "dog"), ("cat", "cat"), ("", "a"), ("", None), ("seven c", "eight ch"), ("a short text", "other words!"), ("a b c d e f g", "a b c d e f h")]
    docs = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "doc_id long, text string, other string")
    near = [r["near_other"] for r in fingerprint.fingerprints(docs, {"other": "other"}).orderBy("doc_id").collect()]
    assert near[1] == near[3] == 1 and max(near[0], near[2], near[4], near[5]) < 0.4 < near[6] < 1


def test_digests_equal_a_plain_count(spark):
    texts = [t or "" for t in odd_texts()]
    whole = fingerprint.digests(pa.array(texts))
    for text, found in zip(texts, whole, strict=True):
        data, counts = text.encode(), [0] * fingerprint.BUCKETS
        padded = data + bytes(7)
        for k in range(len(data) if len(data) < 8 else len(data) - 7):
            triplet = padded[k] | padded[k + 3] << 8 | padded[k + 7] << 16 | 1 << 24
            counts[int(mix(np.array([triplet], np.uint64))[0]) % fingerprint.BUCKETS] += 1
        edges = [sorted(counts)[fingerprint.BUCKETS * q // 4 - 1] for q in (1, 2, 3)]
        levels = [sum(c > e for e in edges) for c in counts]
        assert [int(b) >> s & 3 for b in found[1:] for s in (6, 4, 2, 0)] == levels


def test_lines_on_many_pages_of_a_site_go(spark):
    texts = [f"menu\nown {k}\n\nnotice" for k in range(20)] + [None, "", "menu"]
    docs = rows_of(spark, texts)
    kept = lines.drop_boilerplate(docs, ratio=0.5)
    assert kept.columns == docs.columns
    assert [r["text"] for r in kept.orderBy("doc_id").collect()] == [f"own {k}\n" for k in range(20)] + [None, "", "menu"]


def test_one_ratio_for_sites_of_every_size(spark):
    draw, rows = random.Random(8), []
    for site, pages in (("four", 4), ("fifty", 50), ("large", 5000), (None, 20), ("single", 1)):
        for page in range(pages):  # line k is on about k% of the pages
            held = [f"line {k}" for k in (1, 3, 4, 6, 8, 20, 100) if draw.random() < k / 100]
            rows.append((len(rows), "\n".join([f" own {page}", *held]), site, "x"))
    rows.append((len(rows), "\n".join([" at the limit"] + ["own 0"]), "fifty", "x"))
    expected = {}
    for site in {r[2] for r in rows}:
        own = [(k, t.split("\n")) for k, t, s, _ in rows if s == site]
        pages = {tuple(t) for _, t in own}
        count = Counter(x for t in pages for x in {y.strip() for y in t})
        for k, t in own:
            expected[k] = "\n".join(x for x in t if not (count[x.strip()] > 1 and count[x.strip()] > 0.05 * len(pages)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines string")
    assert {k: r["text"] for k, r in collected(lines.drop_boilerplate(docs)).items()} == expected


def test_copies_of_a_page_keep_their_lines(spark):
    texts = ["first line\nsecond line"] * 20 + [f"menu\nown {k}" for k in range(40)]
    kept = lines.drop_boilerplate(rows_of(spark, texts), ratio=0.1).orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == texts[:20] + [f"own {k}" for k in range(40)]
    mixed = [f"first line\nsecond line\nthird {k}" for k in range(3)] * 10 + [f"own {k}" for k in range(40)]
    kept = lines.drop_boilerplate(rows_of(spark, mixed), ratio=0.1).orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == mixed


def test_classifiers_on_held_out_rows(spark):
    draw = random.Random(2)
    plain = [" ".join(draw.choices(["red", "green", "blue", "house", "tree"], k=30)) for _ in range(200)]
    texts = [t + " wretch" if k % 4 == 0 else t for k, t in enumerate(plain)]  # a made-up insult
    docs = rows_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(100)], "doc_id long, label int")
    index = toxicity.fit(docs, labels)
    found = collected(toxicity.score(docs, index))
    assert all((found[k]["score"] >= 0.3) == (k % 4 == 0) for k in range(100, 202) if k != 200)
    assert {r["doc_id"] for r in toxicity.keep_clean(docs, index, 0.3).collect()} >= {201}

    noisy = [t.replace(" ", " | ") if k % 4 == 0 else t for k, t in enumerate(plain)]
    docs = rows_of(spark, [*noisy, None, ""])
    found = collected(quality.score(docs, quality.fit(docs, labels)))
    assert all((found[k]["score"] >= 0.5) == (k % 4 == 0) for k in range(100, 200))


def test_toxicity_compares_all_terms(spark):
    draw = random.Random(6)
    plain = [" ".join(draw.choices([f"word{chr(97 + k)}" for k in range(20)], k=20)) for _ in range(200)]
    marks = {0: " zut", 1: "我们都说笨蛋今天"}  # made-up insults: a short word, and one inside a run without spaces
    texts = [t + marks.get(k % 5, "") for k, t in enumerate(plain)] + ["qa qb qc qd", "qa qb qc qd", "今天有笨蛋来了", "qa other things here"]
    labels = spark.createDataFrame([(k, int(k % 5 < 2)) for k in range(150)] + [(200, 1)], "doc_id long, label int")
    docs = rows_of(spark, texts)
    found = collected(toxicity.score(docs, toxicity.fit(docs, labels)))
    assert all((found[k]["score"] > 0.5) == (k % 5 < 2) for k in range(150, 200))
    assert found[201]["nearest"][0] == "200" and found[201]["similarity"][0] == pytest.approx(1)  # a copy of an example
    assert found[202]["nearest"] and 0 < found[203]["similarity"][0] < 0.6


def test_languages_on_held_out_rows(spark):
    draw = random.Random(4)
    kinds = {"x": "abcde ", "y": "vwxyz "}
    rows = [(k, "".join(draw.choices(kinds["xy"[k % 2]], k=60)), "xy"[k % 2]) for k in range(60)] + [(60, None, "x"), (61, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = collected(language.identify(docs, *language.fit(docs.where("doc_id < 30"))))
    assert all(found[k]["lang_pred"] == "xy"[k % 2] for k in range(60))
    assert found[60]["lang_pred"] == found[61]["lang_pred"] == "und"


def test_empty_tables(spark):
    docs, none = rows_of(spark, []), spark.createDataFrame([], "doc_id long, label int")
    frames = [
        near.near_groups(docs), substrings.remove_repeats(docs), repetition.repetition_rules(docs), mixing.mix(docs),
        mixing.mixed_documents(docs), lines.drop_boilerplate(docs), fingerprint.fingerprints(docs),
        toxicity.score(docs, toxicity.fit(docs, none)), quality.score(docs, quality.fit(docs, none)),
        language.identify(docs, *language.fit(docs.select("text", F.lit(None).cast("string").alias("lang")))),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)


def test_nearest_examples_match_every_comparison(spark):
    draw = random.Random(12)
    kinds = [[f"{c}{k}" for k in range(60)] for c in "xyz"]
    texts = [" ".join(draw.choices(kinds[k % 3], k=draw.randint(1, 40))) for k in range(400)] + [None, "", "nothing known"]
    docs = rows_of(spark, [*texts, texts[0], texts[0]])
    labels = spark.createDataFrame([(k, k % 2) for k in [*range(250), 403, 404]], "doc_id long, label int")
    index = toxicity.fit(docs, labels)
    examples = {int(i): texts[int(i)] for i in index.ids}
    assert len(examples) == len(index.ids) == len({texts[k] for k in range(250)})
    assert index.labels[list(index.ids).index("0")] == 0  # labels 0, 1 and 0 of one text
    numbers = list(range(len(texts)))
    text, term, weight = index.vectors(pa.array(texts, pa.string()))
    held = np.zeros((len(texts), len(index.hashes)))
    held[text, term] = weight
    close = np.round(held @ held[[int(i) for i in index.ids]].T, 6)
    scored = collected(toxicity.score(docs, index, evidence=16))
    for k in numbers:
        expected = sorted(((-s, e) for s, e in zip(close[k], index.ids) if s > 0))[:16]
        assert [-s for s, _ in expected] == pytest.approx(scored[k]["similarity"], abs=2e-6)
    assert scored[400]["nearest"] == scored[401]["nearest"] == scored[402]["nearest"] == []
    again = collected(toxicity.score(docs.repartition(5), toxicity.fit(docs.repartition(3), labels), evidence=16))
    assert again == scored
