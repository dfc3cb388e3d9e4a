"""Search-term reports against brute force, on terms made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

from leadscope.plans import terms


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspellings_match_all_pairs(spark):
    draw = random.Random(3)
    known = ["ela", "log360", "ad360 price", "log360 für alle", "best log360 download for all windows servers", "ela free trial of the whole suite", "log360 x" * 9]
    made = set(known) | {"elan", "e", "audit", "log 36", "lag360", "ela"}
    for _ in range(600):
        text = list(draw.choice(known))
        for _ in range(draw.randint(1, 4)):
            at = draw.randrange(len(text))
            text[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "é", " ", "中"])
        made.add(" ".join("".join(text).split()) or "a")
    clicks = {t: draw.randint(0, 5) for t in made}
    rows = spark.createDataFrame(list(clicks.items()), "term string, clicks long")
    found = {r["term"]: (r["meant"], r["edits"]) for r in terms.misspellings(rows).collect()}
    brand = [t for t in made if {"ela", "log360", "ad360"} & set(t.split(" "))]
    expected = {}
    for t in made.difference(brand):
        near = [(edits_between(t, b), -clicks[b], b) for b in brand if abs(len(t) - len(b)) <= 2]
        if near and min(near)[0] <= 2:
            expected[t] = (min(near)[2], min(near)[0])
    assert found == expected and {e for _, e in expected.values()} == {1, 2}
    assert max(map(len, expected)) > terms.SHORT_TERM + 2 > min(map(len, expected))


def test_keys_of_other_terms_are_never_gathered(spark, monkeypatch):
    rows = spark.createDataFrame([("ela", 3), ("elan", 1), ("audit tool", 2)], "term string, clicks long").checkpoint()
    for most, joined in ((1000, "BroadcastHashJoin [key"), (0, "SortMergeJoin [key")):
        monkeypatch.setattr(terms, "_BROADCAST_KEYS", most)
        found = terms.misspellings(rows)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert joined in plan and "BuildLeft" not in plan
        assert [tuple(r) for r in found.collect()] == [("elan", "ela", 1)]


def test_word_sets_match_all_subsets(spark):
    draw = random.Random(4)
    names = [f"w{k}" for k in range(9)]
    rows = [(draw.sample(names, draw.randint(1, 5)), draw.choice([0, 5, 20, 90]), draw.randint(0, 3)) for _ in range(150)]
    rows += [(["hot", "w1"], 40, 1)] * 30 + [(["a", "b", "c", "d", "e"] * 2, 500, 0)]
    frame = spark.createDataFrame([(w, m, c, 0) for w, m, c in rows], "words array<string>, micros long, clicks long, leads int")
    found = {tuple(r["words"]): (r["micros"], r["clicks"]) for r in terms.word_sets(frame, 0.02).collect()}
    total, covers = sum(m for _, m, _ in rows), {}
    for words, _, _ in rows:
        for size in range(1, len(set(words)) + 1):
            for some in combinations(sorted(set(words)), size):
                if some not in covers:
                    covers[some] = frozenset(k for k, (w, _, _) in enumerate(rows) if set(some) <= set(w))
    largest = {}
    for some, cover in covers.items():
        largest[cover] = max(largest.get(cover, ()), some, key=len)
    sums = {some: (sum(rows[k][1] for k in cover), sum(rows[k][2] for k in cover)) for cover, some in largest.items()}
    assert found == {some: s for some, s in sums.items() if s[0] > 0 and s[0] >= 0.02 * total}
    assert ("a", "b", "c", "d", "e") in found and ("hot", "w1") in found


def test_campaigns_conflict_only_within_a_country_and_month(spark):
    rows = [
        (1, "Italy", "siem", "2026-01", 1_500_000), (2, "Italy", "siem", "2026-01", 500_000), (3, "Italy", "siem", "2026-01", 2_000_000),
        (1, "Italy", "siem", "2026-02", 1_000_000), (2, "Italy", "siem", "2026-02", 1_000_000), (4, "Spain", "siem", "2026-01", 9_000_000),
        (2, "Italy", "audit", "2026-02", 1), (3, "Italy", "audit", "2026-03", 1),
    ]
    frame = spark.createDataFrame(rows, "campaign_id long, country string, term string, ym string, micros long")
    found = sorted(tuple(r) for r in terms.term_conflicts(frame).collect())
    assert found == [(1, 2, "Italy", 1, 2, 3, 2), (1, 3, "Italy", 1, 1, 2, 2), (2, 3, "Italy", 1, 1, 1, 2)]


def test_reports_treat_case_and_spaces_alike(spark, odd_dir):
    misspelt = terms.misspelt_brand_terms(spark, odd_dir).collect()
    assert len({r["term"] for r in misspelt}) == len(misspelt)
    assert all(r["term"] == " ".join(r["term"].lower().split()) and r["edits"] in (1, 2) for r in misspelt)
    assert terms.costly_word_sets(spark, odd_dir, 0.01).count() > 0
