"""Exact and near duplicates against plain Python on rows made up for the tests."""

import hashlib
import random

import pytest
import xxhash

from shoplens.llm import exact_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, source string, row string, id string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", "r", "x") for i, t in texts], SCHEMA)


def _fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _texts():
    rnd = random.Random(3)
    words = ["Sun", "moon", "stär", "SEA", "hill", "İx", "a b", "\U0001f600"]
    texts = [" ".join(rnd.choices(words, k=rnd.randrange(1, 4))) for _ in range(300)]
    texts += ["Same Text"] * 150 + ["same text", None, "", None, "x" * 300_000, "X" * 300_000, "É", "é"]
    texts += ["shared first characters, then one", "shared first characters, then two"]
    return list(enumerate(texts))


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_match_grouping_by_text(spark, keep):
    rows = _texts()
    groups = {}
    for i, text in rows:
        groups.setdefault(_fold(text), []).append(i)
    found = {r["doc_id"]: r for r in exact_duplicates.find_exact_duplicates(_docs(spark, rows), keep=keep).collect()}
    assert len(found) == len(rows)
    for text, ids in groups.items():
        best = min(ids) if keep == "smallest" else max(ids)
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (best, len(ids), i == best)
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_texts_are_shuffled_once(spark):
    found = exact_duplicates.find_exact_duplicates(_docs(spark, _texts()))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_one_of_each_text_stays_with_all_columns(spark):
    rows = _texts() + [(5, "again"), (5, "again"), (None, "no id"), (None, "no id"), (None, "again"), (7, "own")]
    docs = _docs(spark, rows)
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [_fold(r["text"]) for r in kept.collect()]
    assert sorted(texts) == sorted({_fold(t) for _, t in rows})


def test_empty_tables_have_no_duplicates(spark):
    empty = _docs(spark, [])
    assert exact_duplicates.find_exact_duplicates(empty).count() == 0
    assert exact_duplicates.drop_exact_duplicates(empty).count() == 0
    assert near_duplicates.find_near_duplicates(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def _fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, distance):
    root = {f: f for f in prints}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    return {f: find(f) for f in prints}


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(4)
    rows = []
    for _ in range(25):
        words = [f"w{rnd.randrange(500)}" for _ in range(rnd.choice([1, 2, 3, 40, 300]))]
        for _ in range(8):
            copy = list(words)
            for _ in range(rnd.randrange(3)):
                copy[rnd.randrange(len(copy))] = "Other"
            rows.append((len(rows) * 7 % 401, " \t".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (None, "w1 w2")]
    prints = {(i, t): _fingerprint(t) for i, t in rows}
    root = _components(set(prints.values()), 3)
    smallest = {}
    for (i, _), f in prints.items():
        if i is not None:
            smallest[root[f]] = min(smallest.get(root[f], i), i)
    want = sorted((i or -1, f"{prints[i, t]:016x}", smallest.get(root[prints[i, t]], -1)) for i, t in rows)
    found = near_duplicates.find_near_duplicates(_docs(spark, rows)).collect()
    assert sorted((r[0] or -1, r[1], -1 if r[2] is None else r[2]) for r in found) == want
    assert len({r["component_id"] for r in found}) < len(set(prints.values()))

    kept = near_duplicates.drop_near_duplicates(_docs(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == {*smallest.values(), None}


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_links_between_fingerprints_are_complete(spark, distance):
    rnd = random.Random(distance)
    prints = {0, 2**64 - 1, 2**63, 2**63 - 1}
    for _ in range(60):
        f = rnd.getrandbits(64)
        for _ in range(6):
            prints.add(f)
            for _ in range(rnd.randrange(1, 3)):
                f ^= 1 << rnd.randrange(64)
    signed = {f - 2**64 if f >> 63 else f: f for f in prints}
    pairs = near_duplicates.link_fingerprints(spark.createDataFrame([(f,) for f in signed], "f long"), distance)
    found = [(r["a"], r["b"]) for r in pairs.collect()]
    want = {(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= distance}
    assert len(found) == len(want) and set(found) == want


def test_near_duplicates_are_dropped_whatever_the_other_columns_are_called(spark):
    text = "one two three four five six seven eight"
    rows = [(1, text, 7, 7), (2, text, 8, 8), (3, "another text with words of its own", 9, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_id long, key long")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
