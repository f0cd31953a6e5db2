"""The corpus jobs over small tables made up for the tests, against plain Python."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shoplens.llm import jobs
from shoplens.session import run_dir

WORDS = "the Sea of stars and a small Boat on it was never seen again by anyone who liked Été 42 !".split()


def _texts():
    """Texts with copies, near copies, odd white space and empty ones; all made up."""
    base = [" ".join(WORDS[(i * k) % len(WORDS)] for k in range(1, 60)) for i in range(1, 18)]
    near = [base[3] + " end", base[3].replace("small", "large", 1), base[5] + "\x0b tail", base[5].upper()]
    odd = [None, "", " ", "One", "one", "two words", "x" * 50_000, "a\tb\nc\r\nd", "\U0001f600 é ß", "of the. of the, of"]
    return base + base[:3] + near + odd + ["we sail, we sail; again and again\n"] * 40


@pytest.fixture(scope="module")
def corpus(spark):
    root = run_dir(spark, "test-corpus")
    rows = [
        (3 * i - 5, text, (None, "en", "de")[i % 3 if i % 7 == 0 else 1], None if i % 5 == 0 else f"s{i % 2}", i)
        for i, text in enumerate(_texts())
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{root}/empty/documents.parquet")
    return root, rows


def _fold(text):
    return (text or "").encode().lower().decode()


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_similar_documents_equal_all_pairs(spark, corpus):
    root, rows = corpus
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^ \t-\r]+", _fold(text))
        sets[doc_id] = set(zip(words, words[1:])) or set(map(tuple, [words] * bool(words)))
    component = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = min(component[a], component[b])
        if all(component[component[a]] == component[a] for a in sets):
            break
    found = {tuple(r) for r in jobs.similar_documents(spark, root).collect()}
    assert found == {(a, len(x), component[a], component[a] == a) for a, x in sets.items()}


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels, place):
    for level in levels[:-1]:
        start = place // 16 * 16
        run = level[start : start + 16]
        yield "".join(run[: place - start]), "".join(run[place - start + 1 :])
        place //= 16


def test_manifest_equals_a_tree_built_in_python(spark, corpus):
    root, rows = corpus

    def leaf(row, text):
        doc_id, _, lang, source, n_chars = row
        values = [doc_id, source, lang, n_chars, text]
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[3]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, name or ""))
    trees = [_levels([leaf(row, row[1]) for row in groups[name]]) for name in names]
    top = _levels([tree[-1][0] for tree in trees])
    expected = set()
    for i, (name, tree) in enumerate(zip(names, trees)):
        for place, row in enumerate(groups[name]):
            proof = [*_siblings(tree, place), *_siblings(top, i)]
            lowered = row[1] if row[1] is None or zlib.crc32(str(row[0]).encode()) % 5 else _fold(row[1])
            digest = leaf(row, lowered)
            for before, after in proof:
                digest = _sha(before + digest + after)
            joined = _sha("".join(a + b for a, b in proof))
            expected.add(
                (row[0], tree[0][place], tree[-1][0], top[-1][0], joined, digest, digest == top[-1][0])
            )
    assert {tuple(r) for r in jobs.dataset_manifest(spark, root).collect()} == expected


def test_collocations_equal_plain_counts(spark, corpus, monkeypatch):
    from shoplens.llm import phrase_mining

    # Many small ranges and shards, so that counts have to be put together again.
    monkeypatch.setattr(phrase_mining, "RANGE_BYTES", 2_000)
    root, rows = corpus
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", _fold(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(n)]))
    expected = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= 30}
        ranked = []
        for phrase, a in frequent.items():
            text = f" {' '.join(phrase)} "
            if any(p != phrase and text in f" {' '.join(p)} " and 100 * b >= 80 * a for p, b in frequent.items()):
                continue
            score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked), 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    assert expected
    assert sorted(map(tuple, jobs.collocations(spark, root).collect())) == sorted(expected)


def test_token_jobs_equal_the_libraries(spark, corpus):
    import tiktoken
    from tokenizers import Tokenizer

    root, rows = corpus
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_multi_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    from shoplens.llm.byte_bpe import SPLIT_PATTERN

    ranked = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = set()
    for doc_id, text, *_ in rows:
        ids = ranked.encode_ordinary(text or "")
        expected.add((doc_id, len(ids), _sha(",".join(map(str, ids))), _sha(text or "")))
    assert {tuple(r) for r in jobs.byte_bpe_round_trip(spark, root).collect()} == expected

    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    expected, start = set(), 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.add((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert {tuple(r) for r in jobs.stored_token_ids(spark, root).collect()} == expected


@pytest.mark.parametrize("job", [jobs.similar_documents, jobs.dataset_manifest, jobs.collocations, jobs.byte_bpe_round_trip])
def test_empty_tables_give_no_rows(spark, corpus, job):
    assert job(spark, f"{corpus[0]}/empty").collect() == []
