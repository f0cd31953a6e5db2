"""Conversation windows and packed sequences keep every text, checked in plain Python."""

import random

import pytest

from shoplens.llm import chat_windows, packing


def _conversations(seed):
    """Made-up turns; many look like the marks of a chat template."""
    rnd = random.Random(seed)
    parts = ["hello ", "<turn user>", "</turn>", "\\", "\\l", "<", ">", "\n", "ä\U0001f600", "x" * 30]
    rows = []
    for conv in range(40):
        for turn in range(rnd.randrange(1, 12)):
            role = "system" if turn == 0 and rnd.random() < 0.5 else ["user", "assistant"][turn % 2]
            rows.append((conv, turn, role, "".join(rnd.choices(parts, k=rnd.randrange(12)))))
    rows += [(100, 0, "system", "only this"), (101, 0, "assistant", None), (102, 1, None, "a<b"), (102, None, "user", "b")]
    rows += [(103, 0, "assistant", "again"), (103, 0, "assistant", "again"), (None, 0, "user", "lost")]
    rows += [(104, t, "assistant", "y" * 50_000) for t in range(3)]
    return rows


@pytest.mark.parametrize("budget,history", [(150, 60), (400, 0), (4096, 1024)])
def test_windows_hold_every_turn_once_and_mask_repeats(spark, budget, history):
    rows = _conversations(budget)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.chat_windows(table, budget, history)
    read = {r["conv_id"]: r for r in chat_windows.read_windows(windows).collect()}
    want = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r["turns"]] for c, r in read.items()} == want
    for conv, turns in want.items():
        assert read[conv]["loss_texts"] == [text for role, text in turns if role == "assistant" and text]

    for window in windows.collect():
        turns = want[window["conv_id"]]
        system = "<turn system>" if turns[0][0] == "system" else ""
        assert window["text"].startswith(system)
        new = window["text"].count("<turn ") - window["n_repeated"]
        if len(window["text"]) > budget:  # one turn that is too long, alone with the system turn
            assert new == 1 + (window["window"] == 0 and bool(system))
            assert window["n_repeated"] <= bool(system)


def test_history_fills_later_windows(spark):
    rows = [(1, t, ["user", "assistant"][t % 2], "word " * 5) for t in range(20)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repeated = [r["n_repeated"] for r in chat_windows.chat_windows(table, 300, 100).orderBy("window").collect()]
    assert repeated[0] == 0 and len(repeated) > 2 and max(repeated) > 0
    assert chat_windows.chat_windows(table.limit(0)).count() == 0


def _documents(spark, seed, n=500):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        text = "copied text" if i % 5 == 0 else "z" * rnd.randrange(250)
        rows.append((i, text, rnd.choice(["hot", "hot", "a", "b", "c", None]), "x"))
    rows += [(n, None, "a", "x"), (n + 1, "", "a", "x"), (n + 2, "q" * 1000, "a", "x"), (n + 2, "q" * 1000, "a", "x")]
    rows += [(None, "no id", "b", "x"), (3, "same id, other text", "a", "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, start string")


def test_sequences_hold_every_character_once_without_conflicts(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 100)
    rows, docs = _documents(spark, 1)
    out = packing.pack_documents(docs, capacity=300).collect()
    sizes = {}
    for i, text, _, _ in {r[:2] + (None, None) for r in rows}:
        sizes.setdefault(i, []).append(len(text or ""))
    pieces, sequences = {}, {}
    for r in out:
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        sequences.setdefault(r["sequence"], []).append(r)
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: sum(n) for i, n in sizes.items()}
    assert sorted(pieces[502]) == [(0, 300), (300, 300), (600, 300), (900, 100)]
    sources = {i: {s for j, _, s, _ in rows if j == i} for i in sizes}
    copied = {i for i, text, _, _ in rows if text == "copied text"}
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: (r["offset"], r["length"])):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 300
        known = [min(sources[r["doc_id"]]) for r in held if len(sources[r["doc_id"]] - {None}) == 1]
        assert len(known) == len(set(known))
        assert len(copied & {r["doc_id"] for r in held}) <= 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_the_fullest_compatible_sequence_is_chosen():
    # 6 and 5 open two sequences; the 3 fits best beside the 6 but shares its source.
    where, offsets = packing.best_fit([6, 5, 3], ["a", "b", "a"], [None, None, None], 10)
    assert where == [0, 1, 1] and offsets == [0, 0, 5]
    where, _ = packing.best_fit([6, 5, 3], ["a", "b", "c"], [1, 2, 1], 10)
    assert where == [0, 1, 1]
    where, _ = packing.best_fit([6, 5, 3], ["a", "b", "c"], [1, 2, 3], 10)
    assert where == [0, 1, 0]


def test_pieces_carry_their_text(spark):
    docs = spark.createDataFrame([(1, "äb" * 10, "s", "x"), (2, None, "s", "x")], "doc_id long, text string, source string, start string")
    out = packing.packed_texts(docs, capacity=15).orderBy("doc_id", "start").collect()
    assert [r["text"] for r in out] == [("äb" * 10)[:15], ("äb" * 10)[15:], ""]


def test_null_and_shared_ids_keep_their_own_texts(spark):
    texts = [(None, "no id"), (None, "nor here"), (7, "a longer text"), (7, "short"), (7, "SHORT"), (7, "short"), (8, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, source string")
    out = packing.packed_texts(docs, capacity=10).collect()
    found = sorted((str(r["doc_id"]), r["start"], r["text"]) for r in out)
    assert found == sorted(
        [("None", 0, "no id"), ("None", 0, "nor here"), ("7", 0, "a longer t"), ("7", 10, "ext")]
        + [("7", 0, "short"), ("7", 0, "SHORT"), ("8", 0, "")]
    )
