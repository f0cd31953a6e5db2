"""The whole corpus pipeline over a small corpus made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline
from shoplens.session import run_dir

PARTS = ["ba", "lo", "mi", "ren", "tas", "ku", "do", "fe", "sil", "nor"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rnd, toxic):
    """Words of random syllables; those that stand for insults begin with a stem of their own."""
    words = ["".join(rnd.choices(PARTS, k=rnd.randrange(1, 5))) for _ in range(rnd.randrange(40, 120))]
    for _ in range(6 * toxic):
        words[rnd.randrange(len(words))] = "grumpf" + rnd.choice(PARTS)
    return " ".join(words)


def _run(spark, docs, labels):
    root = run_dir(spark, "test-pipeline")
    rows = [(i, text, "en", f"s{n % 3}", None) for n, (i, text) in enumerate(docs)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, root).collect():
        pieces[r["doc_id"]].append((r["start"], r["text"]))
    return {i: "".join(text for _, text in sorted(found)) for i, found in pieces.items()}


def test_clean_documents_come_out_whole_and_the_rest_is_gone(spark):
    rnd = random.Random(5)
    docs = [(i, _text(rnd, i % 4 == 0)) for i in range(400)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    long = " ".join(_text(rnd, False) for _ in range(100))
    # An invented password; the copies differ in case only, the near copy in its last word.
    docs += [(1000, docs[1][1].upper()), (1001, long), (1002, long + " end"), (1003, docs[2][1] + " password=abc123xyz")]
    docs += [(None, _text(rnd, False))]
    out = _run(spark, docs, labels)

    whole = dict(docs)
    toxic = {i for i in range(0, 400, 4)}
    clean = {i for i in range(400) if i % 4} | {1001, None}
    assert len(toxic & set(out)) <= 5 and len(clean - set(out)) <= 15
    assert not {1000, 1002} & set(out)
    for i, text in out.items():
        assert text == whole[i].replace("password=abc123xyz", "[assign]")
    assert "password" not in " ".join(out.values())


def test_an_empty_corpus_gives_no_sequences(spark):
    assert _run(spark, [], []) == {}
