"""Phrases that occur far more often than their parts suggest, counted with word automata.

Every shard of the corpus sorts the word sequences that start at its words and builds from them a
weighted acyclic automaton: a state for each distinct beginning, an arc for each next word, and on
it how often the phrase up to there occurs.  A sequence adds only the arcs in which it
differs from the one sorted before it.  The automata are cut at common splitters, so all
beginnings in one prefix range meet in one task, which unites them and sums their weights.

Counts of a phrase's parts come from composing its cuts with the united counts: an equi-join,
because a part of a frequent phrase is at least as frequent and so is always there.

All words are counted.  The splitters come from a bounded sample and only set how evenly the
ranges are filled.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_k_per_group
from shoplens.session import cut_lineage

# Words of the longest phrase.
LONGEST = 4
# Words that a shard sorts at a time, and bytes of text for one prefix range; both bound memory.
SHARD_WORDS = 3_000_000
RANGE_BYTES = 12_000_000
# Documents sampled for the splitters, and sequences taken from each.
SAMPLED_DOCS = 4_000
SAMPLED_SEQUENCES = 16

# A byte that UTF-8 never contains stands for the end of a piece of text.
_END = b"\xff"
_LETTERS = bytes.maketrans(
    (string.ascii_uppercase + ".,;:!?\n\x0b\x0c\r").encode(), string.ascii_lowercase.encode() + _END * 10
)


def tokens(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, with an end mark after each piece."""
    return ((text or "").encode().translate(_LETTERS) + _END).replace(_END, b" \xff ").split()


def sequences(ids: np.ndarray) -> np.ndarray:
    """For each word, itself and the words after it in its piece; ``ids`` has 0 at the ends of pieces."""
    padded = np.append(ids, np.zeros(LONGEST, ids.dtype))
    rows = [ids]
    for ahead in range(1, LONGEST):
        rows.append(np.where(rows[-1] > 0, padded[ahead : ahead + len(ids)], 0))
    return np.stack(rows)[:, ids > 0]


@dataclass(frozen=True)
class Automaton:
    """Distinct word sequences in order, as numbers of ``words`` from 1; 0 fills up short ones."""

    words: list[bytes]
    paths: np.ndarray  # a row per place in the sequence
    weights: np.ndarray  # how often each sequence occurs

    @classmethod
    def build(cls, words: list[bytes], paths: np.ndarray, weights: np.ndarray | None = None) -> Automaton:
        """Sort sequences over sorted ``words`` and add up equal ones."""
        high, low = (paths[i].astype(np.int64) << 32 | paths[i + 1] for i in (0, 2))
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))[: len(high)]
        weights = np.ones(len(high), np.int64) if weights is None else weights[order]
        return cls(words, paths[:, order[first]], np.add.reduceat(weights, first) if len(first) else weights)

    def new_arcs(self) -> np.ndarray:
        """Which arcs each sequence adds to those of the one before it."""
        differs = np.ones(self.paths.shape, bool)
        differs[:, 1:] = np.logical_or.accumulate(self.paths[:, 1:] != self.paths[:, :-1])
        return differs & (self.paths > 0)

    def place(self, splitter: list[bytes]) -> int:
        """How many sequences come before ``splitter``."""
        start, end = 0, len(self.weights)
        for row, word in zip(self.paths, splitter):
            number = bisect_left(self.words, word) + 1
            start, end = start + np.searchsorted(row[start:end], [number, number + 1])
            if number > len(self.words) or self.words[number - 1] != word:
                return int(start)
        return int(start)

    def part(self, start: int, end: int) -> Automaton:
        """The sequences in a range, with only the words they use."""
        used, paths = np.unique(np.append(0, self.paths[:, start:end]), return_inverse=True)
        paths = paths[1:].reshape(LONGEST, -1).astype(np.int32)
        return Automaton([self.words[i - 1] for i in used[1:]], paths, self.weights[start:end])

    def store(self) -> bytes:
        """The arcs level by level: their words, and how many follow from each state."""
        arcs = self.new_arcs()
        columns = [self.words, self.weights]
        # A sequence is known by how many arcs it shares with the one before it, and its own ones.
        columns.append((arcs.argmax(axis=0)).astype(np.uint8))
        columns.append((self.paths > 0).sum(axis=0).astype(np.uint8))
        columns += [row[new] for row, new in zip(self.paths, arcs)]
        sink = pa.BufferOutputStream()
        batch = pa.StructArray.from_arrays(
            [pa.array([c], pa.list_(t)) for c, t in zip(columns, _STORED_TYPES)], [str(i) for i in range(len(columns))]
        )
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, pa.schema(batch.type), options=options) as stream:
            stream.write_batch(pa.RecordBatch.from_struct_array(batch))
        return sink.getvalue().to_pybytes()

    @classmethod
    def load(cls, stored: bytes) -> Automaton:
        """The automaton that :meth:`store` wrote."""
        (batch,) = pa.ipc.open_stream(stored)
        words, weights, shared, lengths, *levels = (c[0].values for c in batch.columns)
        shared, lengths = shared.to_numpy(), lengths.to_numpy()
        paths = np.zeros((LONGEST, len(shared)), np.int32)
        for level, labels in enumerate(levels):
            has, new = lengths > level, (lengths > level) & (shared <= level)
            paths[level, has] = labels.to_numpy()[np.cumsum(new)[has] - 1]
        return cls(words.to_pylist(), paths, weights.to_numpy().astype(np.int64))


_STORED_TYPES = [pa.binary(), pa.int64(), pa.uint8(), pa.uint8(), *[pa.int32()] * LONGEST]


def unite(automata: Iterator[Automaton]) -> Automaton:
    """One automaton with the summed weights of all."""
    total = Automaton([], np.empty((LONGEST, 0), np.int32), np.empty(0, np.int64))
    waiting: list[Automaton] = []
    for automaton in automata:
        waiting.append(automaton)
        if sum(len(a.weights) for a in waiting) > max(SHARD_WORDS // 2, len(total.weights)):
            total, waiting = _united([total, *waiting]), []
    return _united([total, *waiting])


def _united(automata: list[Automaton]) -> Automaton:
    words = sorted(set().union(*[a.words for a in automata]))
    number = {word: i for i, word in enumerate(words, 1)}
    paths = []
    for a in automata:
        renumbered = np.fromiter((number[w] for w in a.words), np.int32, len(a.words))
        paths.append(np.append(np.int32(0), renumbered)[a.paths])
    return Automaton.build(words, np.concatenate(paths, axis=1), np.concatenate([a.weights for a in automata]))


class _Shard:
    """The words of one language that a task has read and not yet sorted."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {_END: 0}
        self.ids: list[np.ndarray] = []

    def add(self, text: str | None) -> int:
        found, numbers = tokens(text), self.numbers
        self.ids.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int32, len(found)))
        return len(found)

    def automaton(self) -> Automaton:
        words = list(self.numbers)[1:]
        order = sorted(range(len(words)), key=words.__getitem__)
        rank = np.zeros(len(words) + 1, np.int32)
        rank[np.array(order, np.int64) + 1] = np.arange(1, len(words) + 1)
        ids = rank[np.concatenate(self.ids)]
        return Automaton.build([words[i] for i in order], sequences(ids))


def _splitters(docs: DataFrame) -> dict[str, list[list[bytes]]]:
    """Where to cut the sorted sequences of each language, from a bounded sample of documents."""
    count, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    ranges = int((size or 0) // RANGE_BYTES) + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(*[batch.column(c).to_pylist() for c in ("lang", "text")]):
                found = tokens(text)
                for at in range(0, len(found), len(found) // SAMPLED_SEQUENCES + 1):
                    own = found[at : at + LONGEST]
                    own = own[: own.index(_END)] if _END in own else own
                    if own:
                        rows.append({"lang": lang, "words": own})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("words", pa.list_(pa.binary()))]))

    chosen = docs.where(F.rand(7) < min(1.0, SAMPLED_DOCS / max(count, 1))).limit(2 * SAMPLED_DOCS)
    found = chosen.mapInArrow(sample, "lang string, words array<binary>").distinct().collect()
    ordered = sorted((lang, [bytes(w) for w in words]) for lang, words in found)
    cuts: dict[str, list[list[bytes]]] = {}
    for i in range(1, min(ranges, len(ordered))):
        lang, words = ordered[i * len(ordered) // ranges]
        if words not in cuts.setdefault(lang, [])[-1:]:
            cuts[lang].append(words)
    return cuts


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, words, a``: all phrases of up to ``LONGEST`` words that occur ``least`` times or more.

    ``docs`` has the columns ``lang`` and ``text``.  The phrase with no words counts all words of its
    language and is always there.
    """
    cuts = docs.sparkSession.sparkContext.broadcast(_splitters(docs))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, _Shard] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                held += shards.setdefault(lang.as_py(), _Shard()).add(text.as_py())
                if held >= SHARD_WORDS:
                    yield from _cut(shards, cuts.value)
                    shards, held = {}, 0
        yield from _cut(shards, cuts.value)

    def count(key: tuple[pa.Scalar, ...], group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = (cell.as_py() for batch in group for cell in batch.column("automaton"))
        yield from _frequent(key[0].as_py(), unite(map(Automaton.load, stored)), least)

    ranges = docs.mapInArrow(build, "lang string, range int, automaton binary")
    counts = ranges.groupBy("lang", "range").applyInArrow(count, "lang string, phrase string, words int, a long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("words") == 0))


def _cut(shards: dict[str, _Shard], cuts: dict[str, list[list[bytes]]]) -> Iterator[pa.RecordBatch]:
    for lang, shard in shards.items():
        whole = shard.automaton()
        ends = [whole.place(splitter) for splitter in cuts.get(lang, [])] + [len(whole.weights)]
        for i, (start, end) in enumerate(zip([0, *ends], ends)):
            if start < end:
                stored = whole.part(start, end).store()
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang], pa.string()), "range": pa.array([i], pa.int32()), "automaton": [stored]}
                )


def _frequent(lang: str, automaton: Automaton, least: int) -> Iterator[pa.RecordBatch]:
    """The phrases of one range that are frequent, or may be together with the next ranges."""
    arcs, sums = automaton.new_arcs(), np.append(0, np.cumsum(automaton.weights))
    phrases, sizes, weights = [""], [0], [int(sums[-1])]
    for level in range(LONGEST):
        # An arc ends where a shorter or equal part of the sequence changes.
        starts = np.flatnonzero(arcs[: level + 1].any(axis=0) | (automaton.paths[level] == 0))
        total = np.diff(sums[np.append(starts, len(automaton.weights))])
        real = automaton.paths[level, starts] > 0
        # A range border may run through the phrases that the first and last sequences begin with.
        border = np.isin(np.arange(len(starts)), [0, len(starts) - 1])
        for i in np.flatnonzero(real & ((total >= least) | border)):
            path = automaton.paths[: level + 1, starts[i]]
            phrases.append(b" ".join([automaton.words[w - 1] for w in path]).decode())
            sizes.append(level + 1)
            weights.append(int(total[i]))
    columns = [pa.array([lang] * len(phrases)), pa.array(phrases), pa.array(sizes, pa.int32()), pa.array(weights)]
    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "a"])


def find_collocations(
    docs: DataFrame,
    least: int = 30,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased (A-Z), stand between spaces or tabs, and belong to one phrase only
    within a piece of text that punctuation or a line end closes.  ``a`` counts a phrase, ``n`` all
    words of its language.  A phrase that occurs ``least`` times is cut after each of its words; of the
    two parts' counts ``l`` and ``r`` follows the score ``2,000,000 a / (l + r)``, rounded down, and
    the cut with the lowest counts, the first one if several do.  Phrases are left out if a
    longer one around them, itself frequent, has four fifths of their occurrences.

    Null texts count as empty, and a null language as ``und``.  Other columns are not read; an empty
    table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = cut_lineage(count_phrases(texts, least))
    phrases = counts.where("words >= 2")

    # A phrase inside a longer one: all runs of two or more of its words but the whole.
    word = F.split("phrase", " ")
    runs = F.array(*[F.struct(F.lit(s).alias("at"), F.lit(n).alias("n")) for n in range(2, LONGEST) for s in range(1, LONGEST - n + 2)])
    inside = (
        phrases.where("words > 2")
        .select("lang", "a", "words", word.alias("word"), F.explode(runs).alias("run"))
        .where("run.n < words and run.at + run.n - 1 <= words")
        .groupBy("lang", F.array_join(F.slice("word", F.col("run.at"), F.col("run.n")), " ").alias("phrase"))
        .agg(F.max("a").alias("around"))
    )
    kept = phrases.join(inside, ["lang", "phrase"], "left").where("around is null or 100 * around < 80 * a")

    cuts = kept.select("lang", "phrase", "a", "words", word.alias("word"), F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("word", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("word", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"),
    )
    part = counts.where("words > 0")
    score = F.expr("cast(2000000 as decimal(10, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    scored = (
        cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
        .join(part.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    best = top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    total = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
