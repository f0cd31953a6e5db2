"""Find credentials in texts, scanning each distinct text once per version of the rules.

Texts are addressed by their SHA-256.  A ledger, a Parquet table in a folder of the caller's
choice, records what each rule version found in each text.  A run scans only the texts
that the ledger lacks for the current rules, appends its findings, and joins the findings
back to every row that holds the text.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import run_dir

# Per kind: the pattern, and how many characters its last group (or the whole match) needs.
# Runs of hexadecimal digits and access keys are never cut, so their length can stand in the
# pattern; a short assigned value still uses up the text it matched.
RULES = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
    # Begins where a run of its characters does, so that no run is searched more than once.
    "jwt": (r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+", 20),
    # Up to the next five hyphens; encrypted keys have header lines with single ones.
    "private_key": (
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,30}PRIVATE KEY-----)?",
        20,
    ),
}
# Goes up whenever RULES change, so that texts already scanned are scanned again.
RULE_VERSION = 2

SPANS = "array<struct<kind: string, start: int, end: int>>"
# Texts with secrets are joined without a shuffle of the corpus while their spans fit in this.
BROADCAST_BYTES = 32 << 20


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in order; offsets are code points, end exclusive.

    Matches of one kind never overlap, those of different kinds may.
    """
    found = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, least)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[match.re.groups]) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _spans(text: Column) -> Column:
    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)])

    return scan(text)


def _address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_texts(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Scan what the ledger lacks, add it there, and return the ledger's rows for current rules.

    The result has ``address`` (a text's SHA-256) and ``spans``.  A stopped run adds nothing
    or all of its findings.
    """
    spark = docs.sparkSession
    texts = docs.select(_address(F.col(text_col)).alias("address"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = _read(docs, ledger)
    if known is not None:
        texts = texts.join(known.select("address"), "address", "left_anti")
    # Copies are reduced to one text in each task before the shuffle.
    distinct = texts.groupBy("address").agg(F.first("text").alias("text"))
    found = distinct.select("address", F.lit(RULE_VERSION).alias("rule_version"), _spans(F.col("text")).alias("spans"))
    found.write.mode("append").parquet(ledger)
    return _read(spark.range(0), ledger)


def _read(any_frame: DataFrame, ledger: str) -> DataFrame | None:
    schema = f"address binary, rule_version int, spans {SPANS}"
    try:
        rows = any_frame.sparkSession.read.schema(schema).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.where(F.col("rule_version") == RULE_VERSION).select("address", "spans")


def find_secrets(docs: DataFrame, ledger: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, the secrets found in its whole text.

    Null texts count as empty and have none.  Rows that repeat an id each get their own
    row.  Without a ``ledger`` folder the run starts a new one.  An empty table gives no rows.
    """
    findings = scan_new_texts(docs, ledger or run_dir(docs.sparkSession, "secret-ledger"), text_col)
    rows = docs.select(F.col(id_col), _address(F.col(text_col)).alias("address"))
    spans = F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    return rows.join(_hits(findings), "address", "left").select(id_col, spans)


def _hits(findings: DataFrame) -> DataFrame:
    """The texts with secrets, to be joined on the right of a left join.

    Few of them are broadcast.  Otherwise the rows are shuffled by address, and Spark splits
    the copies of a very common text over several tasks, as it can in a left join.
    """
    hits = findings.where(F.size("spans") > 0)
    size = hits.agg(F.sum(64 + 32 * F.size("spans"))).first()[0] or 0
    return F.broadcast(hits) if size <= BROADCAST_BYTES else hits


def redact_secrets(docs: DataFrame, ledger: str | None = None, text_col: str = "text") -> DataFrame:
    """All documents with each secret replaced by its kind in brackets, such as ``[assign]``.

    Overlapping secrets are replaced together, under the kind of the first.  Other columns
    and texts without secrets stay as they are.
    """

    @F.pandas_udf("string")
    def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_redacted(text, found) for text, found in zip(texts, spans)], dtype=object)

    findings = scan_new_texts(docs, ledger or run_dir(docs.sparkSession, "secret-ledger"), text_col)
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _address(F.col(text_col)).alias("address")
    )
    text = F.when(F.col("spans").isNull(), F.col(f"row.`{text_col}`")).otherwise(
        redact(F.when(F.col("spans").isNotNull(), F.col(f"row.`{text_col}`")), F.col("spans"))
    )
    return row.join(_hits(findings), "address", "left").select(
        *[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    )


def _redacted(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    out, done = [], 0
    for span in spans:
        if span["start"] >= done:
            out += [text[done : span["start"]], f"[{span['kind']}]"]
        done = max(done, span["end"])
    return "".join([*out, text[done:]])
