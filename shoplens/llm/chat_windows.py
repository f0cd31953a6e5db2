"""Cut conversations into training windows with loss masks.

Each turn is written as ``<turn ROLE>TEXT</turn>``.  Angle brackets and backslashes inside
roles and texts are escaped, so the marks never occur there and can be read back.

Windows are chosen from the running sums of the turns' sizes.  Each takes as many whole new
turns as fit in the budget beside the conversation's leading system turn.  Room that is left
is filled with the turns just before them, up to a limit.  Only assistant texts among the
new turns count for the loss, so every one of them counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters in a window, and how many of them may repeat earlier turns.
BUDGET = 4_096
HISTORY = 1_024

_ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    """Replace backslashes and angle brackets by a backslash and a letter."""
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window of each conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_repeated`` (how many of its first
    turns repeat earlier ones) and ``loss_spans`` (start and exclusive end, in characters of
    ``text``, of what is trained on).

    Turns are ordered by number, then role and text; repeated rows are turns of their own.
    Null roles and texts count as empty, null turn numbers come first, and null
    ``conv_id`` is one conversation.  A turn that doesn't fit in the budget gets a longer
    window without history.  An empty table gives no rows.

    A conversation is held in one row while it is cut, as its texts are in the result.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.concat(F.lit("<turn "), escape(role), F.lit(">"))
    turn = F.struct(
        F.col("turn"), role.alias("role"), text.alias("plain"), mark.alias("mark"), escape(text).alias("body")
    )
    turns = F.sort_array(F.collect_list(turn))
    written = F.transform(
        "turns",
        lambda t: F.struct(
            t["role"].alias("role"),
            F.length(t["mark"]).alias("lead"),
            F.length(t["body"]).alias("body"),
            F.concat(t["mark"], t["body"], F.lit("</turn>")).alias("text"),
        ),
    )
    leads = F.element_at("turns", 1)["role"] == "system"
    sized = (
        conversations.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select("conv_id", written.alias("turns"))
        .select(
            "conv_id",
            F.when(leads, F.element_at("turns", 1)["text"]).otherwise("").alias("system"),
            F.when(leads, F.slice("turns", 2, F.size("turns"))).otherwise(F.col("turns")).alias("turns"),
            leads.cast("int").alias("n_system"),
        )
        .withColumn("room", F.lit(budget) - F.length("system"))
        .withColumn("ends", _running_sums(F.col("turns")))
    )
    cut = sized.withColumn("firsts", _window_starts(F.col("ends"), F.col("room")))
    windows = cut.select("*", F.posexplode("firsts").alias("window", "first"))
    last = F.coalesce(F.try_element_at("firsts", F.col("window") + 2), F.size("turns"))
    windows = windows.withColumn("last", last)
    # Sums before the window's first new turn and after its last.
    before, after = F.element_at("ends", F.col("first") + 1), F.element_at("ends", F.col("last") + 1)
    allowed = F.greatest(F.lit(0), F.least(F.lit(history), F.col("room") - (after - before)))
    windows = windows.withColumn("least", before - allowed)
    windows = windows.withColumn("from", F.size(F.filter("ends", lambda end: end < F.col("least"))))
    windows = windows.withColumn("shown", F.slice("turns", F.col("from") + 1, F.col("last") - F.col("from")))
    origin = F.length("system") - F.element_at("ends", F.col("from") + 1)
    new = F.transform(
        F.slice("turns", F.col("first") + 1, F.col("last") - F.col("first")),
        lambda t, i: F.struct(
            t["role"].alias("role"),
            (F.element_at("ends", F.col("first") + i + 1) + origin + t["lead"]).alias("start"),
            t["body"].alias("length"),
        ),
    )
    spans = F.transform(
        F.filter(new, lambda t: (t["role"] == "assistant") & (t["length"] > 0)),
        lambda t: F.struct(t["start"].alias("start"), (t["start"] + t["length"]).alias("end")),
    )
    return windows.select(
        "conv_id",
        "window",
        F.concat("system", F.array_join(F.transform("shown", lambda t: t["text"]), "")).alias("text"),
        (F.when(F.col("window") > 0, F.col("n_system")).otherwise(0) + F.col("first") - F.col("from")).alias(
            "n_repeated"
        ),
        spans.alias("loss_spans"),
    )


def _running_sums(turns: Column) -> Column:
    """0, then the size of all turns up to each."""
    return F.aggregate(
        turns,
        F.array(F.lit(0)),
        lambda sums, t: F.array_append(sums, F.element_at(sums, -1) + F.length(t["text"])),
    )


def _window_starts(ends: Column, room: Column) -> Column:
    """The first new turn (from 0) of every window: one opens when the next turn has no room."""
    start = F.struct(F.array(F.lit(0)).alias("firsts"), F.lit(0).alias("base"), F.lit(-1).alias("at"), F.lit(0).alias("sum"))

    def step(state: Column, end: Column) -> Column:
        full = (end - state["base"] > room) & (state["at"] > F.element_at(state["firsts"], -1))
        return F.struct(
            F.when(full, F.array_append(state["firsts"], state["at"])).otherwise(state["firsts"]).alias("firsts"),
            F.when(full, state["sum"]).otherwise(state["base"]).alias("base"),
            (state["at"] + 1).alias("at"),
            end.alias("sum"),
        )

    return F.aggregate(ends, start, step, lambda state: state["firsts"])


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows: ``conv_id``, ``turns`` and ``loss_texts``.

    ``turns`` holds each turn's role and text once, in order; ``loss_texts`` what the loss
    spans mark.
    """
    turn = r"<turn ([^<>]*)>([^<>]*)</turn>"
    roles = F.regexp_extract_all("text", F.lit(turn), F.lit(1))
    texts = F.regexp_extract_all("text", F.lit(turn), F.lit(2))
    turns = F.transform(
        F.arrays_zip(roles.alias("role"), texts.alias("text")),
        lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")),
    )
    marked = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))
    )
    read = windows.select(
        "conv_id",
        F.struct(
            "window",
            F.slice(turns, F.col("n_repeated") + 1, F.greatest(F.size(turns), F.lit(1))).alias("turns"),
            marked.alias("loss_texts"),
        ).alias("part"),
    )
    parts = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return parts.select(
        "conv_id",
        F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
        F.flatten(F.transform("parts", lambda p: p["loss_texts"])).alias("loss_texts"),
    )
