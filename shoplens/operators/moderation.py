"""Chat moderation: token sets, blocklist matches and verdicts, and reports on them.

A message is rejected when its token set meets the blocklist.  The list becomes a hashed set
that each token is looked up in, with no join or shuffle, in batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import can_match_token, is_command, token_set
from shoplens.sources.blocklist import distinct_words

# Default reply to a rejected message ("swearing is forbidden").
DEFAULT_WARNING = "Маты запрещены"

VERDICT_COLUMNS = ["update_id", "chat_id", "message_id", "n_matches", "action", "reply"]


def dedupe_updates(messages: DataFrame) -> DataFrame:
    """One row per ``update_id``; redelivered copies are equal, so any copy will do."""
    return messages.dropDuplicates(["update_id"])


def message_tokens(messages: DataFrame) -> DataFrame:
    """``update_id, token`` for every distinct token of every text."""
    texts = dedupe_updates(messages.select("update_id", "text")).where(F.col("text").isNotNull())
    return texts.select("update_id", F.explode(token_set(F.col("text"))).alias("token"))


def word_list(blocklist: DataFrame) -> list[str]:
    """The distinct words of the list, which is written by hand and so fits in the driver."""
    return sorted(r["word"] for r in distinct_words(blocklist).collect())


def with_matches(messages: DataFrame, blocklist: DataFrame, words: list[str] | None = None) -> DataFrame:
    """Add ``n_matches``: distinct tokens of ``text`` found in the blocklist (0 for NULL text)."""
    if words is None:
        words = word_list(blocklist)
    n = F.size(F.filter(token_set(F.col("text")), lambda token: token.isin(words)))
    return messages.withColumn("n_matches", F.when(F.col("text").isNull(), 0).otherwise(n).cast("int"))


def blocklist_flag(messages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``update_id, n_matches, blocked`` for every distinct update."""
    flagged = with_matches(dedupe_updates(messages.select("update_id", "text")), blocklist)
    return flagged.select("update_id", "n_matches", (F.col("n_matches") > 0).alias("blocked"))


def route(flagged: DataFrame, warning: str = DEFAULT_WARNING) -> DataFrame:
    """Turn ``n_matches`` into a verdict: ``action`` and ``reply``.

    Non-text updates and edits are skipped (edits are not screened); bot commands
    are left to their handlers; otherwise a listed word rejects with ``warning`` and
    anything else is echoed back unchanged.
    """
    skip = F.col("text").isNull() | F.col("edited_at").isNotNull()
    action = (
        F.when(skip, "skip")
        .when(is_command(F.col("text")), "command")
        .when(F.col("n_matches") > 0, "reject")
        .otherwise("echo")
    )
    reply = F.when(F.col("action") == "reject", F.lit(warning)).when(F.col("action") == "echo", F.col("text"))
    return (
        flagged.withColumn("action", action)
        .withColumn("n_matches", F.when(skip, F.lit(0)).otherwise(F.col("n_matches")).cast("int"))
        .withColumn("reply", reply)
    )


def message_moderation(messages: DataFrame, blocklist: DataFrame, warning: str = DEFAULT_WARNING) -> DataFrame:
    """``update_id, chat_id, message_id, n_matches, action, reply`` for every distinct update."""
    updates = dedupe_updates(messages.select("update_id", "chat_id", "message_id", "edited_at", "text"))
    return route(with_matches(updates, blocklist), warning).select(*VERDICT_COLUMNS)


def blocklist_audit(blocklist: DataFrame) -> DataFrame:
    """``word, n_entries, can_match`` per distinct entry, exactly as written."""
    return blocklist.groupBy("word").agg(F.count(F.lit(1)).alias("n_entries")).select(
        "word", "n_entries", can_match_token(F.col("word")).alias("can_match")
    )


def moderation_by_chat(verdicts: DataFrame) -> DataFrame:
    """Per chat: updates, and how many were echoed, rejected, skipped or commands."""
    v = verdicts.select("chat_id", "action")
    counts = v.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count_if(F.col("action") == "echo").alias("n_echo"),
        F.count_if(F.col("action") == "reject").alias("n_reject"),
        F.count_if(F.col("action") == "skip").alias("n_skip"),
        F.count_if(F.col("action") == "command").alias("n_command"),
    )
    screened = F.col("n_echo") + F.col("n_reject")
    return counts.withColumn(
        "reject_share", F.when(screened > 0, F.col("n_reject").cast("double") / screened)
    )


def _rejected(messages: DataFrame, blocklist: DataFrame, words: list[str] | None, *columns: str) -> DataFrame:
    """The chosen columns of every distinct update that screening rejects."""
    updates = dedupe_updates(messages.select("update_id", "edited_at", "text", *columns))
    return route(with_matches(updates, blocklist, words)).where(F.col("action") == "reject")


def blocked_word_hits(messages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per distinct list word: rejected updates whose tokens hold it, and their chats."""
    words = word_list(blocklist)
    listed = F.filter(token_set(F.col("text")), lambda token: token.isin(words))
    hits = _rejected(messages, blocklist, words, "chat_id").select("chat_id", F.explode(listed).alias("word"))
    # Few words, each in many messages: reduced per word and chat before the chats are counted.
    per_chat = hits.groupBy("word", "chat_id").agg(F.count(F.lit(1)).alias("n"))
    per_word = per_chat.groupBy("word").agg(F.sum("n").alias("n_messages"), F.count("chat_id").alias("n_chats"))
    return distinct_words(blocklist).join(per_word, "word", "left").select(
        "word",
        F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
        F.coalesce("n_chats", F.lit(0)).cast("long").alias("n_chats"),
    )


def repeat_offenders(messages: DataFrame, blocklist: DataFrame, min_rejects: int = 3) -> DataFrame:
    """Users with at least ``min_rejects`` rejected updates, with first and last time."""
    rejected = _rejected(messages, blocklist, None, "chat_id", "user_id", "sent_at")
    per_user = rejected.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rejected"),
        F.countDistinct("chat_id").alias("n_chats"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )
    return per_user.where(F.col("n_rejected") >= min_rejects)


def edit_evasion(messages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Messages that passed screening and were later edited to hold a listed word."""
    updates = dedupe_updates(
        messages.select("update_id", "chat_id", "message_id", "user_id", "edited_at", "text")
    )
    flagged = with_matches(updates, blocklist).withColumn("_blocked", F.col("n_matches") > 0)
    original = F.col("edited_at").isNull()
    per_message = flagged.groupBy("chat_id", "message_id").agg(
        F.count_if(original).alias("_originals"),
        F.count_if(original & (F.col("text").isNull() | F.col("_blocked"))).alias("_bad_originals"),
        F.min_by(F.when(original, F.struct("update_id", "user_id")), F.when(original, F.col("update_id"))).alias("_o"),
        F.min(F.when(~original & F.col("_blocked"), F.col("update_id"))).alias("edit_update_id"),
    )
    found = per_message.where(
        (F.col("_originals") > 0) & (F.col("_bad_originals") == 0) & F.col("edit_update_id").isNotNull()
    )
    return found.select(
        "chat_id",
        "message_id",
        F.col("_o.user_id").alias("user_id"),
        F.col("_o.update_id").alias("original_update_id"),
        "edit_update_id",
    )


def moderation_daily_by_chat(messages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per chat and calendar day of sending: updates, and how many got each verdict.

    The batch counterpart of the hourly stream, over every distinct update.  Updates
    are screened in place (the word list is an inline literal when small), and the
    counts use map-side combining, so the busy group chat is reduced per map task.
    """
    updates = dedupe_updates(messages.select("update_id", "chat_id", "sent_at", "edited_at", "text"))
    verdicts = route(with_matches(updates, blocklist))
    per_day = verdicts.groupBy("chat_id", F.date_format("sent_at", "yyyy-MM-dd").alias("period")).agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count_if(F.col("action") == "echo").alias("n_echo"),
        F.count_if(F.col("action") == "reject").alias("n_reject"),
        F.count_if(F.col("action") == "skip").alias("n_skip"),
        F.count_if(F.col("action") == "command").alias("n_command"),
    )
    return per_day


# A listed word as a word of its own: no letter or digit directly before or after it.
_ALONE = r"(?:\A|[^\p{L}\p{Nd}])%s(?:\z|[^\p{L}\p{Nd}])"


def screening_misses(messages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Listed words in echoed messages, which screening by tokens could not see.

    ``update_id, chat_id, message_id, word, whole``: one row per message and word that occurs
    anywhere in its text, whatever the case.  ``whole`` tells whether it stands there at least
    once as a word of its own, rather than only inside longer ones.
    """
    entries = blocklist.select(F.trim(F.lower("word")).alias("word"))
    words = word_list(entries.where(F.col("word") != ""))
    verdicts = message_moderation(messages, blocklist).where(F.col("action") == "echo")
    texts = verdicts.select("update_id", "chat_id", "message_id", F.lower("reply").alias("_text"))
    if not words:
        return texts.where(F.lit(False)).select(
            "update_id", "chat_id", "message_id", F.lit("").alias("word"), F.lit(False).alias("whole")
        )
    checks = [
        F.when(
            F.col("_text").contains(F.lit(word)),
            F.struct(F.lit(word).alias("word"), F.col("_text").rlike(_ALONE % _quoted(word)).alias("whole")),
        )
        for word in words
    ]
    found = texts.select("update_id", "chat_id", "message_id", F.explode(F.array_compact(F.array(*checks))).alias("_w"))
    return found.select("update_id", "chat_id", "message_id", "_w.word", "_w.whole")


def _quoted(word: str) -> str:
    """``word`` as a regular expression that matches it literally."""
    return "".join(f"\\x{{{ord(c):x}}}" for c in word)


# Latin letters that look like Cyrillic ones, in both cases' shapes, and these.
LATIN_LOOKALIKES = "abcehkmoptxy"
CYRILLIC_LOOKALIKES = "авсенкмортху"


def disguised_words(messages: DataFrame, blocklist: DataFrame, min_length: int = 4) -> DataFrame:
    """Listed words that echoed messages contain in disguise.

    ``update_id, chat_id, message_id, word, token, kind``: one row per message, word and token that
    equals the word once look-alike Latin letters count as Cyrillic (``letters``), or that does
    after one more edit (``typo``): a character added, removed or replaced, or two neighbours
    swapped.  Words shorter than ``min_length`` characters are left out.

    Strings one edit apart become equal when each loses at most one character.  So words and
    distinct tokens meet in a join on these shortened forms, whatever the length of the
    list, and only pairs that meet are compared.
    """
    plain = F.translate("text", LATIN_LOOKALIKES, CYRILLIC_LOOKALIKES)
    words = distinct_words(blocklist).where(can_match_token(F.col("word")) & (F.length("word") >= min_length))
    words = words.select("word", F.col("word").alias("text")).withColumn("text", plain)
    longest = words.agg(F.max(F.length("text"))).first()[0] or 0

    echoed = message_moderation(messages, blocklist).where(F.col("action") == "echo")
    tokens = echoed.select("update_id", "chat_id", "message_id", F.explode(token_set(F.col("reply"))).alias("token"))
    # Longer tokens are more than one edit away from every word.
    tokens = tokens.where(F.length("token").between(min_length - 1, longest + 1))
    distinct = tokens.select("token", F.col("token").alias("text")).distinct().withColumn("text", plain)

    w, t = _shortened(words).alias("w"), _shortened(distinct).alias("t")
    same = F.col("w.text") == F.col("t.text")
    found = (
        w.join(t, F.col("w.form") == F.col("t.form"))
        .where(same | _one_edit(F.col("w.text"), F.col("t.text")))
        .select("word", "token", F.when(same, "letters").otherwise("typo").alias("kind"))
        .distinct()
    )
    return tokens.join(found, "token").select("update_id", "chat_id", "message_id", "word", "token", "kind")


def _shortened(strings: DataFrame) -> DataFrame:
    """Each row once per ``form`` of its ``text``: whole, and without one of its characters."""
    places = F.sequence(F.lit(0), F.length("text"))
    forms = F.transform(
        places, lambda i: F.when(i == 0, F.col("text")).otherwise(F.concat(F.substring("text", F.lit(1), i - 1), F.substring("text", i + 1, F.length("text"))))
    )
    return strings.withColumn("form", F.explode(F.array_distinct(forms)))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one added, removed or replaced character, or one swap of neighbours, makes ``a`` equal ``b``."""

    def swapped(i: Column) -> Column:
        rest = F.substring(a, i + 2, F.length(a))
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), rest)

    swaps = F.when(F.length(a) > 1, F.sequence(F.lit(1), F.length(a) - 1)).otherwise(F.array().cast("array<int>"))
    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & F.exists(swaps, lambda i: swapped(i) == b))
