"""Runnable moderation jobs over the ``messages`` and ``blocklist`` tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import moderation as M
from shoplens.plans.loads import read_updates, store_updates
from shoplens.session import run_dir
from shoplens.sources.tables import read_table

MIN_REJECTS = 3


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "messages"), read_table(spark, root, "blocklist")


def message_tokens(spark: SparkSession, root: str) -> DataFrame:
    return M.message_tokens(read_table(spark, root, "messages"))


# Tokens: split at single spaces, lower-case, drop ASCII punctuation, de-duplicate.
TOKENS_CTE = r"""
updates AS (SELECT DISTINCT ON (update_id) * FROM messages ORDER BY update_id),
tokens AS (
  SELECT DISTINCT update_id,
         regexp_replace(lower(piece), '[!-/:-@\[-`{-~]', '', 'g') AS token
  FROM (SELECT update_id, unnest(string_split(text, ' ')) AS piece FROM updates WHERE text IS NOT NULL)
),
words AS (SELECT DISTINCT word FROM blocklist WHERE word IS NOT NULL),
matches AS (SELECT t.update_id, count(*) AS n FROM tokens t JOIN words w ON w.word = t.token GROUP BY t.update_id)"""

MESSAGE_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT update_id, token FROM tokens"


def blocklist_flag(spark: SparkSession, root: str) -> DataFrame:
    return M.blocklist_flag(*_tables(spark, root))


BLOCKLIST_FLAG_SQL = f"""
WITH {TOKENS_CTE}
SELECT u.update_id, CAST(coalesce(m.n, 0) AS INTEGER) AS n_matches, coalesce(m.n, 0) > 0 AS blocked
FROM updates u LEFT JOIN matches m USING (update_id)
"""


def blocklist_audit(spark: SparkSession, root: str) -> DataFrame:
    return M.blocklist_audit(read_table(spark, root, "blocklist"))


BLOCKLIST_AUDIT_SQL = r"""
SELECT word, count(*) AS n_entries,
       (strpos(word, ' ') = 0 AND NOT regexp_matches(word, '[!-/:-@\[-`{-~]') AND lower(word) = word) AS can_match
FROM blocklist GROUP BY word
"""


def _verdicts(spark: SparkSession, root: str) -> DataFrame:
    return M.message_moderation(*_tables(spark, root))


def message_moderation(spark: SparkSession, root: str) -> DataFrame:
    """Screen every update and store the verdicts; returns the stored table."""
    out = run_dir(spark, "message_moderation")
    _verdicts(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


VERDICTS_CTE = rf"""{TOKENS_CTE},
flagged AS (
  SELECT u.*, coalesce(m.n, 0) AS n,
         split_part(regexp_extract(text, '^\s*(\S+)', 1), '@', 1) IN ('/start', '/start_menu') AS is_command
  FROM updates u LEFT JOIN matches m USING (update_id)
),
verdicts AS (
  SELECT update_id, chat_id, message_id, user_id, sent_at,
         CAST(CASE WHEN text IS NULL OR edited_at IS NOT NULL THEN 0 ELSE n END AS INTEGER) AS n_matches,
         CASE WHEN text IS NULL OR edited_at IS NOT NULL THEN 'skip'
              WHEN is_command THEN 'command'
              WHEN n > 0 THEN 'reject' ELSE 'echo' END AS action,
         text
  FROM flagged
)"""

MESSAGE_MODERATION_SQL = f"""
WITH {VERDICTS_CTE}
SELECT update_id, chat_id, message_id, n_matches, action,
       CASE action WHEN 'reject' THEN '{M.DEFAULT_WARNING}' WHEN 'echo' THEN text END AS reply
FROM verdicts
"""


def moderation_by_chat(spark: SparkSession, root: str) -> DataFrame:
    return M.moderation_by_chat(_verdicts(spark, root))


MODERATION_BY_CHAT_SQL = f"""
WITH {VERDICTS_CTE},
c AS (SELECT chat_id, count(*) AS n_updates,
             count(*) FILTER (WHERE action = 'echo') AS n_echo, count(*) FILTER (WHERE action = 'reject') AS n_reject,
             count(*) FILTER (WHERE action = 'skip') AS n_skip, count(*) FILTER (WHERE action = 'command') AS n_command
      FROM verdicts GROUP BY chat_id)
SELECT *, CASE WHEN n_echo + n_reject > 0 THEN n_reject / (n_echo + n_reject) END AS reject_share FROM c
"""


def moderation_daily_by_chat(spark: SparkSession, root: str) -> DataFrame:
    return M.moderation_daily_by_chat(*_tables(spark, root))


MODERATION_DAILY_BY_CHAT_SQL = f"""
WITH {VERDICTS_CTE}
SELECT chat_id, strftime(sent_at, '%Y-%m-%d') AS period, count(*) AS n_updates,
       count(*) FILTER (WHERE action = 'echo') AS n_echo, count(*) FILTER (WHERE action = 'reject') AS n_reject,
       count(*) FILTER (WHERE action = 'skip') AS n_skip, count(*) FILTER (WHERE action = 'command') AS n_command
FROM verdicts GROUP BY 1, 2
"""


def blocked_word_hits(spark: SparkSession, root: str) -> DataFrame:
    return M.blocked_word_hits(*_tables(spark, root))


BLOCKED_WORD_HITS_SQL = f"""
WITH {VERDICTS_CTE},
hits AS (SELECT t.token AS word, count(DISTINCT v.update_id) AS n_messages, count(DISTINCT v.chat_id) AS n_chats
         FROM verdicts v JOIN tokens t USING (update_id) WHERE v.action = 'reject' GROUP BY t.token)
SELECT w.word, coalesce(h.n_messages, 0) AS n_messages, coalesce(h.n_chats, 0) AS n_chats
FROM words w LEFT JOIN hits h USING (word)
"""


def repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    return M.repeat_offenders(*_tables(spark, root), MIN_REJECTS)


REPEAT_OFFENDERS_SQL = f"""
WITH {VERDICTS_CTE}
SELECT user_id, count(*) AS n_rejected, count(DISTINCT chat_id) AS n_chats, min(sent_at) AS first_at, max(sent_at) AS last_at
FROM verdicts WHERE action = 'reject' GROUP BY user_id HAVING count(*) >= {MIN_REJECTS}
"""


def message_updates_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Store the distinct updates twice into one table (the rerun adds nothing) and return it."""
    out = run_dir(spark, "message_updates_dedupe")
    messages = read_table(spark, root, "messages")
    store_updates(spark, messages, out)
    store_updates(spark, messages, out)
    return read_updates(spark, out).select(*messages.columns)


MESSAGE_UPDATES_DEDUPE_SQL = "SELECT DISTINCT * FROM messages"


def edit_evasion(spark: SparkSession, root: str) -> DataFrame:
    return M.edit_evasion(*_tables(spark, root))


EDIT_EVASION_SQL = f"""
WITH {TOKENS_CTE},
f AS (SELECT u.*, coalesce(m.n, 0) > 0 AS blocked FROM updates u LEFT JOIN matches m USING (update_id)),
per AS (
  SELECT chat_id, message_id,
         count(*) FILTER (WHERE edited_at IS NULL) AS originals,
         count(*) FILTER (WHERE edited_at IS NULL AND (text IS NULL OR blocked)) AS bad,
         arg_min(user_id, update_id) FILTER (WHERE edited_at IS NULL) AS user_id,
         min(update_id) FILTER (WHERE edited_at IS NULL) AS original_update_id,
         min(update_id) FILTER (WHERE edited_at IS NOT NULL AND blocked) AS edit_update_id
  FROM f GROUP BY chat_id, message_id
)
SELECT chat_id, message_id, user_id, original_update_id, edit_update_id
FROM per WHERE originals > 0 AND bad = 0 AND edit_update_id IS NOT NULL
"""


def screening_misses(spark: SparkSession, root: str) -> DataFrame:
    """Echoed messages that hold a listed word the screening can't see."""
    return M.screening_misses(*_tables(spark, root))


SCREENING_MISSES_SQL = rf"""
WITH verdicts AS ({MESSAGE_MODERATION_SQL}),
entries AS (SELECT DISTINCT trim(lower(word), ' ') AS word FROM blocklist WHERE trim(lower(word), ' ') <> ''),
texts AS (SELECT update_id, chat_id, message_id, lower(reply) AS text FROM verdicts WHERE action = 'echo')
SELECT t.update_id, t.chat_id, t.message_id, e.word,
       regexp_matches(t.text, '(^|[^\p{{L}}\p{{Nd}}])' || regexp_escape(e.word) || '($|[^\p{{L}}\p{{Nd}}])') AS whole
FROM texts t JOIN entries e ON contains(t.text, e.word)
"""


def disguised_words(spark: SparkSession, root: str) -> DataFrame:
    """Echoed messages with a listed word behind a typo or look-alike letters."""
    return M.disguised_words(*_tables(spark, root))


_PLAIN = f"translate({{}}, '{M.LATIN_LOOKALIKES}', '{M.CYRILLIC_LOOKALIKES}')"

DISGUISED_WORDS_SQL = f"""
WITH audit AS ({BLOCKLIST_AUDIT_SQL}), all_tokens AS ({MESSAGE_TOKENS_SQL}), verdicts AS ({MESSAGE_MODERATION_SQL}),
words AS (SELECT word, {_PLAIN.format('word')} AS plain FROM audit WHERE can_match AND length(word) >= 4),
pairs AS (SELECT word, token, w.plain AS a, t.plain AS b, length(a) - length(b) AS more,
                 CASE WHEN more > 0 THEN a ELSE b END AS longer, CASE WHEN more > 0 THEN b ELSE a END AS shorter
          FROM words w JOIN (SELECT DISTINCT token, {_PLAIN.format('token')} AS plain FROM all_tokens) t
            ON abs(length(w.plain) - length(t.plain)) <= 1),
compared AS (SELECT *, list_filter(range(1, length(a) + 1), lambda i: substr(a, i, 1) <> substr(b, i, 1)) AS differ,
                    list_filter(range(1, length(longer) + 1), lambda i: substr(longer, 1, i - 1) || substr(longer, i + 1) = shorter) AS added
             FROM pairs),
near AS (SELECT word, token, a = b AS same FROM compared
         WHERE CASE WHEN more <> 0 THEN len(added) > 0
               ELSE len(differ) <= 1 OR (len(differ) = 2 AND differ[2] = differ[1] + 1
                    AND substr(a, differ[1], 1) = substr(b, differ[2], 1) AND substr(a, differ[2], 1) = substr(b, differ[1], 1)) END)
SELECT v.update_id, v.chat_id, v.message_id, n.word, n.token, CASE WHEN n.same THEN 'letters' ELSE 'typo' END AS kind
FROM verdicts v JOIN all_tokens t USING (update_id) JOIN near n USING (token) WHERE v.action = 'echo'
"""
