"""Message text: the token set the screening compares with the blocklist.

A text is split at each single space only (tabs and newlines stay inside a token),
each piece is lower-cased by Unicode rules and loses its ASCII punctuation, and
duplicates collapse.  An empty text yields one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as a regex class
# (the ranges 0x21-0x2F, 0x3A-0x40, 0x5B-0x60 and 0x7B-0x7E).
ASCII_PUNCTUATION_CLASS = r"[!-/:-@\[-`{-~]"

# Bot commands that the moderation leaves alone.
COMMANDS = ("/start", "/start_menu")


def token_set(text: Column) -> Column:
    """Distinct normalised tokens of ``text`` as an array (NULL for a NULL text).

    The whole text is lower-cased and cleaned before it is split: the space is not
    punctuation, and it is neither a cased nor a case-ignorable character, so every
    piece comes out exactly as if it had been normalised alone, with one regular
    expression pass per message instead of one per token.
    """
    normal = F.regexp_replace(F.lower(text), ASCII_PUNCTUATION_CLASS, "")
    return F.array_distinct(F.split(normal, " ", -1))


def first_word(text: Column) -> Column:
    """The first whitespace-separated word of ``text`` (empty when there is none)."""
    return F.regexp_extract(text, r"(?U)^\s*(\S+)", 1)


def is_command(text: Column) -> Column:
    """True when the first word, cut at '@', is one of :data:`COMMANDS`."""
    return F.substring_index(first_word(text), "@", 1).isin(*COMMANDS)


def can_match_token(word: Column) -> Column:
    """True when ``word`` could equal some normalised token."""
    return (
        ~word.contains(" ")
        & ~word.rlike(ASCII_PUNCTUATION_CLASS)
        & (F.lower(word) == word)
    )


def html_escape(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for an HTML label; NULL becomes the empty string."""
    escaped = F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;"))
    escaped = F.replace(escaped, F.lit("<"), F.lit("&lt;"))
    return F.replace(escaped, F.lit(">"), F.lit("&gt;"))
