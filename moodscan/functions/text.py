"""Text rules: tokenisation, punctuation stripping and white space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, written as a regular-expression class body that both Java regex and RE2 read.
WHITE_SPACE = (
    r"\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Post tokens: a link, a word (optionally a hashtag or mention, with inner apostrophes or hyphens), or any
# single character that is neither white space nor a letter, number or underscore.
TOKEN_PATTERN = (
    rf"https?://[^{WHITE_SPACE}]+"
    r"|[#@]?[\p{L}\p{N}_]+(?:['-][\p{L}\p{N}_]+)*"
    rf"|[^{WHITE_SPACE}\p{{L}}\p{{N}}_]"
)

# Runs of white space, used to split pre-tagged corpus lines and query words.
WHITE_SPACE_RUN = rf"[{WHITE_SPACE}]+"

# Characters deleted from an adjective before it is looked up in the lexicon.
STRIPPED_PUNCTUATION = "'.:!`;*"


def token_array(text: Column) -> Column:
    """All tokens of lower-cased ``text`` in order; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def split_white_space(text: Column) -> Column:
    """Pieces of ``text`` between runs of white space, empty pieces removed; NULL gives NULL."""
    return F.filter(F.split(text, WHITE_SPACE_RUN), lambda piece: piece != "")


def strip_punctuation(token: Column) -> Column:
    """Delete apostrophes, periods, colons, exclamation marks, backticks, semicolons and asterisks."""
    return F.translate(token, STRIPPED_PUNCTUATION, "")


def is_blank(text: Column) -> Column:
    """True when ``text`` is NULL or holds only white space (zero-width space counts as text)."""
    return text.isNull() | F.regexp_like(text, F.lit(rf"^[{WHITE_SPACE}]*\z"))


def suffix(word: Column, n: int) -> Column:
    """The last ``n`` characters of ``word``, or the whole word when it is shorter."""
    return F.substring(word, -n, n)
