"""Column functions that turn a post's text into its set of content words.

The rules, in order:

1. ``normalize_text``: lower-case, then literal substring edits in a fixed order.
2. ``tokenize``: split at the space character only; tabs, newlines and no-break spaces stay
   inside pieces, and empty pieces are kept for the next step to drop.
3. ``keep_alnum_tokens``: keep pieces made wholly of Unicode letters and digits.
4. ``remove_stopwords``: drop the stop words.
5. ``distinct_tokens``: keep each word once, sorted by code point.

All of them are built-in expressions, so they run inside whole-stage code generation on the
executors and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ordered substring edits applied after lower-casing: tag-glued aliases of the disease
# name first, then slashes removed, the short-link host rewritten, and the separators
# '.', '@' and '#' turned into spaces.
DEFAULT_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    ("covid19", "covid"),
    ("/", ""),
    ("t.co", "tco"),
    (".", " "),
    ("@", " "),
    ("#", " "),
)

# A word is one or more Unicode letters or digits and nothing else. \A and \z anchor the
# whole piece; '$' would also accept a trailing line break.
WORD_PATTERN = r"\A[\p{L}\p{N}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str, replacements: Iterable[tuple[str, str]] = DEFAULT_REPLACEMENTS) -> Column:
    """Lower-case ``text`` and apply the literal replacements in order."""
    out = F.lower(_col(text))
    for search, repl in replacements:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


def tokenize(text: Column | str) -> Column:
    """Split at single space characters, keeping empty pieces."""
    return F.split(_col(text), " ", -1)


def keep_alnum_tokens(tokens: Column | str) -> Column:
    """Keep the pieces that are non-empty and wholly Unicode letters and digits."""
    return F.filter(_col(tokens), lambda w: w.rlike(WORD_PATTERN))


def remove_stopwords(tokens: Column | str, stopwords: Iterable[str]) -> Column:
    """Drop stop words. The list becomes a hash-set lookup (``InSet``) in the plan."""
    words = sorted(set(stopwords))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda w: ~w.isin(words))


def distinct_tokens(tokens: Column | str) -> Column:
    """Keep each word once, sorted by code point (byte order of UTF-8)."""
    return F.array_sort(F.array_distinct(_col(tokens)))


def clean_tokens(text: Column | str, stopwords: Iterable[str],
                 replacements: Iterable[tuple[str, str]] = DEFAULT_REPLACEMENTS) -> Column:
    """The whole text rule: normalize, split, drop non-words and stop words, dedupe, sort."""
    pieces = tokenize(normalize_text(text, replacements))
    return distinct_tokens(remove_stopwords(keep_alnum_tokens(pieces), stopwords))


def split_stored_tokens(tokens: Column | str) -> Column:
    """Stored baskets keep words joined by single spaces; split them back, dropping empty pieces."""
    return F.filter(F.split(_col(tokens), " ", -1), lambda w: w != "")


def basket_words(tokens: Column | str) -> Column:
    """A stored basket's distinct words, sorted: the form the miners work on."""
    return distinct_tokens(split_stored_tokens(tokens))
