"""Column-level rules for text and dates."""

from wordtide.functions.dates import (
    has_three_parts, in_period, parse_basket_day, parse_post_day, parse_post_time,
    utc_day, utc_hour_start, utc_midnight,
)
from wordtide.functions.text import (
    DEFAULT_REPLACEMENTS, basket_words, clean_tokens, distinct_tokens, keep_alnum_tokens,
    normalize_text, remove_stopwords, split_stored_tokens, tokenize,
)

__all__ = [
    "DEFAULT_REPLACEMENTS", "basket_words", "clean_tokens", "distinct_tokens", "has_three_parts",
    "in_period", "keep_alnum_tokens", "normalize_text", "parse_basket_day", "parse_post_day",
    "parse_post_time", "remove_stopwords", "split_stored_tokens", "tokenize", "utc_day",
    "utc_hour_start", "utc_midnight",
]
