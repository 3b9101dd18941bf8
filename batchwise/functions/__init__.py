"""Column expressions: text cleaning, hashtags, 12-hour dates, seeded draws."""

from batchwise.functions.dates import format_12h, parse_12h
from batchwise.functions.draws import seeded_uniform
from batchwise.functions.text import (
    code_points,
    first_hashtag,
    hashtags,
    java_trim,
    upper_full,
    word_count,
    words,
)

__all__ = [
    "code_points",
    "first_hashtag",
    "format_12h",
    "hashtags",
    "java_trim",
    "parse_12h",
    "seeded_uniform",
    "upper_full",
    "word_count",
    "words",
]
