"""Text expressions, all JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the source's sentence trim strips
# (space, tab, CR, LF and the other control characters).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A hashtag: '#' then the longest run of Unicode letters, decimal digits and '_'.
HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"

# The Unicode White_Space characters: tab to CR, space, NEL, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A word is a maximal run of characters that are not Unicode white space.
WORD_PATTERN = "[^" + WHITE_SPACE_CLASS + "]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Remove characters U+0000..U+0020 from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def folded(c) -> Column:
    """Without outer characters U+0000..U+0020 and in lower case, to match spelling variants."""
    return F.lower(java_trim(c))


def upper_full(c) -> Column:
    """Unicode full upper-case mapping ('ß' gives 'SS')."""
    return F.upper(_col(c))


def code_points(c) -> Column:
    """Length in Unicode code points, white space included."""
    return F.char_length(_col(c))


def hashtags(c) -> Column:
    """Distinct hashtags of a text, case kept, in order of first appearance.

    A null text gives an empty array.
    """
    found = F.regexp_extract_all(_col(c), F.lit(HASHTAG_PATTERN), 1)
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def first_hashtag(c) -> Column:
    """The tag that starts right after the first '#', else null."""
    tag = F.regexp_extract(_col(c), "^[^#]*" + HASHTAG_PATTERN, 1)
    return F.when(tag != "", tag)


def words(c) -> Column:
    """Maximal runs of non-white-space characters; null text gives null."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def word_count(c) -> Column:
    """Number of words; 0 for an empty or blank text, null for null."""
    return F.size(words(c)).cast("int")


def append_hashtag(sentence, tag) -> Column:
    """A post text: the sentence, a space, '#' and the tag."""
    return F.concat(_col(sentence), F.lit(" #"), _col(tag))
