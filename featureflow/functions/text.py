"""Text cleaning and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 28 punctuation characters the cleaner deletes. Everything else (| + = ` and non-ASCII
# marks included) is kept.
PUNCTUATION = "!()-[]{};:'\"\\,<>./?@#$%^&*_~"

# Characters with the Unicode White_Space property, written once as a regular-expression
# class that Java's and RE2's syntax both accept.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(text: Column) -> Column:
    """Delete the punctuation set, lower-case, then strip outer white space.

    NULL stays NULL. Inner white space is left as it is.
    """
    no_punct = F.translate(text, PUNCTUATION, "")
    return F.btrim(F.lower(no_punct), F.lit(WHITESPACE_CHARS))


# Characters the stricter cleaner deletes: all but letters, their marks, numbers and white space.
OTHER_CHARACTERS = r"[^\p{L}\p{M}\p{N}" + WHITESPACE_CLASS[1:]


def letters_and_numbers(text: Column) -> Column:
    """Keep letters, numbers and white space of any script, lower-case, strip outer white space."""
    return F.btrim(F.lower(F.regexp_replace(text, OTHER_CHARACTERS, "")), F.lit(WHITESPACE_CHARS))


def words(clean: Column) -> Column:
    """Split a cleaned line at runs of Unicode white space; no empty words.

    The input must be cleaned (no outer white space), so only an empty line would split into
    an empty token; it gives an empty array instead. No higher-order function is involved,
    so the expression stays in generated code.
    """
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(
        F.split(clean, WHITESPACE_CLASS + "+")
    )


def space_tokens(clean: Column) -> Column:
    """Split at every U+0020, keeping empty tokens: s spaces give s + 1 tokens."""
    return F.split(clean, " ", -1)


def is_blank(text: Column) -> Column:
    """True when the text is NULL or holds only white space."""
    return text.isNull() | ~text.rlike("[^" + WHITESPACE_CLASS[1:-1] + "]")
