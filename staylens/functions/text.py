"""Column expressions over text: trimming, normalising, cleaning, tagging.

All of these are built-in JVM expressions, so they stay inside whole-stage
code generation.  Java regexes need ``(?U)`` for Unicode ``\\s`` and ``\\w``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens import presets

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, the en quad to hair space block, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE = "".join(chr(x) for x in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
                                       *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def utrim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines too)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def norm_text(c: Column) -> Column:
    """Trim, then lowercase; inner white space is kept as it is."""
    return F.lower(utrim(c))


def norm_email(c: Column) -> Column:
    """Join key form of an email: trimmed, lowercased, empty read as null."""
    t = norm_text(c)
    return F.when(t != "", t)


def clean_comment(c: Column) -> Column:
    """Matching form of a comment.

    Lowercase; a mis-decoded emoji (``ðÿ`` and what sticks to it) and then every
    character outside a-z, 0-9 and white space become a space; white-space runs
    collapse to one space; the ends are trimmed.  Null gives ''.
    """
    t = F.lower(F.coalesce(c, F.lit("")))
    t = F.regexp_replace(t, r"(?U)ðÿ\S*", " ")
    t = F.regexp_replace(t, r"(?U)[^a-z0-9\s]", " ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return utrim(t)


def is_valid_comment(c: Column) -> Column:
    """Usable as a feedback example: ≥ 5 characters, ≥ 2 spaces, not a null token."""
    t = utrim(c)
    spaces = F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit("")))
    ok = (F.length(t) >= 5) & (spaces >= 2) & ~F.lower(t).isin(presets.TEXT_NULL_TOKENS)
    return F.coalesce(ok, F.lit(False))


def _contains_any(text: Column, keywords: list[str]) -> Column:
    """True when any keyword occurs as a plain substring (no regex)."""
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(k)) for k in keywords])


def tag_issues(cleaned: Column, keywords=None, fallback: str = presets.NO_ISSUE) -> Column:
    """Issue categories whose keywords occur as substrings, in table order.

    Always a non-empty array: with no match it holds the fallback label.
    """
    keywords = keywords or presets.ISSUE_KEYWORDS
    tags = F.array_compact(F.array(*[
        F.when(_contains_any(cleaned, kws), F.lit(label)) for label, kws in keywords]))
    return F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit(fallback)))


def null_token_to(c: Column, default: str, tokens=None) -> Column:
    """Trimmed text, with null and null-token values replaced by a default."""
    tokens = tokens or presets.TEXT_NULL_TOKENS
    t = utrim(c)
    return F.when(t.isNull() | F.lower(t).isin(tokens), F.lit(default)).otherwise(t)
