"""Person-name cleaning and matching keys, as chains of native regex expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: the Unicode White_Space set plus
# the four ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"

# Titles dropped from the front of a name, in lower case.
TITLES = ("dr", "dr.", "prof", "prof.", "mr", "mr.", "ms", "ms.", "mrs", "mrs.", "professor")


def strip_space(text: Column) -> Column:
    """Remove white space of any kind (tabs, no-break spaces, ...) from both ends."""
    return F.regexp_replace(text, rf"(?U)^{_WS}+|{_WS}+$", "")


def _one_space(text: Column) -> Column:
    """White space of any kind as single spaces, none at the ends."""
    return F.trim(F.regexp_replace(text, rf"(?U){_WS}+", " "))


def clean_name(name: Column) -> Column:
    """A person's name without asides, title and final punctuation; null gives "".

    Text in parentheses is deleted, also inside a word. One title goes if a space follows
    it, then periods and commas at the end. Case and accents are kept.
    """
    plain = F.regexp_replace(_one_space(F.coalesce(name, F.lit(""))), r"\([^()]+\)", "")
    gap = F.instr(plain, " ")
    titled = (gap > 0) & F.lower(F.substring_index(plain, " ", 1)).isin(*TITLES)
    untitled = F.when(titled, F.substring(plain, gap + 1, F.length(plain))).otherwise(plain)
    return _one_space(F.rtrim(untitled, F.lit(".,")))


def full_name(first: Column, last: Column) -> Column:
    """``first last`` of two cleaned parts, or "" when either is empty."""
    return F.when((first != "") & (last != ""), F.concat_ws(" ", first, last)).otherwise(F.lit(""))


def name_variants(name: Column) -> Column:
    """Distinct spellings of a name used for matching, in a fixed order.

    The name cleaned again; with two or more words also ``w1 wk`` and ``wk, w1``;
    with three or more also the first and last word around the initials of those between.
    An empty name has none.
    """
    cleaned = clean_name(name)
    words = F.split(cleaned, " ")
    k = F.size(words)
    first = F.get(words, 0)
    last = F.get(words, k - 1)
    initials = F.transform(F.slice(words, 2, F.greatest(k - 2, F.lit(0))), lambda w: F.concat(F.substring(w, 1, 1), F.lit(".")))
    variants = F.array(
        cleaned,
        F.when(k >= 2, F.concat_ws(" ", first, last)),
        F.when(k >= 2, F.concat(last, F.lit(", "), first)),
        F.when(k >= 3, F.concat_ws(" ", first, F.array_join(initials, " "), last)),
    )
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.array_compact(variants))
    )


def match_key(name: Column) -> Column:
    """Normalized form compared by the fuzzy scorer.

    Drops code points 128 to 255, turns non-word characters into spaces, lower-cases,
    and sorts the words, joined by single spaces.
    """
    s = F.regexp_replace(name, r"[\x{80}-\x{FF}]", "")
    s = F.regexp_replace(s, r"(?U)[^\w]", " ")
    s = F.lower(s)
    words = F.filter(F.split(s, " +"), lambda w: w != "")
    return F.array_join(F.array_sort(words), " ")
