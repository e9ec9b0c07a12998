"""Text normalisation, blank handling and boolean parsing."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    when,
)

UNKNOWN = "Unknown"

# Unicode White_Space and the separators U+001C to U+001F, for use in a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{WHITE_SPACE}]"

# Values parsed as true (case-insensitive).
TRUE_VALUES = ("true", "1", "yes")


def or_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def normalize(text: Column) -> Column:
    """Trim text and collapse each whitespace run to a single space. Never returns null."""
    # Fast path: most text is single-spaced printable ASCII, and checking is cheaper than replacing.
    is_clean_ascii = text.rlike(r"\A[ -~]*\z") & ~text.contains("  ")
    collapsed = regexp_replace(text, f"{SPACE}+", " ")
    return or_empty(F.trim(when(is_clean_ascii, text).otherwise(collapsed)))


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase text and strip accents from Latin letters."""
    latin_letters = filter(str.islower, map(chr, range(0xC0, 0x250)))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in latin_letters
    }
    accent_map = {
        letter: base for letter, base in base_letters.items() if base != letter
    }
    folded = translate(lower(text), "".join(accent_map), "".join(accent_map.values()))
    return regexp_replace(folded, r"(?<=[a-z])\p{M}+", "")


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return or_empty(text).rlike(rf"\A{SPACE}*+\z")


def fill_unknown(label: Column) -> Column:
    """Replace a null or empty label with ``Unknown`` so it can be used as a grouping key."""
    return coalesce(nullif(label, lit("")), lit(UNKNOWN))


def parse_flag(text: Column) -> Column:
    """Return whether the text is in ``TRUE_VALUES``, ignoring case and padding. Null is false."""
    true_pattern = "|".join(TRUE_VALUES)
    return or_empty(text).rlike(rf"(?i)\A{SPACE}*+(?:{true_pattern}){SPACE}*+\z")
