"""Patient name formatting for display and normalisation for record matching."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that staff enter for unidentified patients.
PLACEHOLDER_NAMES = (
    "unknown",
    "unknown patient",
    "unidentified",
    "n/a",
    "john doe",
    "jane doe",
)

# Maps accented Latin letters to their base letters (e.g. e-acute to "e") using their Unicode names.
_UNACCENTED_LETTERS = {
    letter: marked[1].lower()
    for letter in map(chr, [*range(0x00E0, 0x0250), *range(0x1E00, 0x1F00)])
    if (
        marked := re.match(
            r"LATIN SMALL LETTER (\w) WITH", unicodedata.name(letter, "")
        )
    )
}


def format_display_name(name: Column, collapse_underscores: bool = True) -> Column:
    """Title-case a name and replace underscores with spaces, optionally collapsing repeats."""
    spaced = F.regexp_replace(name, "_+" if collapse_underscores else "_", " ")
    return F.initcap(F.when(name.contains("_"), spaced).otherwise(name))


def normalise_name(name: Column) -> Column:
    """Lowercase and trim a name, collapsing runs of spaces and underscores to a single space."""
    return F.trim(F.regexp_replace(F.lower(name), "[_ ]+", " "))


def normalise_unaccented_name(name: Column) -> Column:
    """Normalise a name's case and separators, and strip its accents."""
    spaced = F.regexp_replace(F.lower(name), r"[_\s\p{Z}]+", " ")
    without_marks = F.regexp_replace(spaced, r"\p{M}+", "")
    return F.trim(
        F.translate(
            without_marks,
            "".join(_UNACCENTED_LETTERS),
            "".join(_UNACCENTED_LETTERS.values()),
        )
    )


def is_placeholder(normalised_name: Column) -> Column:
    """Check whether a normalised name is empty or a known placeholder."""
    return normalised_name.isin("", *PLACEHOLDER_NAMES)


def name_match_key(name: Column) -> Column:
    """Return the normalised, unaccented name, or null for a placeholder (even with a dash suffix)."""
    normalised_name = normalise_unaccented_name(name)
    return F.when(~is_placeholder(strip_dash_suffix(normalised_name)), normalised_name)


def strip_dash_suffix(name: Column) -> Column:
    """Return the text before the first " - ". The suffix may be a pasted note or second surname."""
    return F.substring_index(name, " - ", 1)
