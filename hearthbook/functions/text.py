"""Unicode-aware operations on merchant text. Terms are always matched literally, never as regular expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.functions.columns import array_literal, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters removed from search queries. Of the digits, only 0 and 1 are kept, to match existing cache keys.
QUERY_NOISE = "[^A-Za-zא-ת &01]"

# Providers append the town to a business type, as in "Bakery in Haifa".
TOWN_SEPARATOR = " in "

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def replace_words(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace whole words in one left-to-right pass. Earlier terms take precedence; replacements are not rescanned."""
    if not replacements:
        return as_column(text)
    pattern = F.lit(_whole_word_pattern(replacements))
    replacement_map = F.map_from_arrays(
        array_literal(replacements, "string"),
        array_literal(replacements.values(), "string"),
    )
    segments = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, pattern, 0),
        lambda prefix, term: F.concat_ws(
            "", prefix, F.try_element_at(replacement_map, term)
        ),
    )
    return F.coalesce(
        F.when(F.regexp_like(text, pattern), F.array_join(segments, "")), text
    )


def remove_words(text: Column | str, terms: Sequence[str]) -> Column:
    """Remove whole-word terms in one left-to-right pass, preserving the surrounding spaces."""
    return (
        F.regexp_replace(text, _whole_word_pattern(terms), "")
        if terms
        else as_column(text)
    )


def _whole_word_pattern(terms: Iterable[str]) -> str:
    # Java's lookbehind checks one UTF-16 code unit. The second, slower lookbehind also handles surrogate pairs.
    word_start = rf"(?<!{_WORD_CHARACTER})(?<!{_WORD_CHARACTER}{{1,2}})"
    return rf"{word_start}(?:{'|'.join(map(re.escape, terms))})(?!{_WORD_CHARACTER})"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_words(text: Column | str) -> Column:
    """Split text on whitespace, keeping punctuation."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def extract_letter_runs(text: Column | str) -> Column:
    """Extract sequences of consecutive letters, which excludes branch numbers and punctuation."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def search_query(text: Column | str, noise: str = QUERY_NOISE) -> Column:
    """Normalize merchant text into a search query and cache key: replace dots with spaces and remove `noise` matches."""
    return F.regexp_replace(F.replace(text, F.lit("."), F.lit(" ")), noise, "")


def strip_town_suffix(business_type: Column | str) -> Column:
    """Remove the town suffix from a business type."""
    return F.substring_index(business_type, TOWN_SEPARATOR, 1)
