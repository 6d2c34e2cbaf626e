"""Tokenizers as Spark column expressions (no Python per row).

Three tokenizers are offered:

* ``legacy_tokens`` follows the legacy split rules exactly, including its
  empty tokens.
* ``standard_tokens`` is the tokenizer the method description asks for: words
  between whitespace and the punctuation marks, never empty.
* ``regex_terms`` keeps lower-cased runs of Unicode letters and digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 12 punctuation marks that both tokenizers treat as separators.
PUNCTUATION = ",.;:?!-()\"'`"

# A standard token: characters that are neither Java regex whitespace
# (space, tab, LF, VT, FF, CR) nor one of the punctuation marks above.
STANDARD_TOKEN_PATTERN = r"[^\s,.;:?!\-()\"'`]+"

# A regex term: a maximal run of Unicode letters (category L) and decimal digits (Nd).
REGEX_TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def strip_punctuation(text: Column) -> Column:
    """Turn each of the 12 punctuation marks into a space."""
    return F.translate(text, PUNCTUATION, " " * len(PUNCTUATION))


def collapse_spaces(text: Column) -> Column:
    """One left-to-right pass of double spaces to single: a run of k becomes ceil(k/2)."""
    return F.replace(text, F.lit("  "), F.lit(" "))


def legacy_tokens(line: Column) -> Column:
    """Tokens of one line under the legacy split rules.

    Punctuation becomes spaces, one left-to-right pass turns double spaces
    into single ones, and the line is split on single spaces with trailing
    empty strings dropped. So an empty line gives one empty token, a line of
    separators gives none, and a run of k separators inside a line leaves
    ceil(k/2) - 1 empty tokens. Tabs and all other characters stay in tokens.
    """
    collapsed = collapse_spaces(strip_punctuation(line))
    body = F.rtrim(collapsed)
    return (
        F.when((F.length(collapsed) > 0) & (F.length(body) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def standard_tokens(line: Column) -> Column:
    """Maximal runs of characters that are neither whitespace nor punctuation."""
    return F.regexp_extract_all(line, F.lit(STANDARD_TOKEN_PATTERN), 0)


# Java's String.toLowerCase differs from simple case mapping only for these two
# letters (final sigma rule, and dotted capital I becoming two code points); mapping
# them first leaves simple case mapping.
SIMPLE_CASE_FIRST = ("Σİ", "σi")


def simple_lower(term: Column) -> Column:
    """Lower-case by Unicode simple case mapping, one code point to one."""
    return F.lower(F.translate(term, *SIMPLE_CASE_FIRST))


def regex_terms(line: Column) -> Column:
    """Lower-cased runs of Unicode letters and decimal digits."""
    return F.transform(F.regexp_extract_all(line, F.lit(REGEX_TERM_PATTERN), 0), simple_lower)


TOKENIZERS = {
    "legacy": legacy_tokens,
    "standard": standard_tokens,
    "regex": regex_terms,
}
