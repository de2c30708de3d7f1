"""Treebank-style tokenisation for training word vectors."""

import string
from collections.abc import Collection
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailwinnow.functions.columns import null_to_empty
from mailwinnow.functions.markup import WHITESPACE_CHARS

# Regex replacements that insert spaces between tokens. They are chained, so order matters.
_SPACING_RULES = (
    # Normalise all whitespace to plain spaces for the rules below.
    (rf"(?![ -~])[{WHITESPACE_CHARS}]", " "),
    # Convert opening quotes, then all remaining quotes.
    (r'"(?<![^ (\[{<]")', " `` "),
    (r'"', " '' "),
    # Split off standalone punctuation, but keep commas and colons inside numbers.
    (r"[;@#$%&?!*()\[\]{}<>]|--|\.{2,}|[,:](?![0-9])", " $0 "),
    # Split off a single trailing period.
    (r"\.(?<!\.\.)(?![^ ])", " ."),
    # Split off one contraction suffix at the end of a token.
    (r"(?=[n'])(?<=[^ '])(?:n't|'s|'m|'d|'ll|'re|'ve|')(?![^ ])", " $0"),
    # Split fused forms such as "cannot" into two tokens.
    (
        r"(?=[cglw])(?<![^ ])(?=(?:cannot|gonna|gotta|wanna|gimme|lemme)(?![^ ]))...",
        "$0 ",
    ),
)


def word_tokens(text: Column | str) -> Column:
    """Split lowercased text into an array of word and punctuation tokens."""
    spaced_text = F.lower(null_to_empty(text))
    for pattern, replacement in _SPACING_RULES:
        spaced_text = F.regexp_replace(spaced_text, pattern, replacement)
    return F.array_remove(F.split(spaced_text, " "), "")


def drop_punctuation(tokens: Column | str) -> Column:
    """Drop tokens that are a substring of `string.punctuation`.

    For example, `!` and `./` are dropped, while `...`, `--` and the two quote tokens are kept.
    """
    return F.filter(tokens, lambda token: ~F.lit(string.punctuation).contains(token))


def drop_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Drop stop words, keeping order and duplicates in the remaining tokens."""
    return F.filter(
        tokens, lambda token: ~token.isin(_cached_literals(frozenset(stop_words)))
    )


def normalize_text(text: Column | str, stop_words: Collection[str]) -> Column:
    """Tokenise text, then drop punctuation and stop words."""
    return drop_stop_words(drop_punctuation(word_tokens(text)), stop_words)


@lru_cache(maxsize=4)
def _cached_literals(words: frozenset[str]) -> list[Column]:
    """Build literal columns for a stop word list, cached because each takes several JVM calls."""
    return [F.lit(word) for word in sorted(words)]
