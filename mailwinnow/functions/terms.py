"""Term and n-gram extraction for the classifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailwinnow.functions.columns import bind_once, null_to_empty

# A term is a sequence of two or more letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms(text: Column | str) -> Column:
    """Extract lowercased terms, keeping order, duplicates and stop words."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(TERM_PATTERN), 0)


def phrases(tokens: Column, n_words: int) -> Column:
    """Build space-separated n-grams of length `n_words` from a token array."""

    def build_ngrams(words: Column) -> Column:
        return F.transform(
            F.slice(words, n_words, F.size(words)),
            lambda last_word, start: F.concat_ws(
                " ",
                *[F.get(words, start + offset) for offset in range(n_words - 1)],
                last_word
            ),
        )

    return bind_once(tokens, build_ngrams)


def term_ngrams(text: Column | str, max_words: int = 1) -> Column:
    """Return a text's unigrams, followed by its n-grams of up to `max_words` terms."""
    if max_words == 1:
        return terms(text)
    return bind_once(
        terms(text),
        lambda words: F.concat(
            words, *[phrases(words, n) for n in range(2, max_words + 1)]
        ),
    )


def phrase_length(term: Column | str) -> Column:
    """Count the words in a term or n-gram."""
    return F.regexp_count(term, F.lit(" ")) + 1
