"""DuckDB SQL equivalents of the label, split, fold and TF-IDF queries."""

from mailwinnow.queries.cleaning_sql import plain_text

# The labelled mails with their rank, split and cleaned text.
DOCUMENTS = f"""(
    SELECT *, spam_ham AS label, {plain_text("message")} AS text,
        CASE WHEN rank < n_train THEN 'train'
             WHEN rank < n_train + (n - n_train) // 2 THEN 'val' ELSE 'test' END AS split
    FROM (
        SELECT *, row_number() OVER (ORDER BY md5('42:' || mail_id), mail_id) - 1 AS rank,
            count(*) OVER () AS n, 3 * count(*) OVER () // 5 AS n_train
        FROM mails WHERE spam_ham IN ('spam', 'ham')
    )
)"""
TRAIN_DOCUMENTS = f"(SELECT * FROM {DOCUMENTS} WHERE split = 'train')"
FOLDED_DOCUMENTS = f"""(
    SELECT *, ((row_number() OVER (PARTITION BY label ORDER BY rank) - 1) % 3)::INT AS fold
    FROM {TRAIN_DOCUMENTS}
)"""


def term_counts(documents: str, max_words: int) -> str:
    """Build a subquery that counts each unigram, and optionally each bigram, per document."""
    return rf"""(
        SELECT mail_id, term, len(string_split(term, ' '))::INT AS n_words,
            count(*) AS n_occurrences
        FROM (
            SELECT mail_id, unnest(terms || [
                pair[1] || ' ' || pair[2] FOR pair IN list_zip(terms, terms[2:], true)
                IF {max_words} > 1
            ]) AS term
            FROM (
                SELECT mail_id, regexp_extract_all(lower(text), '[\pL\pN_][\pL\pN_]+') AS terms
                FROM {documents}
            )
        )
        GROUP BY ALL
    )"""


def vocabulary(train: str, min_df: int = 1, max_words: int = 1) -> str:
    """Build a subquery for the training vocabulary with document frequency and IDF."""
    return f"""(
        SELECT term, n_words, count(*) AS df,
            ln((1 + (SELECT count(*) FROM {train})) / (1 + count(*))) + 1 AS idf
        FROM {term_counts(train, max_words)} GROUP BY term, n_words HAVING count(*) >= {min_df}
    )"""


def weights(documents: str, vocab: str, max_words: int = 1) -> str:
    """Build a subquery for the documents' L2-normalised TF-IDF weights, given a vocabulary."""
    return f"""(
        SELECT mail_id, term, n_occurrences * idf
            / sqrt(sum((n_occurrences * idf) ** 2) OVER (PARTITION BY mail_id)) AS weight
        FROM {term_counts(documents, max_words)} JOIN {vocab} USING (term)
    )"""


LABELED_TEXT = """
SELECT mail_id, coalesce(message, '') AS text, message IS NULL AS text_missing,
    CASE WHEN spam_ham IN ('spam', 'ham') THEN spam_ham END AS label,
    CASE WHEN spam_ham IN ('spam', 'ham') THEN 'ok'
         WHEN spam_ham <> '' THEN 'unknown_label' ELSE 'missing_label' END AS status
FROM mails
"""

TRAIN_VAL_TEST_SPLIT = f"SELECT mail_id, label, split FROM {DOCUMENTS}"

SPLIT_COUNTS = f"""
SELECT split, count(*) AS n_rows, count(*) FILTER (label = 'spam') AS n_spam,
    count(*) FILTER (label = 'ham') AS n_ham, count(*) FILTER (message IS NULL) AS n_missing_text
FROM {DOCUMENTS} GROUP BY split
"""

STRATIFIED_FOLDS = f"SELECT mail_id, label, fold FROM {FOLDED_DOCUMENTS}"

_TEXTS = f"(SELECT mail_id, {plain_text('message')} AS text FROM mails)"

TERM_NGRAMS = f"SELECT * FROM {term_counts(_TEXTS, max_words=2)}"

TERM_VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df, idf
FROM {vocabulary(TRAIN_DOCUMENTS)}
"""

BIGRAM_VOCABULARY = (
    f"SELECT * FROM {vocabulary(TRAIN_DOCUMENTS, min_df=2, max_words=2)}"
)

TFIDF = f"""
SELECT mail_id, term, split, weight
FROM {weights(DOCUMENTS, vocabulary(TRAIN_DOCUMENTS))} JOIN {DOCUMENTS} USING (mail_id)
"""

KERNEL_GAMMA = f"""
SELECT *, 1 / n_terms AS gamma_auto,
    CASE WHEN entry_variance > 0 THEN 1 / (n_terms * entry_variance) ELSE 1 END AS gamma_scale
FROM (
    SELECT n_rows, n_terms, n_nonzero,
        squares / n_rows / n_terms - (total / n_rows / n_terms) ** 2 AS entry_variance
    FROM (
        SELECT (SELECT count(*) FROM {TRAIN_DOCUMENTS}) AS n_rows, count(DISTINCT term) AS n_terms,
            count(*) AS n_nonzero, sum(weight) AS total, sum(weight * weight) AS squares
        FROM {weights(TRAIN_DOCUMENTS, vocabulary(TRAIN_DOCUMENTS))}
    )
)
"""
