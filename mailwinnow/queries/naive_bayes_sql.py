"""Naive Bayes in DuckDB SQL. Each model is fitted independently, directly from the formulas."""

from itertools import product

from mailwinnow.queries.training_sql import (
    DOCUMENTS,
    FOLDED_DOCUMENTS,
    TRAIN_DOCUMENTS,
    vocabulary,
    weights,
)


def parameters(train: str, vocab: str, max_words: int = 1) -> str:
    """Build a subquery that computes the model parameters for each label and term."""
    return f"""(
        SELECT label, term, n_mails, coalesce(total, 0) AS weight_sum,
            ln((coalesce(total, 0) + 1) / sum(coalesce(total, 0) + 1) OVER (PARTITION BY label))
                AS log_likelihood,
            ln(n_mails / (SELECT count(*) FROM {train})) AS log_prior
        FROM (SELECT term, unnest(['ham', 'spam']) AS label FROM {vocab})
        JOIN (SELECT label, count(*) AS n_mails FROM {train} GROUP BY label) USING (label)
        LEFT JOIN (
            SELECT label, term, sum(weight) AS total
            FROM {weights(train, vocab, max_words)} JOIN {train} USING (mail_id) GROUP BY ALL
        ) USING (label, term)
    )"""


def predictions(
    documents: str = DOCUMENTS,
    train: str = TRAIN_DOCUMENTS,
    min_df: int = 1,
    max_words: int = 1,
) -> str:
    """Build a subquery adding scores, prediction and vocabulary and training sizes to documents."""
    return f"""(
        WITH fitted_on AS MATERIALIZED (FROM {train}),
        known_terms AS MATERIALIZED {vocabulary("fitted_on", min_df, max_words)},
        fitted AS MATERIALIZED {parameters("fitted_on", "known_terms", max_words)},
        evidence AS (
            SELECT mail_id, sum(weight * log_likelihood) FILTER (label = 'ham') AS for_ham,
                sum(weight * log_likelihood) FILTER (label = 'spam') AS for_spam
            FROM {weights(documents, "known_terms", max_words)} JOIN fitted USING (term)
            GROUP BY mail_id
        ),
        scores AS (
            SELECT *,
                coalesce(for_ham, 0) + (SELECT max(log_prior) FROM fitted WHERE label = 'ham')
                    AS ham_score,
                coalesce(for_spam, 0) + (SELECT max(log_prior) FROM fitted WHERE label = 'spam')
                    AS spam_score
            FROM {documents} LEFT JOIN evidence USING (mail_id)
        )
        SELECT *, 1 / (1 + exp(ham_score - spam_score)) AS spam_probability,
            CASE WHEN spam_score - ham_score > 1e-9 THEN 'spam' ELSE 'ham' END AS prediction,
            (SELECT count(*) FROM known_terms) AS vocabulary_size,
            (SELECT count(*) FROM fitted_on) AS n_fitted_on
        FROM scores
    )"""


_PARAMETERS = parameters(TRAIN_DOCUMENTS, vocabulary(TRAIN_DOCUMENTS))
_UNIGRAM_PREDICTIONS = predictions()
_BIGRAM_PREDICTIONS = predictions(min_df=2, max_words=2)
_ACCURACY = "avg((prediction = label)::INT)"

NB_FIT = f"SELECT label, term, weight_sum, log_likelihood, log_prior FROM {_PARAMETERS}"

NB_TOP_TERMS = f"""
SELECT label,
    row_number() OVER (PARTITION BY label ORDER BY round(log_ratio, 9) DESC, term)::INT AS place,
    term, log_ratio, df
FROM (
    SELECT *, 2 * log_likelihood - sum(log_likelihood) OVER (PARTITION BY term) AS log_ratio
    FROM {_PARAMETERS}
)
JOIN {vocabulary(TRAIN_DOCUMENTS)} USING (term)
QUALIFY place <= 50
"""

NB_PREDICT = f"SELECT mail_id, split, label, ham_score, spam_score, prediction FROM {_UNIGRAM_PREDICTIONS}"

NB_BIGRAM_PREDICT = f"""
SELECT mail_id, split, label, ham_score, spam_score, prediction FROM {_BIGRAM_PREDICTIONS}
"""

NB_ACCURACY_REPORT = f"""
SELECT split, count(*) AS n_rows,
    count(*) FILTER (label = 'spam' AND prediction = 'spam') AS spam_caught,
    count(*) FILTER (label = 'spam' AND prediction = 'ham') AS spam_missed,
    count(*) FILTER (label = 'ham' AND prediction = 'spam') AS ham_flagged,
    count(*) FILTER (label = 'ham' AND prediction = 'ham') AS ham_passed,
    {_ACCURACY} AS accuracy,
    {_ACCURACY} FILTER (prediction = 'spam') AS spam_precision,
    {_ACCURACY} FILTER (label = 'spam') AS spam_recall
FROM {_UNIGRAM_PREDICTIONS} GROUP BY split
"""

NB_THRESHOLD_SWEEP = f"""
SELECT threshold_percent,
    count(*) FILTER (flagged AND label = 'spam') AS spam_caught,
    count(*) FILTER (flagged AND label = 'ham') AS ham_flagged,
    avg((flagged = (label = 'spam'))::INT) AS accuracy
FROM (
    SELECT *, spam_probability - threshold_percent / 100 > 1e-9 AS flagged
    FROM (
        SELECT label, spam_probability, unnest(range(1, 100))::INT AS threshold_percent
        FROM {_UNIGRAM_PREDICTIONS} WHERE split = 'val'
    )
)
GROUP BY threshold_percent
"""

NB_ACCURACY_BY_SENDER = f"""
SELECT coalesce(sender, '') AS sender, count(*) AS n_mails,
    count(*) FILTER (label = 'spam' AND prediction = 'ham') AS spam_missed,
    count(*) FILTER (label = 'ham' AND prediction = 'spam') AS ham_flagged,
    {_ACCURACY} AS accuracy
FROM {_UNIGRAM_PREDICTIONS} WHERE split <> 'train' GROUP BY 1
"""

NB_GATED_RETRAIN = f"""
WITH first AS (
    SELECT count(*) AS n_val, {_ACCURACY} AS accuracy, max(vocabulary_size) AS size
    FROM {_UNIGRAM_PREDICTIONS} WHERE split = 'val'
),
second AS (
    SELECT {_ACCURACY} AS accuracy, max(vocabulary_size) AS size FROM {_BIGRAM_PREDICTIONS} WHERE split = 'val'
)
SELECT gate_percent, n_val, accuracy AS first_accuracy, accuracy < gate_percent / 100 AS retrained,
    if(retrained, (SELECT accuracy FROM second), accuracy) AS final_accuracy,
    if(retrained, (SELECT size FROM second), size) AS vocabulary_size
FROM (SELECT *, unnest([89, 99]) AS gate_percent FROM first)
"""

_FOLD_RESULTS = " UNION ALL ".join(
    f"""
    SELECT {min_df} AS min_df, {max_words} AS max_words,
        count(*) FILTER (prediction = label) AS n_correct, {_ACCURACY} AS accuracy
    FROM """
    + predictions(
        f"(FROM folded WHERE fold = {fold})",
        f"(FROM folded WHERE fold <> {fold})",
        min_df,
        max_words,
    )
    for min_df, max_words, fold in product((1, 2), (1, 2), range(3))
)

NB_GRID_SEARCH = f"""
WITH folded AS MATERIALIZED {FOLDED_DOCUMENTS}
SELECT *, row_number() OVER (ORDER BY round(cv_accuracy, 12) DESC, min_df, max_words) = 1 AS is_best
FROM (
    SELECT min_df, max_words, sum(n_correct)::BIGINT AS n_correct, avg(accuracy) AS cv_accuracy
    FROM ({_FOLD_RESULTS}) GROUP BY ALL
)
"""
