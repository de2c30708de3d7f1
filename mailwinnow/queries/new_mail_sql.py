"""DuckDB SQL equivalents of the queries on new mail and verdicts."""

from mailwinnow.queries.cleaning_sql import plain_text
from mailwinnow.queries.naive_bayes_sql import parameters, predictions
from mailwinnow.queries.training_sql import (
    DOCUMENTS,
    TRAIN_DOCUMENTS,
    term_counts,
    vocabulary,
    weights,
)

# Shared subqueries: deduplicated new mail, its predictions, and the latest valid verdict per mail.
NEW_MAILS = f"(SELECT DISTINCT *, {plain_text('message')} AS text FROM inbox)"
SCORED_MAILS = predictions(NEW_MAILS)
LATEST_VERDICTS = """(
    SELECT mail_id, spam_ham AS verdict FROM verdicts WHERE spam_ham IN ('spam', 'ham')
    QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY reported_at DESC, verdict_id DESC) = 1
)"""

SCORE_INBOX = f"SELECT mail_id, spam_probability, prediction FROM {SCORED_MAILS}"

EXPLAIN_PREDICTIONS = f"""
WITH train_terms AS MATERIALIZED {vocabulary(TRAIN_DOCUMENTS)},
predicted AS MATERIALIZED (SELECT mail_id, prediction FROM {SCORED_MAILS}),
contributions AS (
    SELECT mail_id, term,
        sum(weight * if(label = prediction, log_likelihood, -log_likelihood)) AS contribution
    FROM {weights(NEW_MAILS, "train_terms")}
    JOIN {parameters(TRAIN_DOCUMENTS, "train_terms")} USING (term)
    JOIN predicted USING (mail_id)
    GROUP BY ALL
),
strongest AS (
    SELECT *,
        row_number() OVER (PARTITION BY mail_id ORDER BY round(contribution, 9) DESC, term) AS place
    FROM contributions QUALIFY place <= 5
)
SELECT mail_id, prediction, coalesce(place, 0)::INT AS place, term, contribution
FROM predicted LEFT JOIN strongest USING (mail_id)
"""

DAILY_LIVE_ACCURACY = f"""
SELECT received_at::DATE AS received_day, count(*) AS n_mails, count(verdict) AS n_judged,
    count(*) FILTER (verdict = prediction) AS n_correct,
    n_correct / nullif(n_judged, 0) AS accuracy, accuracy < 0.89 AS below_target
FROM {SCORED_MAILS} LEFT JOIN {LATEST_VERDICTS} USING (mail_id) GROUP BY 1
"""

DAILY_UNKNOWN_TERMS = f"""
SELECT received_at::DATE AS received_day, count(DISTINCT mail_id) AS n_mails,
    coalesce(sum(n_occurrences), 0)::BIGINT AS n_terms,
    coalesce(sum(n_occurrences) FILTER (df IS NULL), 0)::BIGINT AS n_unknown,
    n_unknown / nullif(n_terms, 0) AS unknown_share,
    n_mails - count(DISTINCT mail_id) FILTER (df IS NOT NULL) AS n_blind
FROM {NEW_MAILS}
LEFT JOIN {term_counts(NEW_MAILS, max_words=1)} USING (mail_id)
LEFT JOIN {vocabulary(TRAIN_DOCUMENTS)} USING (term)
GROUP BY 1
"""

MERGE_VERDICTS = f"""
SELECT mail_id, message, coalesce(verdict, spam_ham) AS spam_ham,
    if(coalesce(verdict, spam_ham) IS DISTINCT FROM spam_ham, 'updated', 'unchanged') AS change
FROM mails LEFT JOIN {LATEST_VERDICTS} USING (mail_id)
UNION ALL
SELECT mail_id, message, verdict, 'inserted'
FROM {NEW_MAILS} JOIN {LATEST_VERDICTS} USING (mail_id)
WHERE mail_id NOT IN (SELECT mail_id FROM mails)
"""

NB_RETRAIN_WITH_VERDICTS = f"""
WITH corrected AS MATERIALIZED (
    SELECT mail_id, spam_ham AS label, {plain_text("message")} AS text, split
    FROM ({MERGE_VERDICTS})
    LEFT JOIN (SELECT mail_id, split FROM {DOCUMENTS} WHERE split <> 'train') USING (mail_id)
    WHERE spam_ham IN ('spam', 'ham')
),
held_out AS (FROM corrected WHERE split IS NOT NULL)
SELECT model, split, n_fitted_on AS n_train, vocabulary_size, count(*) AS n_rows,
    count(*) FILTER (prediction = label) AS n_correct, n_correct / n_rows AS accuracy
FROM (
    SELECT 'old' AS model, * FROM {predictions("held_out")}
    UNION ALL
    SELECT 'new', * FROM {predictions("held_out", "(FROM corrected WHERE split IS NULL)")}
)
GROUP BY 1, 2, 3, 4
"""
