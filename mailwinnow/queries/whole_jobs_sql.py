"""DuckDB SQL for the backtest, label audit, multiclass classification and pipeline tuning jobs."""

from mailwinnow.queries.cleaning_sql import plain_text
from mailwinnow.queries.naive_bayes_sql import predictions
from mailwinnow.queries.new_mail_sql import NEW_MAILS
from mailwinnow.queries.training_sql import DOCUMENTS, term_counts, vocabulary, weights

# Each mail is expanded to one row per backtest month that uses it for training or testing.
BACKTEST_JOB = f"""
WITH dated AS MATERIALIZED (
    SELECT mail_id, spam_ham AS label, {plain_text("message")} AS text, sent_date[:7] AS sent
    FROM mails
    WHERE spam_ham IN ('spam', 'ham') AND try_cast(sent_date AS DATE) IS NOT NULL
        AND regexp_full_match(sent_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND sent_date >= '0001'
),
seen AS MATERIALIZED (
    SELECT month, mail_id, label, sent < month AS is_train
    FROM dated JOIN (SELECT DISTINCT sent AS month FROM dated) ON sent <= month
),
sizes AS (
    SELECT month, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_rows,
        count(*) FILTER (is_train AND label = 'spam') AS n_spam,
        ln(nullif(n_spam, 0) / nullif(n_train - n_spam, 0)) AS prior_lead
    FROM seen GROUP BY month
),
counts AS MATERIALIZED (FROM seen JOIN {term_counts("dated", max_words=1)} USING (mail_id)),
known AS MATERIALIZED (
    SELECT month, term, ln((1 + n_train) / (1 + count(*))) + 1 AS idf
    FROM counts JOIN sizes USING (month) WHERE is_train GROUP BY month, term, n_train
),
weighted AS MATERIALIZED (
    SELECT *, n_occurrences * idf
        / sqrt(sum((n_occurrences * idf) ** 2) OVER (PARTITION BY month, mail_id)) AS weight
    FROM counts JOIN known USING (month, term)
),
ratios AS (
    SELECT month, term, ln(spam / sum(spam) OVER (PARTITION BY month))
        - ln(ham / sum(ham) OVER (PARTITION BY month)) AS log_ratio
    FROM (
        SELECT month, term, 1 + sum(if(label = 'spam', weight, 0)) AS spam,
            1 + sum(if(label = 'ham', weight, 0)) AS ham
        FROM weighted WHERE is_train GROUP BY ALL
    )
),
evidence AS (
    SELECT month, mail_id, sum(weight * log_ratio) AS for_spam
    FROM weighted JOIN ratios USING (month, term) WHERE NOT is_train GROUP BY ALL
),
tested AS (
    SELECT *, if(n_terms > 0, coalesce(for_spam, 0) + prior_lead > 1e-9, NULL) AS flagged
    FROM seen JOIN sizes USING (month) LEFT JOIN evidence USING (month, mail_id)
    LEFT JOIN (SELECT month, count(*) AS n_terms FROM known GROUP BY month) USING (month)
    WHERE NOT is_train
)
SELECT month, n_train, coalesce(n_terms, 0) AS vocabulary_size, n_rows,
    sum((NOT flagged)::INT * (label = 'spam')::INT)::BIGINT AS spam_missed,
    sum(flagged::INT * (label = 'ham')::INT)::BIGINT AS ham_flagged,
    avg((flagged = (label = 'spam'))::INT) AS accuracy
FROM tested GROUP BY month, n_train, n_terms, n_rows
"""

_OUT_OF_FOLD_PREDICTIONS = " UNION ALL ".join(
    predictions(
        f"(FROM folded WHERE fold = {fold})", f"(FROM folded WHERE fold <> {fold})"
    )
    for fold in range(3)
)

LABEL_AUDIT_JOB = f"""
WITH folded AS MATERIALIZED (
    SELECT mail_id, spam_ham AS label, {plain_text("message")} AS text, ((
        row_number() OVER (PARTITION BY spam_ham ORDER BY md5('42:' || mail_id), mail_id) - 1
    ) % 3)::INT AS fold
    FROM mails WHERE spam_ham IN ('spam', 'ham')
)
SELECT mail_id, label, fold, 1 / (1 + exp(other_lead)) AS label_probability,
    other_lead > 1e-9 AS suspect
FROM (SELECT *, if(label = 'ham', 1, -1) * (spam_score - ham_score) AS other_lead FROM ({_OUT_OF_FOLD_PREDICTIONS}))
"""

_OWN_LABELS_MODEL = f"""
dealt AS MATERIALIZED (
    SELECT doc_id AS mail_id, label, {plain_text("raw")} AS text,
        CASE WHEN label IS NULL THEN 'new' WHEN rank < 3 * n // 5 THEN 'train'
             WHEN rank < 3 * n // 5 + (n - 3 * n // 5) // 2 THEN 'val' ELSE 'test' END AS split
    FROM (
        SELECT *, count(label) OVER () AS n,
            row_number() OVER (ORDER BY label IS NULL, md5('42:' || doc_id), doc_id) - 1 AS rank
        FROM (SELECT doc_id, text AS raw, nullif(source, '') AS label FROM documents)
    )
),
train AS MATERIALIZED (FROM dealt WHERE split = 'train'),
known AS MATERIALIZED {vocabulary("train")},
weighted AS MATERIALIZED {weights("dealt", "known")},
sums AS (
    SELECT label, term, sum(weight) AS s FROM weighted JOIN train USING (mail_id) GROUP BY ALL
),
classes AS (
    SELECT label, ln(count(*) / (SELECT count(*) FROM train)) AS prior,
        (SELECT count(*) FROM known)
            + (SELECT coalesce(sum(s), 0) FROM sums WHERE sums.label = train.label) AS total
    FROM train GROUP BY label
)"""

OWN_LABELS_JOB = f"""
WITH {_OWN_LABELS_MODEL},
scores AS (
    SELECT mail_id, label,
        prior + coalesce(sum(weight * ln((coalesce(s, 0) + 1) / total)), 0) AS score
    FROM (SELECT mail_id, classes.* FROM dealt, classes)
    LEFT JOIN weighted USING (mail_id) LEFT JOIN sums USING (label, term)
    GROUP BY mail_id, label, prior
),
best AS (
    SELECT *, exp(-behind) / sum(exp(-behind)) OVER (PARTITION BY mail_id) AS share
    FROM (SELECT *, max(score) OVER (PARTITION BY mail_id) - score AS behind FROM scores)
    QUALIFY behind <= 1e-9
)
SELECT mail_id AS doc_id, split, dealt.label, min(best.label) AS prediction,
    arg_min(share, best.label) AS probability
FROM dealt JOIN best USING (mail_id) GROUP BY mail_id, split, dealt.label
"""

OWN_LABELS_REPORT = f"""
WITH judged AS MATERIALIZED (FROM ({OWN_LABELS_JOB}) WHERE label IS NOT NULL),
given AS (
    SELECT split, label, count(*) AS given, count(*) FILTER (label = prediction) AS hits
    FROM judged GROUP BY ALL
),
named AS (SELECT split, prediction AS label, count(*) AS named FROM judged GROUP BY 1, 2),
mistakes AS (
    SELECT split, label, prediction AS mistaken_for FROM judged WHERE label <> prediction
    GROUP BY split, label, prediction
    QUALIFY row_number() OVER (PARTITION BY split, label ORDER BY count(*) DESC, prediction) = 1
)
SELECT split, label, coalesce(given.given, 0) AS n_rows, coalesce(named.named, 0) AS n_predicted,
    coalesce(hits, 0) AS n_correct, mistaken_for, n_correct / nullif(n_predicted, 0) AS precision,
    n_correct / nullif(n_rows, 0) AS recall, 2 * n_correct / (n_rows + n_predicted) AS f1
FROM given FULL JOIN named USING (split, label) LEFT JOIN mistakes USING (split, label)
"""

OWN_LABELS_TOP_TERMS = f"""
WITH {_OWN_LABELS_MODEL},
ratios AS (
    SELECT label, term, ln((s + 1) / total) - ln(
        (sum(s) OVER (PARTITION BY term) - s + 1)
        / (sum(s) OVER () - sum(s) OVER (PARTITION BY label) + (SELECT count(*) FROM known))
    ) AS log_ratio
    FROM sums JOIN classes USING (label)
)
SELECT label,
    row_number() OVER (PARTITION BY label ORDER BY round(log_ratio, 9) DESC, term)::INT AS rank,
    term, log_ratio
FROM ratios QUALIFY rank <= 20
"""


def _unigram_and_bigram_predictions(documents: str) -> str:
    """Build a subquery that unions the unigram and bigram (`min_df=2`) models' predictions."""
    return f"""(
        SELECT 1 AS max_words, * FROM {predictions(documents)}
        UNION ALL SELECT 2, * FROM {predictions(documents, min_df=2, max_words=2)}
    )"""


ML_PIPELINE_JOB = f"""
WITH held_out AS MATERIALIZED (FROM {DOCUMENTS} WHERE split = 'val'),
winner AS (
    SELECT max_words, avg((prediction = label)::INT) AS val_accuracy
    FROM {_unigram_and_bigram_predictions("held_out")}
    GROUP BY max_words ORDER BY val_accuracy DESC, max_words LIMIT 1
)
SELECT mail_id, prediction,
    if(prediction = 'spam', spam_probability, 1 - spam_probability) AS probability,
    max_words, val_accuracy
FROM {_unigram_and_bigram_predictions(NEW_MAILS)} JOIN winner USING (max_words)
"""
