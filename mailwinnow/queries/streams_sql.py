"""DuckDB SQL batch queries that reproduce the final results of the streaming jobs."""

from mailwinnow.queries.cleaning_sql import with_features
from mailwinnow.queries.naive_bayes_sql import parameters
from mailwinnow.queries.new_mail_sql import (
    LATEST_VERDICTS,
    NEW_MAILS,
    SCORE_INBOX,
    SCORED_MAILS,
)
from mailwinnow.queries.training_sql import TRAIN_DOCUMENTS, vocabulary
from mailwinnow.queries.words_sql import word_counts

STREAM_SCORE_INBOX = SCORE_INBOX

STREAM_DAILY_SPAM_SHARE = f"""
SELECT coalesce(sent_at, received_at)::DATE AS sent_day, count(*) AS n_mails,
    count(*) FILTER (prediction = 'spam') AS n_spam,
    count(*) FILTER (received_at - sent_at > INTERVAL 1 HOUR) AS n_late,
    n_spam / n_mails AS spam_share
FROM {SCORED_MAILS} GROUP BY 1
"""

STREAM_SENDER_FEATURES = f"""
SELECT coalesce(sender, '') AS sender, count(*) AS n_mails, sum(url_count)::BIGINT AS total_urls,
    avg(special_symbol_ratio) AS mean_ratio, max(received_at)::DATE AS last_day
FROM {with_features(NEW_MAILS, ("sender", "subject", "message"))} GROUP BY 1
"""

STREAM_WORD_COUNTS = word_counts(NEW_MAILS)

STREAM_VERDICT_CHECK = f"""
SELECT verdict_id, mail_id, spam_ham AS verdict, prediction, spam_ham = prediction AS agrees
FROM (SELECT DISTINCT * FROM verdicts) JOIN {SCORED_MAILS} USING (mail_id)
WHERE spam_ham IN ('spam', 'ham')
    AND reported_at BETWEEN received_at AND received_at + INTERVAL 168 HOUR
"""

STREAM_NB_UPDATE = f"""
WITH enlarged AS MATERIALIZED (
    SELECT 'archive ' || mail_id AS mail_id, label, text FROM {TRAIN_DOCUMENTS}
    UNION ALL
    SELECT 'inbox ' || mail_id, verdict, text
    FROM {NEW_MAILS} JOIN {LATEST_VERDICTS} USING (mail_id)
)
SELECT label, term, n_mails, log_likelihood, log_prior
FROM {parameters("enlarged", vocabulary(TRAIN_DOCUMENTS))}
"""
