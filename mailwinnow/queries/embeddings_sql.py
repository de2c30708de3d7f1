"""DuckDB SQL equivalents of the queries on stored word vectors."""

from mailwinnow.queries.words_sql import WORD_COUNTS, with_words

WORD_VECTORS_SAVE = f"""
SELECT word, n_occurrences, vector FROM ({WORD_COUNTS}) JOIN stored_vectors USING (word)
"""

WORD_VECTOR_LOOKUP = """
SELECT lookup_id, word, vector IS NOT NULL AS found, vector
FROM word_lookups LEFT JOIN stored_vectors USING (word)
"""

SIMILAR_WORDS = """
WITH present AS (
    SELECT word, vector::DOUBLE[] AS vector FROM stored_vectors
    WHERE list_min(vector) <> 0 OR list_max(vector) <> 0
),
nearest AS (
    SELECT *, row_number() OVER (
        PARTITION BY word ORDER BY round(similarity, 9) DESC, neighbour
    )::INT AS place
    FROM (
        SELECT asked.word, other.word AS neighbour,
            list_cosine_similarity(asked.vector, other.vector) AS similarity
        FROM present AS asked JOIN present AS other ON asked.word <> other.word
        WHERE asked.word IN (SELECT word FROM word_lookups)
    )
    QUALIFY place <= 10
)
SELECT lookup_id, word, place, neighbour, similarity FROM word_lookups JOIN nearest USING (word)
"""

WORDS_WITHOUT_VECTOR = f"""
SELECT word, count(*) AS n_occurrences, count(DISTINCT mail_id) AS n_mails,
    min(received_at)::DATE AS first_day
FROM (
    SELECT mail_id, received_at, unnest(words) AS word
    FROM {with_words("(SELECT DISTINCT * FROM inbox)")}
)
WHERE word NOT IN (SELECT word FROM stored_vectors) GROUP BY word
"""

MAIL_MEAN_VECTORS = f"""
WITH sentences AS (SELECT mail_id, words FROM {with_words("mails")}),
numbers AS (
    SELECT mail_id, generate_subscripts(vector, 1) AS place, unnest(vector)::DOUBLE AS number
    FROM (SELECT mail_id, unnest(words) AS word FROM sentences) JOIN stored_vectors USING (word)
),
means AS (
    SELECT mail_id, max(n) AS n_known, list(mean ORDER BY place) AS vector
    FROM (SELECT mail_id, place, count(*) AS n, avg(number) AS mean FROM numbers GROUP BY ALL)
    GROUP BY mail_id
)
SELECT mail_id, len(words) AS n_words, coalesce(n_known, 0) AS n_known, vector
FROM sentences LEFT JOIN means USING (mail_id)
"""
