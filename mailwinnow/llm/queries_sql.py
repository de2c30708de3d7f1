"""Brute-force DuckDB reference queries for the exact corpus reports. Ids must be unique."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 1) + 1), lambda i: array_to_string(w[i : i + 2], ' ')
    )) AS shingle
    FROM split WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT d.doc_id, coalesce(n, 0) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = d.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE a = d.doc_id) AS n_links
FROM documents d LEFT JOIN sizes USING (doc_id)
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH
texts AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS w, least(len(w), 13) AS n FROM benchmark),
item_windows AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(w) - n + 2), lambda i: array_to_string(w[i : i + n - 1], ' ')
    )) AS phrase
    FROM items WHERE n > 0
),
text_windows AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS place, unnest(list_transform(
        range(1, len(w) - n + 2), lambda i: array_to_string(w[i : i + n - 1], ' ')
    )) AS phrase
    FROM texts JOIN (SELECT DISTINCT n FROM items WHERE n > 0) widths ON n <= len(w)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
    FROM text_windows JOIN item_windows USING (phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS n_items,
        array_to_string(list_sort(list_distinct(list(item))), ',') AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

LANGUAGE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS w, count(*) AS f
    FROM (
        SELECT lang, unnest([
            array_to_string(w[i : i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)
        ]) AS phrase
        FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
    )
    GROUP BY lang, phrase HAVING count(*) >= 100
),
cuts AS (
    SELECT *, unnest(range(1, len(w))) AS k FROM frequent own
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = own.lang AND longer.f = own.f AND longer.phrase <> own.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r, n,
        (1000::HUGEINT * c.f * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c JOIN totals t ON t.lang = c.lang
    JOIN frequent x ON x.lang = c.lang AND x.w = c.w[: k]
    JOIN frequent y ON y.lang = c.lang AND y.w = c.w[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""

INFILLING_EXAMPLES = """
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
        [('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[: low], ''), '') AS prefix,
        coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1 :], ''), '') AS suffix,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM split
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                     ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
