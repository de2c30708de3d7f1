"""DuckDB SQL versions of the cleaning queries, written independently of the Spark expressions."""

# Regex character class body matching Unicode whitespace and the separators U+001C to U+001F.
SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"

_TAG_PATTERN = r"'<[^>\n]*>'"
_IMAGE_PATTERN = r"""'<img[^>]+src=["''](https?://[^"'']+)["'']'"""
_TEXT_COLUMNS = ("sender", "subject", "message", "spam_ham", "sent_date")


def _strip_nul(column: str) -> str:
    return f"replace(coalesce({column}, ''), chr(0), '')"


def _extract_image_links(column: str) -> str:
    return f"regexp_extract_all({_strip_nul(column)}, {_IMAGE_PATTERN}, 1)"


def _n_tags(column: str) -> str:
    return f"len(regexp_extract_all({_strip_nul(column)}, {_TAG_PATTERN}))"


def _n_urls(text: str) -> str:
    return f"len(regexp_extract_all({text}, 'https?://[^{SPACE}]+'))"


def _n_symbols(text: str) -> str:
    return f"len(regexp_extract_all({text}, '[[:punct:]]'))"


def _symbol_ratio(text: str) -> str:
    return f"{_n_symbols(text)} / greatest(length({text}), 1)"


def plain_text(column: str) -> str:
    """Build a SQL expression that strips NULs and HTML tags from a column."""
    return f"regexp_replace({_strip_nul(column)}, {_TAG_PATTERN}, '', 'g')"


def _clean_cell(column: str, prefer_links: bool = False) -> str:
    return f"""CASE WHEN len({_extract_image_links(column)}) > 0 AND ({prefer_links} OR {_n_tags(column)} = 0)
        THEN array_to_string({_extract_image_links(column)}, ' ') ELSE {plain_text(column)} END"""


def with_features(table: str, columns: tuple[str, ...] = _TEXT_COLUMNS) -> str:
    """Build a subquery that adds URL count and punctuation ratio, summed over cleaned columns."""
    cleaned_columns = [f"cleaned_{column}" for column in columns]
    return f"""(
        SELECT *, {" + ".join(map(_n_urls, cleaned_columns))} AS url_count,
            {" + ".join(map(_symbol_ratio, cleaned_columns))} AS special_symbol_ratio
        FROM (SELECT *, {", ".join(f"{_clean_cell(c)} AS cleaned_{c}" for c in columns)} FROM {table})
    )"""


STRIP_NUL = f"""
SELECT mail_id, {", ".join(f"replace({c}, chr(0), '') AS {c}" for c in _TEXT_COLUMNS)} FROM mails
"""

STRIP_HTML = f"""
SELECT mail_id, {plain_text("message")} AS text,
    length(coalesce(message, '')) - length({_strip_nul("message")}) AS n_nuls,
    {_n_tags("message")} AS n_tags
FROM mails
"""

IMAGE_LINKS = f"""
SELECT mail_id, (generate_subscripts(links, 1) - 1)::INT AS link_no, unnest(links) AS link
FROM (SELECT mail_id, {_extract_image_links("message")} AS links FROM mails)
"""

URL_COUNT = f"SELECT mail_id, coalesce({_n_urls('message')}, 0) AS url_count FROM mails"

SYMBOL_RATIO = f"""
SELECT mail_id, length(text) AS n_chars, {_n_symbols("text")} AS n_symbols,
    {_symbol_ratio("text")} AS symbol_ratio
FROM (SELECT mail_id, coalesce(message, '') AS text FROM mails)
"""

CLEAN_CELLS = f"SELECT mail_id, {', '.join(f'{_clean_cell(c)} AS {c}' for c in _TEXT_COLUMNS)} FROM mails"

IMAGE_LINK_CELLS = f"""
SELECT mail_id, {", ".join(f"{_clean_cell(c, prefer_links=True)} AS {c}" for c in _TEXT_COLUMNS)} FROM mails
"""

ROW_FEATURES = (
    f"SELECT mail_id, url_count, special_symbol_ratio FROM {with_features('mails')}"
)

CLEANING_IMPACT = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name,
        count(*) FILTER ({column} IS NULL) AS n_null,
        count(*) FILTER (contains({column}, chr(0))) AS n_with_nul,
        count(*) FILTER ({_n_tags(column)} > 0) AS n_with_tags,
        count(*) FILTER (len({_extract_image_links(column)}) > 0 AND {_n_tags(column)} > 0) AS n_links_dropped,
        count(*) FILTER (len({_extract_image_links(column)}) > 0 AND {_n_tags(column)} = 0) AS n_links_kept,
        count(*) FILTER ({column} <> '' AND {_clean_cell(column)} = '') AS n_emptied,
        coalesce(sum(length({column})), 0)::BIGINT AS chars_before,
        coalesce(sum(length({_clean_cell(column)})), 0)::BIGINT AS chars_after
    FROM mails
    """ for column in _TEXT_COLUMNS)

FEATURE_PROFILE_BY_LABEL = " UNION ALL ".join(f"""
    SELECT spam_ham AS label, '{feature}' AS feature, count(*) AS n_mails,
        count(*) FILTER ({feature} > 0) AS n_nonzero, avg({feature}) AS mean_value,
        stddev_pop({feature}) AS std_value, max({feature})::DOUBLE AS max_value
    FROM {with_features("mails")} WHERE spam_ham IN ('spam', 'ham') GROUP BY spam_ham
    """ for feature in ("url_count", "special_symbol_ratio"))

SENDER_FEATURE_PROFILE = f"""
SELECT coalesce(sender, '') AS sender, count(*) AS n_mails,
    count(*) FILTER (spam_ham = 'spam') AS n_spam, count(*) FILTER (spam_ham = 'ham') AS n_ham,
    sum(url_count)::BIGINT AS total_urls, median(special_symbol_ratio) AS median_ratio
FROM {with_features("mails")} GROUP BY 1
"""

IMAGE_LINKS_BY_LABEL = f"""
SELECT link, count(*) AS n_uses, count(DISTINCT mail_id) AS n_mails,
    count(DISTINCT mail_id) FILTER (spam_ham = 'spam') AS n_spam,
    count(DISTINCT mail_id) FILTER (spam_ham = 'ham') AS n_ham,
    count(DISTINCT sender) AS n_senders
FROM ({IMAGE_LINKS}) JOIN mails USING (mail_id) GROUP BY link
"""
