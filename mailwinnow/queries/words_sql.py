"""DuckDB SQL versions of the token queries, with each tokeniser rule defined explicitly."""

import string

from mailwinnow.queries.cleaning_sql import SPACE, plain_text

# Pad punctuation with spaces. Lower-cased text has no Q, so it is safe as a placeholder, e.g. for
# an opening quote.
_REWRITE_RULES = (
    (f"[{SPACE}]", " "),
    (r'(^|[ (\[{<])"', r"\1Q"),
    (r'"', " '' "),
    (r"Q", " `` "),
    (r"[;@#$%&?!*()\[\]{}<>]", r" \0 "),
    (r"--|\.\.+", r" \0 "),
    (r"([,:])([0-9])", r"\1Q\2"),
    (r"[,:]", r" \0 "),
    (r" ([,:]) Q", r"\1"),
)
_TRAILING_PERIOD_RULE = (r"([^.])\.$", r"\1 .")
_CONTRACTION_SUFFIX_RULE = (r"([^'])(n't|'s|'m|'d|'ll|'re|'ve|')$", r"\1 \2")
_INFORMAL_CONTRACTIONS = "('cannot', 'gonna', 'gotta', 'wanna', 'gimme', 'lemme')"
_COLUMNS = ("mail_id", "sender", "subject", "message", "spam_ham", "sent_date")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _regexp_replace(text_expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text_expr}, {_sql_literal(pattern)}, {_sql_literal(replacement)}, 'g')"


def _tokens(text_expr: str) -> str:
    padded_expr = f"lower(coalesce({text_expr}, ''))"
    for rule in _REWRITE_RULES:
        padded_expr = _regexp_replace(padded_expr, *rule)
    tokens_expr = f"string_split({padded_expr}, ' ')"
    split_informal_expr = (
        f"CASE WHEN p IN {_INFORMAL_CONTRACTIONS} THEN p[:3] || ' ' || p[4:] ELSE p END"
    )
    for rewrite_expr in (
        _regexp_replace("p", *_TRAILING_PERIOD_RULE),
        _regexp_replace("p", *_CONTRACTION_SUFFIX_RULE),
        split_informal_expr,
    ):
        tokens_expr = f"flatten(list_transform({tokens_expr}, lambda p: string_split({rewrite_expr}, ' ')))"
    return f"list_filter({tokens_expr}, lambda p: p <> '')"


def with_words(table: str, text_expr: str = plain_text("message")) -> str:
    """Build a subquery that tokenises `text_expr`.

    Adds the columns `pieces` (all tokens), `unpunctuated` (punctuation removed) and `words`
    (punctuation and stop words removed).
    """
    return f"""(
        SELECT *, list_filter(unpunctuated, lambda p: NOT list_contains(stop_list, p)) AS words
        FROM (
            SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list,
                list_filter(pieces, lambda p: NOT contains({_sql_literal(string.punctuation)}, p))
                    AS unpunctuated
            FROM (SELECT *, {_tokens(text_expr)} AS pieces FROM {table})
        )
    )"""


def word_counts(table: str) -> str:
    """Build a query that counts occurrences and distinct mails per word in a table's messages."""
    return f"""
    SELECT word, count(*) AS n_occurrences, count(DISTINCT mail_id) AS n_mails
    FROM (SELECT mail_id, unnest(words) AS word FROM {with_words(table)}) GROUP BY word
    """


def _token_columns(tokens_expr: str) -> str:
    return f"coalesce(array_to_string({tokens_expr}, ' '), '') AS tokens, len({tokens_expr}) AS n_tokens"


_RAW_MESSAGE_TOKENS = with_words("mails", "message")
_CELLS = " UNION ALL ".join(
    f"""SELECT mail_id, '{name}' AS column_name, {name}::VARCHAR AS cell FROM mails
    UNION ALL SELECT NULL, '{name}', '{name}'""" for name in _COLUMNS
)

WORD_TOKENS = f"SELECT mail_id, {_token_columns('pieces')} FROM {_RAW_MESSAGE_TOKENS}"

DROP_PUNCTUATION = (
    f"SELECT mail_id, {_token_columns('unpunctuated')} FROM {_RAW_MESSAGE_TOKENS}"
)

DROP_STOP_WORDS = f"""
SELECT mail_id, {_token_columns("list_filter(pieces, lambda p: NOT list_contains(stop_list, p))")}
FROM {_RAW_MESSAGE_TOKENS}
"""

NORMALIZE_TEXT = f"""
SELECT mail_id, {_token_columns("words")}, len(pieces) - len(unpunctuated) AS n_punctuation,
    len(unpunctuated) - len(words) AS n_stop
FROM {_RAW_MESSAGE_TOKENS}
"""

CELL_CORPUS = f"""
SELECT mail_id, column_name, {_token_columns("words")} FROM {with_words(f"({_CELLS})", "cell")}
"""

WORD_COUNTS = word_counts("mails")
