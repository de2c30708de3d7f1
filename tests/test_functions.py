"""Test the text column expressions. All dirty and corrupted texts are synthetic."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailwinnow.functions import markup
from mailwinnow.functions.columns import count_array_items
from mailwinnow.functions.terms import term_ngrams, terms
from mailwinnow.functions.tokens import normalize_text, word_tokens
from mailwinnow.sources.tables import english_stop_words, read_stop_words
from tests import brute_force, made_up

TEXTS = [
    made_up.generate_dirty_text(random.Random(seed), seed % 12) for seed in range(4000)
]


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression).collect()]


def assert_evaluates_to(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_strip_html_removes_only_single_line_tags(spark):
    cases = {
        None: "",
        "a<br>b": "ab",
        "a<b\nc>d": "a<b\nc>d",
        "a<b\u2028c\r>d": "ad",
        "1 < 2 and 3 > 2": "1  2",
        "<<a>>": ">",
        "<$1\\\n<i>": "<$1\\\n",
        '<script>var t="</p>";</script>&amp;': 'var t="";&amp;',
    }
    assert_evaluates_to(spark, markup.strip_html("text"), cases)


def test_image_links_require_quoted_absolute_src(spark):
    cases = {
        '<img src="http://a/1.png">': ["http://a/1.png"],
        '<IMG SRC="http://a"><img src=http://a><img src="/a">': [],
        '<img src="http://a" data-src="http://b">': ["http://b"],
        "<img <img alt> <img\nsrc='https://c>d'": ["https://c>d"],
    }
    assert_evaluates_to(spark, markup.image_links("text"), cases)


def test_urls_end_at_unicode_whitespace(spark):
    cases = {
        None: 0,
        "http://a,http://b": 1,
        "HTTP://a www.b http:// x": 0,
        "http://a\xa0http://b\x1fhttp://b": 3,
        "http://a\u200bhttp://b\0http://c": 1,
    }
    assert_evaluates_to(spark, markup.url_count("text"), cases)


def test_symbol_ratio_counts_code_points(spark):
    cases = {None: 0.0, "": 0.0, "2001-01-02": 0.2, "ab😀!": 0.25, "你好，": 0.0}
    assert_evaluates_to(spark, markup.symbol_ratio("text"), cases)


def test_single_line_image_tag_keeps_link_only_with_prefer_links(spark):
    single_line = 'hi<img src="http://a/1.png">'
    multiline = 'hi<img\nsrc="http://a/1.png">'
    assert_evaluates_to(
        spark,
        markup.clean_cell("text"),
        {single_line: "hi", multiline: "http://a/1.png"},
    )
    assert_evaluates_to(
        spark,
        markup.clean_cell("text", prefer_links=True),
        {single_line: "http://a/1.png"},
    )


def test_normalize_text(spark):
    cases = {
        "Hello, world!": "hello world",
        "I don't pay $3.50": "n't pay 3.50",
        "wait... free -- offer ./": "wait ... free -- offer",
        'say "free" today': "say `` free '' today",
        "http://a.example/x": "http //a.example/x",
        "free free the": "free free",
        "Gonna's ΟΔΟΣ İ": "gon na 's οδος i\u0307",
    }
    assert_evaluates_to(
        spark, F.array_join(normalize_text("text", english_stop_words()), " "), cases
    )


def test_empty_stop_word_list_keeps_all_words(spark):
    assert_evaluates_to(spark, normalize_text("text", []), {"the end.": ["the", "end"]})


def test_default_stop_words_match_sample_data(spark, small_tables):
    assert english_stop_words() == read_stop_words(spark, small_tables)


def test_terms(spark):
    assert_evaluates_to(
        spark,
        terms("text"),
        {"Don't pay $3.50 a_b I Éé": ["don", "pay", "50", "a_b", "éé"]},
    )


@pytest.mark.parametrize(
    "function, plain_version",
    [
        (markup.to_plain_text, brute_force.plain),
        (markup.tag_count, lambda text: len(re.findall(brute_force.TAG, text))),
        (markup.image_links, lambda text: re.findall(brute_force.IMAGE, text)),
        (word_tokens, brute_force.tokens),
        (lambda text: term_ngrams(text, 2), lambda text: brute_force.terms(text, 2)),
    ],
)
def test_matches_python_reference_on_fuzzed_text(spark, function, plain_version):
    assert_evaluates_to(
        spark, function("text"), {text: plain_version(text) for text in TEXTS}
    )


def test_count_array_items_sorts_by_code_point(spark):
    term_counts = evaluate(spark, count_array_items(terms("text"), "term"), TEXTS)
    expected = [sorted(Counter(brute_force.terms(text)).items()) for text in TEXTS]
    assert [list(map(tuple, pairs)) for pairs in term_counts] == expected


def test_long_pathological_texts_take_linear_time(spark):
    texts = [
        "<" * 500_000,
        "<img " * 100_000,
        " ".join(f"wé{n}" for n in range(100_000)),
    ]
    sizes = F.array(
        F.length(markup.clean_cell("text")),
        F.size(word_tokens("text")),
        F.size(count_array_items(term_ngrams("text", 2), "term")),
    )
    start_time = time.monotonic()
    assert evaluate(spark, sizes, texts) == [
        [500_000, 500_000, 0],
        [500_000, 200_000, 2],
        [len(texts[2]), 100_000, 199_999],
    ]
    assert time.monotonic() - start_time < 30
