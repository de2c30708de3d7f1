"""Test HTML text extraction on synthetic pages, some of them intentionally malformed."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mailwinnow.llm.html_text import BlockThresholds, default_stop_words

LONG_PARAGRAPH = (
    "The river rose in the night, and by the morning it had covered all of the low fields that "
    "lie between the mill and the old road, so that nobody could get to the market."
)
MEDIUM_PARAGRAPH = (
    "It was not the first time that this had happened to the people of the valley."
)
KEYWORDS = "cheap shoes boots sandals trainers discount outlet sale bargain leather suede canvas"
MENU_HTML = (
    "<div><a href=/>Home</a> | <a href='/a'>News</a> | <a href=/b>Sport</a></div>"
)
BOILERPLATE_HTML = (
    f"<header>{LONG_PARAGRAPH}</header><nav>{LONG_PARAGRAPH}</nav><aside><article>{LONG_PARAGRAPH}</article></aside>"
    f"<div class='cookieNotice'><p>{LONG_PARAGRAPH}</div><form>{LONG_PARAGRAPH}<input></form><div hidden>{LONG_PARAGRAPH}</div>"
    f"<div id=comments><div><p>{LONG_PARAGRAPH}</p></div>{LONG_PARAGRAPH}</div><div role=banner>{LONG_PARAGRAPH}</div>"
    f"<footer>{LONG_PARAGRAPH}</footer><script>s = '</p>{LONG_PARAGRAPH}'</script><style>{LONG_PARAGRAPH}</style><!--{LONG_PARAGRAPH}-->"
)
PAGE_CASES = {
    "short blocks between good ones stay": (
        f"{MENU_HTML}<div>Log in</div><div>{LONG_PARAGRAPH}</div><div>No.</div><div>{LONG_PARAGRAPH}</div><div>2020</div>",
        f"{LONG_PARAGRAPH} No. {LONG_PARAGRAPH}",
    ),
    "a heading and a last line belong to their paragraphs": (
        f"{MENU_HTML}<h1>Flood</h1><div><p>{LONG_PARAGRAPH}<p>The end.</div>{MENU_HTML}<h2>More</h2>{MENU_HTML}",
        f"Flood {LONG_PARAGRAPH} The end.",
    ),
    "a medium block needs a good neighbour": (
        f"<div>{MEDIUM_PARAGRAPH}!</div>{MENU_HTML}<div>{LONG_PARAGRAPH}</div><div>{MEDIUM_PARAGRAPH}</div>{MENU_HTML}",
        f"{LONG_PARAGRAPH} {MEDIUM_PARAGRAPH}",
    ),
    "text without stop words is bad": (
        f"<p>{LONG_PARAGRAPH}<p>{KEYWORDS} {KEYWORDS}",
        LONG_PARAGRAPH,
    ),
    "linked text is bad": (
        f"<p>{LONG_PARAGRAPH}</p><a href=x><div>{LONG_PARAGRAPH}</div><div>{LONG_PARAGRAPH}</div></a>",
        LONG_PARAGRAPH,
    ),
    "an unclosed link ends with its block": (
        f"<div><a href=x>Home</div><p>{LONG_PARAGRAPH}",
        LONG_PARAGRAPH,
    ),
    "furniture alone is no text": (BOILERPLATE_HTML, ""),
    "an article keeps its odd and short blocks": (
        f"<title>T</title>{BOILERPLATE_HTML}<div>{LONG_PARAGRAPH}</div><article><h1>Hi</h1><p>{KEYWORDS}"
        f"<div class='ad'>{LONG_PARAGRAPH}</div>a | b{MENU_HTML}<ul><li>one<li>two</ul></article>{BOILERPLATE_HTML}",
        f"Hi {KEYWORDS} a | b one two",
    ),
    "the title in an article's header stays": (
        "<body class=sidebar><div class='has-sidebar'><article><header><h1 id=share>Title</h1>"
        "<p>Posted today</header><p>Text <span class=ad>b<span>u</span>y</span>here.</article>",
        "Title Text here.",
    ),
    "inline tags join and breaks separate": (
        "<MAIN><P title='a>b'>un<B>bro</B>ken<br>line \n\t and&nbsp;<a href=x>link</a>.</MAIN>",
        "unbroken line and link.",
    ),
    "references are decoded once": (
        "<article>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy; 1 < 2 &nosuch;</article>",
        "<p> &amp; é😀 © 1 < 2 &nosuch;",
    ),
    "a huge number is no character": (f"<article>a&#{'9' * 5000};b", "a�b"),
    "a page may end inside a tag": (
        "<article></div><p><b>One<br><p>Two</p><p cla",
        "One Two",
    ),
    "a page may end inside a comment": ("<article>One<![odd[ x]><!-- two", "One"),
    "a long page stays whole": (
        "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}" * 9_000,
        " ".join([LONG_PARAGRAPH] * 9_000),
    ),
    "unclosed markup takes linear time": ("<article>a" + "<a href='" * 200_000, "a"),
    **{
        f"a wrapper does not condemn its article: {opening_tag}": (
            f"{opening_tag}{MENU_HTML}<article><p>{LONG_PARAGRAPH}<p>End.</article><div class=sidebar>{MEDIUM_PARAGRAPH}",
            f"{LONG_PARAGRAPH} End.",
        )
        for opening_tag in (
            "<div class='content-sidebar-wrap'>",
            "<div class='site header-fixed'>",
            "<form action=/>",
        )
    },
    "a class may describe an article": (
        f"<article class='post comments-open'>{MEDIUM_PARAGRAPH}",
        MEDIUM_PARAGRAPH,
    ),
    "a teaser is not the article": (
        f"<article>Read this!</article><div class=content><p>{LONG_PARAGRAPH}</div>",
        LONG_PARAGRAPH,
    ),
    "a section and a link belong to their article": (
        f"<article><p>{LONG_PARAGRAPH}<p><a href=x>The report</a></p>"
        f"<section id=related-work><h2>Related work</h2><p>{LONG_PARAGRAPH}</section></article>",
        f"{LONG_PARAGRAPH} The report Related work {LONG_PARAGRAPH}",
    ),
    "comments may be longer than their article": (
        f"<article>{MEDIUM_PARAGRAPH}</article><div class=user-comments>{f'<article>{LONG_PARAGRAPH}</article>' * 9}",
        MEDIUM_PARAGRAPH,
    ),
    "a line between two menus of an article goes": (
        f"<article><p>{LONG_PARAGRAPH}</p>{MENU_HTML}<p>See also</p>{MENU_HTML}</article>",
        LONG_PARAGRAPH,
    ),
    "an empty page": ("", ""),
    "a null page": (None, ""),
}


@pytest.fixture(scope="module")
def rules(spark):
    return BlockThresholds(default_stop_words())


@pytest.fixture(scope="module")
def extracted(rules, table):
    rows = [(name, html, "old") for name, (html, _) in PAGE_CASES.items()] * 2
    pages = table(rows, "name string, html string, text string")
    return rules.extract(pages).drop("html").collect()


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_expected_text(extracted, name):
    assert [row.text for row in extracted if row.name == name] == [
        PAGE_CASES[name][1]
    ] * 2


@pytest.mark.parametrize("n_rows", [0, 1])
def test_handles_empty_table_and_null_html(rules, table, n_rows):
    actual = rules.extract(table([(None,)] * n_rows, "html string")).collect()
    assert [row.text for row in actual] == [""] * n_rows


@pytest.mark.parametrize(
    "limits",
    [
        {"max_link_density": 1},
        {"short_length": 0, "long_length": 0},
        {"low_stop_density": 0, "high_stop_density": 0},
    ],
)
def test_each_threshold_affects_extraction(rules, table, limits):
    blocks = [
        LONG_PARAGRAPH,
        f"<a href=x>{LONG_PARAGRAPH}</a>",
        KEYWORDS * 2,
        MEDIUM_PARAGRAPH,
    ]
    pages = table(
        [("".join(f"<div>{block}</div>" for block in blocks),)], "html string"
    )
    assert rules.extract(pages).first().text == LONG_PARAGRAPH
    assert replace(rules, **limits).extract(pages).first().text != LONG_PARAGRAPH


def test_two_pass_classification_matches_reference(rules, table):
    def classify_block(text, is_link):
        words = [word.strip(".,") for word in text.lower().split()]
        stop_density = sum(word in rules.stop_words for word in words) / len(words)
        if is_link or len(text) >= 70 and stop_density < rules.low_stop_density:
            return "bad"
        is_good = len(text) >= 150 and stop_density >= rules.high_stop_density
        return "short" if len(text) < 70 else "good" if is_good else "near"

    def extract_main_text(blocks):
        labels = [classify_block(*block) for block in blocks]
        for i, label in enumerate(labels):
            sides = labels[:i][::-1], labels[i + 1 :]
            neighbours = [
                next((c for c in side if c in ("good", "bad")), "bad") for side in sides
            ]
            if (
                neighbours.count("good")
                >= {"good": 0, "near": 1, "short": 2, "bad": 3}[label]
            ):
                yield blocks[i][0]

    rng = random.Random(0)
    texts = [
        LONG_PARAGRAPH,
        LONG_PARAGRAPH[:69],
        LONG_PARAGRAPH[:149],
        MEDIUM_PARAGRAPH,
        KEYWORDS,
        "Yes.",
    ]
    pages = [
        [(rng.choice(texts).strip(), rng.random() < 0.1) for _ in range(page_id % 12)]
        for page_id in range(600)
    ]
    rows = [
        (
            "".join(
                f"<div>{'<a href=x>' * is_link}{text}</div>" for text, is_link in page
            ),
            page_id,
        )
        for page_id, page in enumerate(pages)
    ]
    for row in rules.extract(table(rows, "html string, number int")).collect():
        assert row.text == " ".join(extract_main_text(pages[row.number]))


def test_precision_and_recall_without_semantic_markup(spark, rules, medium_tables):
    pages = spark.read.parquet(f"{medium_tables}/pages.parquet")
    generic_html = F.regexp_replace(
        "html", "<(/?)(?:article|nav|footer|div)[^>]*>", "<$1div>"
    )
    baseline_df = rules.extract(pages).select(
        F.col("text").alias("article"), generic_html.alias("html")
    )
    word_counts = [
        [Counter(re.findall(r"\S+", text)) for text in (row.article, row.text)]
        for row in rules.extract(baseline_df).collect()
    ]
    true_positives = sum(
        (expected & actual).total() for expected, actual in word_counts
    )
    assert true_positives >= 0.98 * sum(expected.total() for expected, _ in word_counts)
    assert true_positives >= 0.97 * sum(actual.total() for _, actual in word_counts)
