"""Tests for HTML main text extraction. All pages and their user comments are synthetic."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caserelay.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_text,
    learn_weights,
    extract_main_text,
    label_pages_from_markup,
)
from tests.llm.corpus import by_id, generate_text


def unmarked_page(seed, headline="h2"):
    """Generate a page without semantic markup and return its HTML and expected main text."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    blocks = [
        random_text(4, 8),
        *(random_text(20, 80) for _ in range(rng.randint(2, 6))),
        random_text(1, 9),
    ]
    menu = "".join(f'<li><a href="/">{random_text(1, 3)}</a>' for _ in range(8))
    comments = "".join(
        f"<div><div>{random_text(2, 2)}</div><p>{random_text(5, 20)}</div>"
        for _ in range(3)
    )
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    article = f"<{headline}>{blocks[0]}</{headline}>{paragraphs}"
    parts = (
        f"<ul>{menu}</ul>",
        random_text(10, 14),
        article,
        comments,
        random_text(5, 12),
    )
    return "".join(f"<div>{part}</div>" for part in parts), "\n".join(blocks)


@given(st.lists(st.integers(-5, 5), max_size=20))
@settings(deadline=None, database=None)
def test_max_subarray_matches_brute_force(scores):
    totals = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[index] for index in find_max_subarray(scores)) == max(
        [0, *totals]
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("<nav><a href=/>Home</a></nav><footer>All rights reserved</footer>", ""),
        ("  just \n text ", "just text"),
        ("<p>a &amp; b &lt;i&gt; &#233;&nbsp;x<b>y</b> <i>z</i>", "a & b <i> é xy z"),
        (
            '<title>T</title><script>s = "</p>"</script><p title="a>b">one<!-- <p>two -->',
            "one",
        ),
        (
            "<article><h1>Top</h1><p><b>open<br><p>A.</p></article><p>Stray words.",
            "Top\nopen\nA.",
        ),
        (
            "<article><header><h1>Top</h1></header><ul><li>a<li>b</ul></article>",
            "Top\na\nb",
        ),
        (
            "<main><p>one<aside>Buy now</aside><p hidden>x<p class=ad>y<p>two</main>",
            "one\ntwo",
        ),
        (
            "<article><p>one two</p><article><p>Nice post!</article></article>",
            "one two",
        ),
        (
            "<p>one two</p><div id=userComments><p>a much longer remark</p></div>",
            "one two",
        ),
        (
            "<form><div class=has-sidebar><h1>Top line</h1><p>a b</div></form>",
            "Top line\na b",
        ),
        (
            "<p>one two</p><form><label>Your mail address please</label></form>",
            "one two",
        ),
        ("<div class=x>one two</div><div class=y>six ten</div>", "one two"),
        (
            "<div class=x>one two</div> <div class=x>six</div><div>ten</div>",
            "one two\nsix",
        ),
    ],
)
def test_extracts_only_main_text(html, text):
    assert extract_main_text(html, TokenWeights()) == text


@pytest.mark.parametrize(
    "story",
    [
        "<div class=k><h1>{}</h1><p>{}<p>{}<p>{}</div>",
        "<h1>{}</h1><div class=k><p>{}<p>{}<p>{}</div>",
        "<div class=k><h1>{}</h1><section><p>{}</section><section><p>{}</section><p>{}</div>",
        "<div class=k><h1>{}</h1>" + "<div class=t>{}</div>" * 3 + "</div>",
    ],
    ids=["one container", "headline apart", "sections", "divs as paragraphs"],
)
def test_excludes_long_notices_and_comments_without_semantic_markup(story):
    blocks = [generate_text(0, 9), *(generate_text(seed, 70) for seed in (1, 2, 3))]
    comments = "".join(
        f"<div class=c><b>name</b><p>{generate_text(n, 45)}</div>" for n in range(4, 12)
    )
    html = f"<div class=n>{generate_text(12, 50)}</div>{story.format(*blocks)}<div class=r>{comments}</div>"
    assert extract_main_text(html, TokenWeights()) == "\n".join(blocks)


def test_default_weights_extract_article_with_h1_headline():
    for html, text in (unmarked_page(seed, headline="h1") for seed in range(300, 400)):
        assert extract_main_text(html, TokenWeights()) == text


def test_includes_long_continuation_in_separate_container():
    blocks = [generate_text(0, 6), generate_text(1, 300), generate_text(2, 150)]
    html = "<div class=a><h1>{}</h1><p>{}</div><div class=b><p>{}</div>".format(*blocks)
    assert extract_main_text(html, TokenWeights()) == "\n".join(blocks)


@given(
    st.lists(
        st.sampled_from("a <h1> </h1> <div> </div> <nav> </nav> <p> <td> <svg>".split())
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_handles_arbitrarily_nested_headlines_and_containers(parts):
    assert set(extract_main_text(" ".join(parts), TokenWeights()).split()) <= {"a"}


def test_long_or_deeply_nested_pages_are_not_truncated():
    assert (
        extract_main_text("<p>one two three" * 30_000, TokenWeights()).count("\n")
        == 29_999
    )
    assert extract_main_text("<div><b>" * 20_000 + "deep", TokenWeights()) == "deep"


@given(
    st.lists(
        st.sampled_from([*"<>/!-[&; =\"'a", "<p", "<a>", "</p>", "<nav>", "<article>"])
    )
)
@settings(deadline=None, database=None)
def test_malformed_markup_yields_normalized_nonempty_lines(parts):
    lines = extract_main_text("".join(parts), TokenWeights()).splitlines()
    assert all(line == " ".join(line.split()) != "" for line in lines)


def test_learned_weights_outperform_priors_on_held_out_pages(spark):
    train_df = spark.createDataFrame(
        map(unmarked_page, range(300)), "html string, text string"
    )
    held_out = [unmarked_page(seed) for seed in range(300, 400)]

    def error_rate(weights):
        misclassified = [
            block
            for html, text in held_out
            for block in set(extract_main_text(html, weights).split("\n"))
            ^ set(text.split("\n"))
        ]
        return len(" ".join(misclassified).split()) / sum(
            len(text.split()) for _, text in held_out
        )

    assert error_rate(learn_weights(train_df)) < 0.01 < error_rate(TokenWeights())


def test_handles_duplicate_rows_nulls_and_column_name_collisions(spark):
    page = "<nav>Menu</nav><article><h1>Top</h1><p>🙂 x</article>"
    rows = [(1, "u", page), (1, "u", page), (None, None, None)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.withColumns({"text": F.lit("old"), "n_chars": F.lit("old")})
    result_df = extract_text(pages_df, learn_weights(label_pages_from_markup(pages_df)))
    assert by_id(result_df, "page_id") == [
        (None, None, "", 0),
        *[(1, "u", "Top\n🙂 x", 7)] * 2,
    ]
    empty_df = pages_df.limit(0)
    assert (
        extract_text(
            empty_df, learn_weights(label_pages_from_markup(empty_df))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("markup", "shown"),
    [
        ("<![unknown]>", ""),
        ("<![ >", ""),
        ("<![if !IE]><![endif]>", ""),
        ("<![CDATA[ a > b ]]>", ""),
        (f"&#{'9' * 5000};", "\ufffd"),
        (f"&#{'0' * 5000}65;", "A"),
    ],
    ids=["unknown", "nameless", "conditional", "data", "huge", "padded"],
)
def test_handles_malformed_marked_sections_and_character_references(markup, shown):
    # The malformed markup is synthetic.
    assert (
        extract_main_text(f"<p>before{markup} after</p>", TokenWeights())
        == f"before{shown} after"
    )
