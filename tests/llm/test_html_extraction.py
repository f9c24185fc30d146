"""Tests for main text extraction, using synthetic HTML pages with known article content."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skylag.llm import queries
from skylag.llm.html_extraction import extract_main_text, main_text
from skylag.sources.tables import read_table
from tests.llm.corpus import collect_by_id

FIRST_PARAGRAPH = "The river rose overnight, closing two bridges, and the council met at dawn to plan the repairs."
SECOND_PARAGRAPH = "Engineers expect the water to fall by Friday, although more rain, and some wind, is forecast."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<a href="/{number}">Another headline, number {number}</a> ' for number in range(8)
)
COMMENT_HTML = "<p>I saw it myself, from the hill, with my dog, and I must say, it was a great deal of water, truly.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Daily News</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_HTML}</footer>",
        f"<div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>Contact us</p></div></div>",
        f"<div class='post'>{ARTICLE_HTML}</div><div id='userComments'>{COMMENT_HTML * 9}</div><div class='sidebar'>{COMMENT_HTML}</div>",
        f"<article>{ARTICLE_HTML}<section class='comments'><article>{COMMENT_HTML * 5}</article></section></article>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy now</div><form><p>Sign up</form><p>{SECOND_PARAGRAPH}<ul><li>{LINKS_HTML}</ul>",
        f"<div class='part'><p>{FIRST_PARAGRAPH}</p></div><div>{LINKS_HTML}</div><div class='part'><p>{SECOND_PARAGRAPH}</p></div>",
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f"<body class='has-sidebar'><div class='cookie-notice'>{COMMENT_HTML}</div><main>{ARTICLE_HTML}<aside>{COMMENT_HTML}</main>",
        f"<div class='post tag-social'>{ARTICLE_HTML}</div>",
        f"<form><main>{ARTICLE_HTML}</main></form>",
        f"<form><div class='content'>{ARTICLE_HTML}</div><div class='footer'>{COMMENT_HTML}</div></form>",
        f"<div class='layout sidebar-left'><article>{ARTICLE_HTML}</article><aside>{COMMENT_HTML}</aside></div>",
        f"<div>{ARTICLE_HTML}</div><aside><article>{COMMENT_HTML * 9}</article></aside>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
        f"<article>{ARTICLE_HTML}</article><div><h3>9 Comments</h3>{COMMENT_HTML * 9}</div>",
        f"<div>{ARTICLE_HTML}</div><div id='disqus_thread'>{COMMENT_HTML * 9}</div>",
        f"<section>{ARTICLE_HTML}</section><section><h2>Comments</h2>{COMMENT_HTML * 9}</section>",
        f"<article><p>{FIRST_PARAGRAPH}<div><header><h2>Comments:</h2></header><h3>Ann</h3>{COMMENT_HTML}</div><p>{SECOND_PARAGRAPH}",
        f"<article>{ARTICLE_HTML}<h2>Comments</h2>{COMMENT_HTML * 9}</article>",
        f"<article>{ARTICLE_HTML}<div class='forum-comments'>{COMMENT_HTML * 9}</div><div class='related'>{COMMENT_HTML}</article>",
        f"<title>x</title><script>'</p><p>b'</script><![odd]><!-- <p>c --><p hidden>d</p><p><b>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</b>",
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>Flood</h1>{ARTICLE_HTML}</article><section class='comments'><h1>Your views</h1>{COMMENT_HTML * 9}</section>",
        f"<article><h1>Flood</h1>{ARTICLE_HTML}<section class='comments'><h1>Your views</h1>{COMMENT_HTML}</section></article>",
        f"<div class='story-and-comments'><h1>Flood</h1>{ARTICLE_HTML}<div class='comments'>{COMMENT_HTML * 9}</div></div>",
        f"<main><header><h1>Flood</h1></header><div class='entry'>{ARTICLE_HTML}</div></main>",
        f"<main><p>Flood</p><div class='entry'>{ARTICLE_HTML}</div></main>",
    ],
)
def test_keeps_title_and_drops_comment_sections_even_with_headings(page):
    assert main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_short_sibling_of_long_section():
    page = f"<section><h2>News</h2><div>{ARTICLE_HTML * 9}</div></section><section><h2>Notes</h2><p>None.</p></section>"
    assert main_text(page).split("\n") == [
        "News",
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 9,
        "Notes",
        "None.",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "side-effects",
        "related-work",
        "discussion",
        "social-media-tips",
        "public-comments",
    ],
)
def test_topic_ids_are_not_mistaken_for_boilerplate(name):
    in_article = f"<article><p>{FIRST_PARAGRAPH}</p><section id='{name}'><h2>More</h2><p>{SECOND_PARAGRAPH}</p></section></article>"
    under_site_heading = f"<header><h1>Daily News</h1></header><article id='{name}'>{ARTICLE_HTML}</article>"
    assert (
        main_text(in_article) == f"{FIRST_PARAGRAPH}\nMore\n{SECOND_PARAGRAPH}"
        and main_text(under_site_heading) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_content_score_takes_precedence_over_class_name():
    def extract_promo_lines(text):
        return main_text(
            f"<article>{ARTICLE_HTML}<div class='shop-promo'>{text}</div></article>"
        ).split("\n")[2:]

    assert extract_promo_lines("Buy now") == [] and extract_promo_lines(
        FIRST_PARAGRAPH * 8
    ) == [FIRST_PARAGRAPH * 8]


def test_keeps_inline_text_and_links_in_tables_and_lists():
    page = f"""<article>{ARTICLE_HTML}<p>Read the <a class="popup" href="/">full report</a> before
        <pre>x = 1 <span class="comment"># one</span></pre><table><tr><td>Map<td><a href="/">Download it</a></table>
        <ul><li>{FIRST_PARAGRAPH}<li><a href="/">Source</a></ul>"""
    expected = [
        "Read the full report before",
        "x = 1 # one",
        "Map",
        "Download it",
        FIRST_PARAGRAPH,
        "Source",
    ]
    assert main_text(page).split("\n")[2:] == expected


def test_decodes_character_references_of_any_length():
    page = f"<p title='&#{'7' * 5000};'>a &#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};"
    assert main_text(page) == "a \ufffd A \ufffd"


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(1, 90), st.integers(0, 4), st.integers(0, 9)),
            min_size=1,
        ),
        min_size=1,
    )
)
def test_selected_container_matches_reference_scorer(containers):
    """Each paragraph is a tuple of word, comma and link word counts. Deep nesting keeps container scores separate."""
    page, candidates = "", []
    for paragraphs in containers:
        parts = [
            ("word " * n_words + "so, " * n_commas, " ".join(["link"] * n_link_words))
            for n_words, n_commas, n_link_words in paragraphs
        ]
        texts = [(plain_text + link_text).strip() for plain_text, link_text in parts]
        content_score = sum(
            1 + text.count(",") + min(len(text) / 100, 3) for text in texts
        )
        candidates.append(
            (
                content_score
                * (
                    1
                    - sum(len(link_text) for _, link_text in parts)
                    / len("".join(texts))
                ),
                texts,
            )
        )
        page += (
            "<div>" * 4
            + "".join(
                f"<p>{plain_text}<a href=x>{link_text}</a>"
                for plain_text, link_text in parts
            )
            + "</div>" * 4
        )
    assert main_text(page).split("\n") in [
        texts for score, texts in candidates if score > max(candidates)[0] - 1e-9
    ]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(f"<div><a href='/'>Home</a></div><footer>{COMMENT_HTML}</footer>")
        == ""
    )


def test_preserves_block_order_and_strips_inline_markup():
    page = """<article><header><h1> Tea &amp;\n caf&eacute;s </h1></header><p>Un<i>believ</i>able, <a href="/">see</a>
        &lt;b&gt; &#x1F600;</p><ul><li>one<li>two</ul><blockquote>No.</blockquote>Last words</article>"""
    assert (
        main_text(page)
        == "Tea & cafés\nUnbelievable, see <b> 😀\none\ntwo\nNo.\nLast words"
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> </a> <li> <td> <h1> </h2> <nav> <svg> <![ < & x".split(
                " "
            )
        )
    )
)
def test_parses_malformed_html(fragments):
    assert all(
        line == line.strip() != ""
        for line in main_text("".join(fragments)).splitlines()
    )


def test_preserves_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = ARTICLE_HTML * 10_000
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, None, ""),
        (2, "b", "😀"),
        (3, "c", nested_html),
        (4, "d", long_html),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).selectExpr("*", "1 AS text")
    result = extract_main_text(pages_df).collect()
    assert [tuple(row) for row in result[:5]] == [(1, "a", "", 0)] * 2 + [
        (None, None, "", 0),
        (2, "b", "😀", 1),
        (3, "c", "deep", 4),
    ]
    assert result[5].text.split("\n") == [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    result = collect_by_id(queries.main_texts(spark, sample_dir), "text", key="page_id")
    for page_id, page in collect_by_id(
        read_table(spark, sample_dir, "pages"), "html", key="page_id"
    ).items():
        blocks = re.split(
            "</?(?:h1|p|br)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(re.sub("</?b>", "", block)).split())
            for block in blocks
        )
        assert result[page_id] == "\n".join(filter(None, lines))
