"""Tests for main text extraction across HTML layouts. All pages and their comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from selvedge.llm.extraction import main_text, with_main_text
from tests.helpers import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    generate_text,
    with_clashing_columns,
)

BLOCKS = ["A title", generate_text(1, 60), "Yes.", generate_text(2, 80), "The end."]
ARTICLE = "<h1>A title</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)
HEAD = '<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>let a = "<p>x</p>";</script></head>'


@pytest.mark.parametrize(
    "body",
    [
        f"<header>Site</header><nav>{LINKS}</nav><article>{ARTICLE}</article><footer>{generate_text(3, 200)}</footer>",
        f'<div class="x1">{LINKS}</div><div class="x2">{ARTICLE}</div><div class="x3"><b>©</b> <i>Site</i></div>',
        f'<div><div class="a">{ARTICLE}</div><div class="b">'
        + f"<div><b>Al</b><p>{generate_text(4, 15)}</p></div>" * 4,
        f'<div id="cookieBanner">{generate_text(5, 40)}</div><div class="has-sidebar">{ARTICLE}<aside>{generate_text(6, 300)}</aside>',
        f'<article>{ARTICLE}{LINKS}<form>Name <input></form><div class="comment-list"><p>{generate_text(7, 500)}</div>',
        f"<form><main>{ARTICLE}<p hidden>Unseen</p><div style='display: none'><p>Unseen</p></div></main></form>",
        f"<table><tr><td class=l>{LINKS}<td class=r>{ARTICLE}</table>",
        f"<article>{ARTICLE}</article><section><article><p>{generate_text(8, 400)}</article></section>",
        f'<div class="a">{ARTICLE}</div><div class="b"><p>{generate_text(9, 400)}</div>',
        f'{LINKS}<div class="a">'
        + ARTICLE.replace("</h1>", '</h1></div><div class="b">')
        + f"</div>{LINKS}",
        f"{LINKS}{ARTICLE}{LINKS}<div><span><i></i></span><span>Top</span></div>",
        f'<header><h1>Site</h1></header><div class="sidebar-right">{ARTICLE}<div class="sidebar">{generate_text(6, 300)}</div>',
        f'<article class="post comments-open">{ARTICLE}</article><div id="comments"><p>{generate_text(7, 500)}</div>',
        f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div><footer>{generate_text(3, 200)}</footer></form>",
    ],
)
def test_extracts_article_without_boilerplate(body):
    assert main_text(f"{HEAD}<body>{body}").split("\n") == BLOCKS


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<article><header><h1> R&amp;D\n&#x41;</h1></header>"
    page += "<p><b>One <a href=x>t</a>wo\t3<br><p>&lt;p&gt; &copy<!-- c -->"
    assert main_text(page) == "R&D A\nOne two 3\n<p> ©"


def test_ignores_masthead_when_article_is_missing():
    assert (
        main_text(
            f'<div class="masthead"><h1>Site</h1><p>News of the day</div><nav>{LINKS}</nav>'
        )
        == ""
    )


def test_extraction_continues_after_inline_ad():
    first = generate_text(1, 50)
    second = generate_text(2, 30)
    page = f'<div class="part"><p>{first}</div><div class="ad">Buy now</div><div class="part"><p>{second}</div>'
    assert main_text(page) == f"{first}\n{second}"


@pytest.mark.parametrize("body_words", [30, 200, 600])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class=head>{head}</div><div class=body>{body}{rest}</div>",
        "<div class=head>{head}</div><div class=body>{body}</div><section><div>{rest}</div></section>",
        "<div class=post><div class=head>{head}</div>{body}<div class=more>{rest}</div></div>",
        "<div class=head>{head}</div><aside>{links}</aside><div>{body}</div><p class=ad>Buy<div class=z>{rest}</div>",
        "<div class=head>{head}</div><div class=toc>{links}</div><div class=body>{body}{rest}</div>",
        "<div class=head>{head}</div><article>{body}{rest}</article>",
    ],
)
def test_extracts_full_article_across_different_containers(layout, body_words):
    lead = generate_text(1, 45)
    body = generate_text(2, body_words)
    rest = generate_text(3, 20)
    parts = {
        "head": f"<h1>Title</h1><p>{lead}</p>",
        "body": f"<p>{body}</p>",
        "rest": f"<h2>More</h2><p>{rest}<p>Bye",
    }
    page = f"{LINKS}{layout.format(links=LINKS, **parts)}{LINKS}<div class=about><p>{generate_text(4, 25)}</div>"
    assert main_text(page).split("\n") == ["Title", lead, body, "More", rest, "Bye"]


@pytest.mark.parametrize(
    "leads",
    [[generate_text(1, 45)], [generate_text(1, 15), generate_text(2, 30), "By Al."]],
)
def test_extracts_both_lead_paragraphs_and_body(leads):
    body = generate_text(3, 190)
    page = f"<div class=head><h1>Title</h1><p>{'<p>'.join(leads)}</div><div class=body><p>{body}</div>"
    assert main_text(page).split("\n") == ["Title", *leads, body]


def test_extraction_stops_at_menu_after_single_paragraph_article():
    page = f"<div class=a><h1>Title</h1><p>{generate_text(1, 60)}</div>{LINKS}<div class=b><p>{generate_text(2, 25)}</div>"
    assert main_text(page) == f"Title\n{generate_text(1, 60)}"


def test_excludes_unmarked_comments_after_article():
    lead = generate_text(1, 45)
    body = generate_text(2, 200)
    comments = "".join(
        f"<div><b>Al</b><p>{generate_text(seed, 20)}</p></div>" for seed in range(3)
    )
    page = f"<div class=head><h1>Title</h1><p>{lead}</div><div class=body><p>{body}</div><div class=b>{comments}</div>"
    assert main_text(page).split("\n") == ["Title", lead, body]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"< > </ <! <![ p div = ' &#".split(), "a href", "9" * 5000, " x "]
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(3000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS}</nav>", ""),
        (None, "bare text", "bare text"),
    ]
    cases += [
        (4, "<div>" * 5000 + "<p>".join(["", *paragraphs]), "\n".join(paragraphs)),
        *[(5, "<p>a", "a")] * 2,
    ]
    pages_df = spark.createDataFrame(
        [case[:2] for case in cases], "page_id long, html string"
    )
    extracted_df = with_main_text(with_clashing_columns(pages_df, "text"))
    assert collect_sorted_rows(extracted_df, "page_id", "text") == normalize_rows(
        (page_id, text) for page_id, _, text in cases
    )
    assert_input_columns_preserved(extracted_df)
    assert with_main_text(pages_df.limit(0)).isEmpty()
