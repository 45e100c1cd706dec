"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postloom.llm.extraction import extract_main_text, main_text
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import generate_prose

ONE, TWO, OTHER = (generate_prose(random.Random(seed), 60) for seed in range(3))
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(4)) + "</ul>"
)
KEYWORDS = " ".join(f"keyword{n}" for n in range(30))
ARTICLE_HTML = (
    f"<h1>Title</h1><p>Lead.</p><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><p>The end.</p>"
)
EXPECTED_TEXT = f"Title\nLead.\n{ONE}\nPart\n{TWO}\nThe end."

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <section id=comments><article><p>{OTHER}</p></article></section></article>
        <article><h2>Teaser</h2><p>{OTHER}</p></article></main><aside>{OTHER}</aside>
        <form><p>{OTHER}</p></form><footer>{OTHER}</footer>""",
    "named": f"""<div class="cookie-notice">{OTHER}</div><div class="layout has-sidebar">
        <div class="x">{ARTICLE_HTML}</div><div id="sideBar"><p>{OTHER}</p></div></div>
        <div class="userComments"><p>{OTHER}</p></div><div class='ad'>{OTHER}</div>""",
    "unnamed": f"""<div><div>{MENU_HTML}<p>Welcome</p></div><div>{ARTICLE_HTML}</div>
        <div><h3>Replies</h3><div><p>{OTHER}</p></div></div><div>© 2020</div></div>""",
    "replies inside": f"""{MENU_HTML}<div>{ARTICLE_HTML}<div><h3>Replies</h3>
        {f"<div><a href=/u>someone</a><p>{OTHER}</p></div>" * 3}</div></div>""",
    "site name as h1": f"""<title>Title - Site</title><div><h1>Site</h1><p>Our motto</p></div>
        <div>{ARTICLE_HTML.replace("h1>", "h2>")}</div><div><h3>About</h3><p>{OTHER}</p></div>""",
    "misleading name": f"""<title>Title</title><div class="sidebar-layout"><div>{ARTICLE_HTML}</div></div>
        <div class="comments">{f"<p>{OTHER}</p>" * 5}</div>""",
    "flat": f"<body>{MENU_HTML}{ARTICLE_HTML}<div>{KEYWORDS}</div><div>Print</div>{MENU_HTML}<div>© 2020</div>",
    "wrapped in a form": f"<form>{MENU_HTML}<article>{ARTICLE_HTML}</article><div>{OTHER}</div></form>",
    "unclosed menu": f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}</article>",
    "own header": f"""<article><header><h1><a href=/>Title</a></h1><p>By someone</p></header>
        {ARTICLE_HTML.removeprefix("<h1>Title</h1>")}<footer>Filed under things</footer></article>""",
    "unclosed link target": f"{MENU_HTML}<article><a name=top>{ARTICLE_HTML}</article>",
    "self-closed link target": f'{MENU_HTML}<article><a id="top"/>{ARTICLE_HTML}</article>',
    "heading links to itself": f"<article>{ARTICLE_HTML.replace('Part', '<a href=#p>Part</a>')}</article>",
    "misleading heading id": f"<article>{ARTICLE_HTML.replace('<h2>', '<h2 id=side-effects>')}</article>",
    "open for comments": f'<article class="post comments-open">{ARTICLE_HTML}</article><p>{OTHER * 9}',
    "comments under a heading": f"<div>{ARTICLE_HTML}<h2>Comments (2)</h2>{f'<p>{OTHER}</p>' * 2}</div>",
    "signed comments": f"""<article>{ARTICLE_HTML}<h3>3 Comments</h3>
        {f"<div><h4>Someone</h4><p>{OTHER}</p></div>" * 3}</article>""",
    "comments in the middle": "<article>"
    + ARTICLE_HTML.replace(
        "<p>The end", f"<div><h3>Comments</h3><p>{OTHER}</p></div><p>The end"
    ),
    "title outside": f"""{MENU_HTML}<h1>Title</h1><div class="entry-content">
        {ARTICLE_HTML.removeprefix("<h1>Title</h1>")}{MENU_HTML}</div><div>{OTHER}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    page = f"{MENU_HTML}<p>Top</p>{MENU_HTML}<p>{ONE}</p><div>Aside</div><p>{TWO}</p><div>Share</div>{MENU_HTML}"
    assert main_text(page) == f"{ONE}\nAside\n{TWO}"


def test_keeps_article_blocks_without_stop_words_and_drops_ads():
    page = f"<article><p>{KEYWORDS}</p><div class=advert>{ONE}</div><p>Ok</p></article>"
    assert main_text(page) == f"{KEYWORDS}\nOk"


def test_keeps_comments_in_highlighted_code():
    page = f"<article><p>{ONE}</p><pre>n = 0 <span class=comment># start counting</span></pre>"
    assert main_text(page) == f"{ONE}\nn = 0 # start counting"


def test_keeps_article_body_after_comment_count_heading():
    page = f"<article><h1>Title</h1><h4><a href=/c>3 comments</a></h4><p>{ONE}</p></article>"
    assert main_text(page) == f"Title\n{ONE}"


def test_strips_markup_and_decodes_entities():
    page = """<title>T<p>x</title><article><p title="a>b"> A&amp;B\n\t<b>&lt;i&gt;</b>s &#233;&nbsp;
        <script>let end = "</p>";</script><style>p{}</style><!-- <p>no</p> -->1 < 2<br>line
        <p hidden>secret<p><b>open<br><br>next <button>Click</button><a href=x>link</a> in text"""
    assert main_text(page) == "A&B <i>s é 1 < 2 line\nopen\nnext link in text"


@pytest.mark.parametrize(
    "unit", [*"<9", "<a ", '<a b="', "<!--", "<div>x", "</b>", "<![x", "&#9"]
)
def test_parses_long_malformed_pages_in_linear_time(unit):
    assert main_text(f"<article><p>{ONE}</p></article>&#1{unit * 30_000}") == ONE


@given(
    st.lists(st.sampled_from([*re.split("(?=<)", LAYOUTS["semantic"]), "<br>", "<"]))
)
def test_arbitrary_tag_sequences_produce_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extract_main_text_handles_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{ONE}</p>' * 4_000}</article>"
    html_pages = [None, "", MENU_HTML, LAYOUTS["flat"], LAYOUTS["flat"], long_page]
    rows = [(page_id, html, "old") for page_id, html in enumerate(html_pages)]
    pages_df = make_df(spark, rows, "page_id long, html string, text string")
    expected = ["", "", "", EXPECTED_TEXT, EXPECTED_TEXT, "\n".join([ONE] * 4_000)]
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(expected)
    )
    assert extract_main_text(pages_df.filter("page_id < 0")).collect() == []
