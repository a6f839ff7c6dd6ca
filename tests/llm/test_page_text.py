"""Page texts are whole whatever names and sizes their elements have."""

import pytest

from cabflow.llm.html_text import main_text

LINE = "A paragraph of some length, as they stand in articles. "


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><p>{}</p></div>",
        "<div class='no-sidebar'><article><p>{}</p></article></div>",
        "<article class='post has-comments'><p>{}</p></article>",
        "<div id='sidebar'><div><article class='widget'><p>{}</p></article></div></div>",
        "<div class='banner'><main class='menu'><p>{}</p></main></div>",
    ],
)
def test_names_do_not_hide_the_article(page):
    rest = "<div class='Site_Footer'>End</div><aside><article>Side</article></aside>"
    assert main_text("<body>" + page.format(LINE) + rest) == LINE.strip()


def test_comments_within_an_article_stay_out():
    page = f"<article><p>{LINE}</p><div id='comments'><article class='comment'><p>Nice</p></article></div></article>"
    assert main_text(page) == LINE.strip()


@pytest.mark.parametrize("tag", ["div", "section"])
def test_a_long_paragraph_does_not_hide_the_others(tag):
    texts = [f"{i} {LINE * 5}".strip() for i in range(30)]
    texts[10:10] = [(LINE * 360).strip(), "Yes."]
    menu = "<div><ul>" + "<li><a href='/'>Home</a></li>" * 40 + "</ul></div>"
    page = f"<body>{menu}" + "".join(f"<{tag}><p>{x}</p></{tag}>" for x in texts) + menu
    assert main_text(page).split("\n") == texts


@pytest.mark.parametrize("name", ["sidebar-left", "gdpr-message", "commentlist", "ad-300x250", "comments-list", "top_nav"])
def test_parts_of_names_hide_what_is_no_article(name):
    aside = f"<div class='{name}'><p>{LINE * 3}</p></div>"
    assert main_text(f"<body>{aside}<article><p>{LINE}</p>{aside}</article>{aside}") == LINE.strip()
    assert main_text(f"<body>{aside}<div><p>{LINE}</p></div>") == LINE.strip()


def test_all_articles_of_a_page_stay():
    page = f"<div><p>{LINE * 9}</p></div><article><p>{LINE * 20}</p></article><article><p>Short.</p></article>"
    assert main_text(page) == f"{(LINE * 20).strip()}\nShort."


@pytest.mark.parametrize("odd", ["<![foo bar]>", "<![if !IE]>", "<![CDATA[x]]>", "<!doctype", "<!-", "<![", "&#xZZ;", "</", "<p <b"])
def test_malformed_markup_is_read(odd):
    assert main_text(f"<article><p>Before</p><p>{LINE}</p></article>{odd}").startswith("Before")
    assert "After" in main_text(f"<p>Before</p><![foo bar]>After")
