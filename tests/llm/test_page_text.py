"""Main text of pages made up here, with markup that is easy to misread."""

import time

import pytest

from sessionflow.llm import html_text
from sessionflow.llm.html_text import main_text

TEXT = " ".join(["Words of the article go on and on here."] * 5)
BODY = f"<p>{TEXT}</p>"


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "share-enabled", "post comments-open"])
def test_names_that_only_mention_boilerplate_keep_their_text(name):
    assert main_text(f'<body class="{name}"><div class="{name}">{BODY}</div></body>') == TEXT
    assert main_text(f'<article class="{name}">{BODY}</article>') == TEXT


@pytest.mark.parametrize(
    "page",
    [
        '<article>{0}<section id="comments"><article class="c1">{0}Nice!</article></section></article>',
        '<article>{0}</article><article class="comment">{0}</article>',
        '<article>{0}</article><section class="comments-area"><article>{0}</article></section>',
        '<div class="left-sidebar wide">{0}</div><div>{0}</div><footer>{0}</footer>',
        "<nav><ul><li>Home</ul><article>{0}</article>",
        "<header>{0}</header><main><header></header>{0}<aside>{0}</aside></main>",
    ],
)
def test_comments_and_sidebars_go_wherever_they_stand(page):
    assert main_text(page.format(BODY)) == TEXT


def test_windows_find_where_unmarked_text_begins(monkeypatch):
    page = f"<div>Home</div><div>Log in</div><form>x</form><form>x</form><form>x</form>{BODY}<p>Yes.</p>"
    assert main_text(page) == f"{TEXT}\n\nYes."
    monkeypatch.setattr(html_text, "SURGE", 1)
    assert main_text(page) == f"Home\n\nLog in\n\n{TEXT}\n\nYes."


@pytest.mark.parametrize("part", ["<a ", "<a '", "<! ", "<!-- ", "<div>", "<a class=", "<script>", "</p>", '<a href="x>'])
def test_broken_pages_are_read_in_linear_time(part):
    start = time.process_time()
    main_text(part * (500_000 // len(part)))
    assert time.process_time() - start < 5
