"""Headings and sections of an article stay, whatever their ids say; real asides stay out. All pages are made up."""

from __future__ import annotations

import pytest

from casewait.llm.html_text import main_text

PROSE = "This paragraph of the article runs on for a while, so that it reads like prose and not like a label. " * 3
REST = f"<p>{PROSE}</p><p>{PROSE}</p>"


def _lines(article: str, around: str = "") -> list[str]:
    return main_text(f"<body><nav>Home</nav>{around}<article><h1>Title</h1>{article}</article></body>", []).split("\n\n")


def test_a_heading_keeps_its_place_whatever_its_id():
    assert _lines(f'{REST}<h2 id="search">Search</h2><p>How to look things up.</p>')[-2:] == ["Search", "How to look things up."]


@pytest.mark.parametrize("name", ["related-work", "comments-in-python", "share", "footer-notes"])
def test_sections_named_after_their_heading_stay(name):
    found = _lines(f'{REST}<section id="{name}"><h2>Part</h2><p>Its own text.</p></section>')
    assert found[-2:] == ["Part", "Its own text."]


def test_a_common_class_hides_only_what_is_no_prose():
    kept = _lines(f'{REST}<div class="notice"><p>{PROSE}</p></div>')
    assert len(kept) == 4
    assert _lines(f'{REST}<div class="related"><a href="/a">Another page</a></div><div class="share">Tell others</div>') == kept[:3]


def test_reader_comments_stay_out():
    comment = f'<ol class="commentlist"><li class="comment"><p>{PROSE}</p></li><li class="comment"><p>Nice.</p></li></ol>'
    assert len(_lines(f'{REST}<section id="comments" class="comments-area"><h2>2 replies</h2>{comment}</section>')) == 3
    assert len(_lines(REST, f'<div id="comments"><p>{PROSE}</p></div>')) == 3
