"""Main text of pages: reader comments, hidden parts and broken markup.  All pages are made up for these tests."""

import time

import pytest

from marketlens.llm import extraction

STORY = "A short sentence of the article stands here. " * 6
REPLY = "A much longer reply of some reader follows, and it goes on and on for quite a while. " * 6


def text(html):
    return " ".join(block for _, block, _ in extraction.page_blocks(html))


@pytest.mark.parametrize("label", ["class=comments", "class='comment-thread'", 'id="user-comments"', "class=replies", "class='x ad'",
                                   "class=gdpr", "class=alert", "class=cookie-notice", "hidden", 'style="color:red; display: none"'])
@pytest.mark.parametrize("page", ["<article><h1>Title</h1><p>{story}</p><section {label}><p>{reply}</p></section></article>",
                                  "<article><h1>Title</h1><p>{story}</p></article><section {label}><p>{reply}</p></section>",
                                  "<div><h1>Title</h1><p>{story}</p></div><div {label}><div><p>{reply}</p></div></div>"])
def test_no_comments_notices_or_hidden_parts(page, label):
    assert text(f"<body>{page.format(story=STORY, reply=REPLY, label=label)}</body>") == f"Title {STORY.strip()}"


@pytest.mark.parametrize("page", ["<div class=related-sidebar><article><p>{0}</p></article></div>",
                                  "<div class=widget><h1>{0}</h1></div><div class=widget>More</div>",
                                  "<div class='content has-sidebar'>{0}</div>", "<article><p id=comments>{0}</p></article>"])
def test_labels_around_the_article_do_not_lose_it(page):
    assert text(f"<body>{page.format(STORY)}</body>") == STORY.strip()


@pytest.mark.parametrize("part", ['<', '<a ', '<a "', "<a b='", '<a href="x>', "<!", "<div>x", "<p>x", "&#x", "</div>"])
def test_broken_markup_takes_linear_time(part):
    start = time.perf_counter()
    extraction.page_blocks(part * (1_000_000 // len(part)) + '"')
    assert time.perf_counter() - start < 10  # quadratic time would take hours


def test_odd_rows_and_empty_table(spark):
    rows = [(1, "http://a.example/1", f"<article>{STORY}</article>", "x"), (2, None, "<p>one<p>two", "x"), (3, "", None, "x"),
            (3, "", None, "x"), (None, "http://a.example/2", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extraction.extract_main_text(pages).collect()
    assert sorted(r.text for r in got) == ["", "", "", STORY.strip(), "one two"]
    assert extraction.extract_main_text(pages.limit(0)).count() == 0
