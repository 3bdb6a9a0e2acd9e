"""Article text of made-up pages: whole articles come out, whatever their wrappers are called, and nothing else does."""

from __future__ import annotations

import random
import time

import pytest

from ordertally.llm import main_text

random.seed(17)
TEXTS = [f"Paragraph {k} tells at some length what tea is good for, & why it matters." for k in range(5)]
PARTS = "<h1>Tea</h1>" + "".join(f"<p>{t.replace('&', '&amp;')}</p>" for t in TEXTS)
WHOLE = "\n".join(["Tea", *TEXTS])
COMMENT = "<div class='comment'><p>A reader's comment that goes on and on, longer than anything in the article itself.</p></div>"


@pytest.mark.parametrize("page", [
    f"<div class='content with-sidebar'>{PARTS}</div><div class='sidebar'>More <a href=1>links</a> here</div>",
    f"<div id='page' class='no-sidebar'><div class='header'>Shop</div><div>{PARTS}</div><div class='ad'>Buy this now, it is cheap.</div></div>",
    f"<article><header class='entry-header'><h1>Tea</h1></header>{PARTS[12:]}<div class='share'><a href=1>Share</a></div></article>",
    f"<div>{PARTS}</div><div id='comments'>{COMMENT * 15}</div>",
    f"<main class='comments-open'>{PARTS}<section class='replies'>{COMMENT * 15}</section></main>",
])
def test_names_remove_other_parts_but_never_the_article(page):
    assert main_text.main_text(f"<html><body>{page}</body></html>") == WHOLE


def test_density_finds_articles_without_any_names():
    links = "".join(f"<li><a href='{k}'>topic {k}</a></li>" for k in range(40))
    page = f"<body><div><ul>{links}</ul></div><div><div>{PARTS[12:]}</div></div><div><ul>{links}</ul></div></body>"
    assert main_text.main_text(page) == "\n".join(TEXTS)


def test_random_articles_come_back_whole():
    for _ in range(100):
        texts = [" ".join(random.choices(["tea", "größe", "a<b", "&", '"mug"', "日本"], k=random.randint(12, 40))) for _ in range(random.randint(2, 9))]
        blocks = "\n ".join(
            f"<{tag}>{text.replace('&', '&amp;').replace('<', '&#60;').replace(' ', random.choice([' ', '  ', chr(10), '<br>']), 1)}</{tag}>"
            for text in texts for tag in [random.choice(["p", "div", "blockquote", "li"])])
        assert main_text.main_text(f"<nav>Home</nav><article>{blocks}</article><footer>Imprint</footer>") == "\n".join(texts)


@pytest.mark.parametrize("part", ["<b>x", "<a href=\">x", "<a ", "<!", "</b>", "<li><b>", "<p><b><div>", "<header>"])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    main_text.main_text(part * 50_000)
    assert time.process_time() - start < 20


def test_pages_keep_their_rows(spark):
    names = "page_id long, url string, html string, text string"
    rows = [(1, "u", PARTS, "x"), (1, "u", PARTS, "x"), (2, None, None, None), (3, "v", "", "y")]
    found = main_text.page_texts(spark.createDataFrame(rows, names)).orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in found] == [
        (1, "u", WHOLE, len(WHOLE)), (1, "u", WHOLE, len(WHOLE)), (2, None, "", 0), (3, "v", "", 0)]
    assert main_text.page_texts(spark.createDataFrame([], names)).count() == 0
