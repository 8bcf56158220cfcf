"""Main text of invented pages: the whole article, and nothing around it."""

from __future__ import annotations

import pytest

from florum.llm import page_text


def texts(spark, pages: list[str | None], url: str | None = "https://example.org/a") -> list[str]:
    rows = spark.createDataFrame([(i, url, page, "own") for i, page in enumerate(pages)], "id int, url string, html string, host string")
    return [r.text for r in page_text.extract_main_text(rows).orderBy("id").collect()]


def recipe(i: int) -> str:
    return (f"<html><body><nav>Home</nav><div class='topic'>Our recipes</div><article><h2>Ingredients</h2><p>Recipe {i} &amp; more</p>"
            "</article><footer>Legal</footer></body></html>")


@pytest.mark.parametrize("count", [19, 20, 60])
def test_headings_that_all_articles_share_stay(spark, count):
    assert texts(spark, [recipe(i) for i in range(count)]) == [f"Ingredients\n\nRecipe {i} & more" for i in range(count)]


@pytest.mark.parametrize("page,expected", [
    ("<body><form><article><p>One</p><form>Your email</form><p>Two</p></article></form></body>", "One\n\nTwo"),
    ("<body><form><p>All text</p><p>of a page</p></form></body>", "All text\n\nof a page"),
    ("<body><p>Text</p><form><label>Your email</label></form></body>", "Text"),
    ("<article><p>Text</p><div id='comments'><p>First!</p></div></article>", "Text"),
    ("<article><p>Text</p><ol class='comment-list'><li>First!</li></ol><div id=comment-17>Second!</div></article>", "Text"),
    ("<div class='cookie-notice'>We use cookies</div><article><p>Text</p></article>", "Text"),
    ("<article><h2 id='related-work'>Related work</h2><section id='notice-period'><p>A month</p></section></article>",
     "Related work\n\nA month"),
    ("<article><h2 id='comments'>On comments</h2><div class='main-content'>Text</div></article>", "On comments\n\nText"),
    (None, ""), ("", ""), ("no tags  at\nall", "no tags at all"), ("<article>cut <b>off", "cut off")])
def test_forms_notices_and_comments(spark, page, expected):
    assert texts(spark, [page]) == [expected]


def test_pages_without_url_and_no_pages(spark):
    assert texts(spark, [recipe(1)], None) == ["Ingredients\n\nRecipe 1 & more"]
    assert texts(spark, []) == []
