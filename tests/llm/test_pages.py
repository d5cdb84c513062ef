"""Articles read out of pages made up for the test, in several layouts, with broken markup and without any article."""

from __future__ import annotations

import pytest

from corpflow.llm.pages import extract_text, main_text

ARTICLE = ["A plain heading", "The first paragraph, which is long enough to read; it has stops, commas and an end.",
           "Short one.", "The second long paragraph follows here, with 3 < 4 & 5 > 2, and it ends as the first did.",
           "One item of a list", "Another item, longer than the first one, with a comma."]
HEAD = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='</p><p>no';</script></head><body>"
MENU = "".join(f'<li><a href="/{k}">Menu entry {k}</a></li>' for k in range(9))
BODY = (f"<h1>{ARTICLE[0]}</h1><p>The first <b>paragraph</b>,\n which is&nbsp;long enough to <a href=x>read</a>; it has stops, "
        f"commas and an end.</p><!-- <p>no</p> --><p>{ARTICLE[2]}<p>The second long paragraph follows here, with 3 &lt; 4 &amp; 5 "
        f"&gt; 2,<br>and it ends as the first did.</p><ul><li>{ARTICLE[4]}<li>{ARTICLE[5]}</ul>")
COMMENTS = "<p>I read this article twice, and I can only say: well done, all of you.</p><p>So did I, friend, so did I.</p>"

PAGES = {
    "marked": f'{HEAD}<header><p>Site, the best.</p></header><nav><ul>{MENU}</ul></nav><article>{BODY}</article>'
              f'<aside><p>Read also this, and that.</p></aside><footer>&copy; Us, all rights.</footer></body></html>',
    "named": f'{HEAD}<div class="top-menu"><ul>{MENU}</ul></div><div id="cookieNotice"><p>We use cookies, and so on, as you know.</p>'
             f'</div><div class="post-content">{BODY}</div><section class="comments">{COMMENTS}</section>'
             '<div class="ad">Buy now, pay later, never regret it.</div><form><p>Write to us, please.</p><input name=a></form>',
    "unnamed": f'{HEAD}<table><tr><td><ul>{MENU}</ul><td><div>{BODY}</div></table><div><a href=a>About</a> <a href=b>Contact</a></div>',
    "unclosed": f'{HEAD}<nav>{MENU}</nav><main><header><h1>{ARTICLE[0]}</h1></header>{BODY.partition("</h1>")[2]}<div hidden>no, no.</div>',
}

FIRST, SECOND = BODY.split("<p>The second")
PAGES |= {
    "split": f'{HEAD}<nav><ul>{MENU}</ul></nav><article>{FIRST}</article><div class="ad">Buy now.</div><article><p>The second{SECOND}'
             '</article><footer>Us, all rights.</footer>',
    "lead apart": f'{HEAD}<div><ul>{MENU}</ul></div><div><h1>{ARTICLE[0]}</h1></div><div><p>{ARTICLE[1]}</p></div>'
                  f'<div><p>{ARTICLE[2]}<p>The second{SECOND}</div><div><a href=a>About</a> <a href=b>Contact</a></div>',
}
MISLEADING = ["has-sidebar", "comments-open", "no-ads", "social-history", "widget", "page search"]
PAGES |= {f"wrapped in {name}": f'{HEAD}<div class="{name}"><nav><ul>{MENU}</ul></nav><div>{BODY}</div><div class="sidebar-left"><p>Read also '
                                f'this, and that.</p></div><div id="readerComments">{COMMENTS}</div></div>' for name in MISLEADING[:4]}
PAGES |= {f"around an article: {name}": f'{HEAD}<div class="{name}"><article>{BODY}</article></div>' for name in MISLEADING}
PAGES |= {
    "form around all": f'{HEAD}<form action="/"><ul>{MENU}</ul><div>{BODY}</div><input name=state></form>',
    "comments by heading": f'{HEAD}<div>{BODY}<h3>2 Comments</h3>{COMMENTS}</div>',
}


@pytest.mark.parametrize("name", PAGES)
def test_article_alone(name):
    assert main_text(PAGES[name]).split("\n\n") == ARTICLE


def test_pages_without_article():
    assert [main_text(x) for x in (None, "", "   ", "<html><body><nav>Menu</nav></body></html>", "<script>x")] == [""] * 5
    assert main_text("just text, no tags &copy") == "just text, no tags ©"
    assert main_text("<div><a href=a>One link</a></div><div><a href=b>Another</a></div>") == "One link\n\nAnother"
    assert main_text("<p>a <b") == "a <b" and main_text("<" * 3000 + "p>") .startswith("<")


def test_rows_keep_their_columns(spark):
    rows = [(1, "u", PAGES["marked"], "old"), (1, "u", None, None), (None, None, "<p>" + "Long text, it is. " * 60_000, "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, page string, html string, text string"))
    assert got.columns == ["page_id", "page", "text"]
    assert sorted(len(r.text) for r in got.collect()) == [0, len("\n\n".join(ARTICLE)), 18 * 60_000 - 1]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
