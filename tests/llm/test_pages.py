"""Main text of web pages.  The pages are made up for the tests."""

import random

from sensorlake.llm.pages import LONGEST_GROUP, Wrapper, align, extract, page_wrapper

PAGES = "page_id long, url string, html string, host string, wrapper string"


def page(body, comments=""):
    return (
        "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var a='</p>';</script></head><body>"
        "<nav><ul><li><a href='/'>Home</a></li><li>News</li></ul></nav><div class='ad banner'>Buy</div>"
        f"<article>{body}</article>{comments}<form><label>Mail</label></form><aside>More</aside><footer>&copy; us</footer></body></html>"
    )


CASES = [
    (page("<h1>A  title</h1><p>One &amp; <b>two</b>\n three<p>Four"), "A title One & two three Four"),
    (page("<p>Only&nbsp;this</p>", "<div class='comments'><p>First!</p></div>"), "Only this"),
    (page("<ul><li>a</li><li>b</li></ul><!-- no --><table><tr><td>1 &lt; 2</td></tr></table>"), "a b 1 < 2"),
    (page("<p>word </p>" * 20_000), " ".join(["word"] * 20_000)),
    ("<body class='no-sidebar has-header-image'><article class='share'><p>Kept</p><p class='ad'>Buy</p><p>too</p></article></body>", "Kept too"),
    ("<p>No article <i>here</i></p><footer>foot</footer>", "No article here"),
    ("plain text", "plain text"), ("", ""), (None, ""), ("<div", "<div"), ("<nav>only a menu</nav>", ""),
]


def test_article_without_its_surroundings(spark):
    rows = [(i, url, html, "own", "kept") for i, (html, _) in enumerate(CASES) for url in ("http://a.test/x", "http://a.test/x", None)]
    found = extract(spark.createDataFrame(rows, PAGES))
    assert found.columns == ["page_id", "url", "html", "host", "wrapper", "text"]
    found = found.collect()
    assert len(found) == len(rows)
    assert {(r["page_id"], r["text"]) for r in found} == {(i, text) for i, (_, text) in enumerate(CASES)}
    assert {(r["host"], r["wrapper"]) for r in found} == {("own", "kept")}


def test_empty_table(spark):
    assert extract(spark.createDataFrame([], PAGES)).count() == 0


def test_article_parts_stay_whatever_their_class(spark):
    body = (
        "<h2 class='menu'>Menu of the day</h2><p class='share-price'>12</p><div class='related-work'>Others</div><figure class='banner'>Fig</figure>"
        "<p>Soup <span class='ad'>Buy <span>now</span></span>and<br>bread</p><div class='comment-list'><p>First!</p></div><ul class='replies'><li>Me too</li></ul>"
    )
    found = extract(spark.createDataFrame([(1, "http://a.test", page(body), "", "")], PAGES)).first()["text"]
    assert found == "Menu of the day 12 Others Fig Soup and bread"


def test_a_host_s_template_is_no_text(spark):
    # Pages without an article element: only repetition tells the notice and the links from the text.
    notice, links = "<div>We value your privacy.</div>", "<ul><li>Rivers</li><li>Lakes</li></ul>"
    own = [f"Text number {i} of the site" for i in range(12)]
    rows = [(i, "http://a.test/", f"<body>{notice if i % 3 else ''}{links}<div>{text}</div><p>Shared by two {i // 2}</p></body>", "", "") for i, text in enumerate(own)]
    # The same page at many addresses is no template, nor is a lone page of another host.
    rows += [(20, f"http://b.test/{i}", f"<body>{notice}</body>", "", "") for i in range(9)]
    found = {(r["page_id"], r["text"]) for r in extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {(i, f"{text} Shared by two {i // 2}") for i, text in enumerate(own)} | {(20, "We value your privacy.")}


def test_wrappers_fit_the_pages_they_come_from():
    a, b = page_wrapper("<div>x</div><p>1<p>2<p>3"), page_wrapper("<div>x</div><hr><p>1<p>2")
    assert str(a) == "div #div /div (p #)+"
    both = align(a, b)
    assert str(both) == "div #div /div hr? (p #)+"
    assert sorted(both.parts[1].texts.values()) == [2] and sorted(both.parts[4].texts.values()) == [1, 2, 2]
    assert Wrapper.loads(both.dumps()) == both


def test_wrappers_of_different_pages_stay_short():
    rng = random.Random(3)
    wrapper = page_wrapper("<p>x")
    for _ in range(300):
        wrapper = align(wrapper, page_wrapper("".join(f"<{rng.choice(['p', 'h1', 'h2', 'ul', 'li', 'div'])}>x" for _ in range(30))))
    required = sum(p.pages == wrapper.pages for p in wrapper.parts)
    assert len(wrapper.parts) <= (required + 1) * (LONGEST_GROUP + 1)
