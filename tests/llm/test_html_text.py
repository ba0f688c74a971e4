"""Article texts of made-up pages with several templates."""

from quarry.llm import html_text
from quarry.llm.html_text import blocks, extract_text

SCHEMA = "page_id long, url string, html string, text string, host int, main string"


def page(i, body, wrap="article"):
    """A made-up page around an article."""
    end = wrap.split()[0]
    return (f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var a='</p>'+{i};</script></head>"
            f"<body><header>Site {i}</header><nav><ul><li><a href='/x'>Menu {i}</a></li></ul></nav><!-- ad {i} -->"
            f"<div class='ad'>Buy {i}</div><div id=cookie-notice>We use cookies</div><{wrap}>{body}"
            f"<form>Mail <input></form></{end}><aside>Other {i}</aside>"
            f"<div class=\"comments\"><p>Nice article! {'so nice ' * 50}</p></div><footer>&copy; {i}")


BODIES = [
    ("<h1>Head &amp; more</h1><p>One  <b>bo</b>ld\n line.<p>Two &lt;b&gt;<br>three</p>", "Head & more\nOne bold line.\nTwo <b> three"),
    ("<h1>A</h1><ul><li>x<li>y &eacute;</ul>1 < 2 and 3 > 2", "A\nx\ny é\n1 < 2 and 3 > 2"),
    ("<h1>Only</h1>", "Only"), ("", ""),
    ("<h1>B</h1><div class='share'>Share!</div><table><tr><td>1<td>2</table><p title='a>b'>end", "B\n1\n2\nend"),
    ("<h1>L</h1>" + "<p>word &#39;s</p>" * 20_000, "L" + "\nword 's" * 20_000),
]


def test_articles(spark, monkeypatch):
    monkeypatch.setattr(html_text, "PART_PAGES", 5)
    rows, want = [], {}
    for host, wrap in (("a.com", "article"), ("b.com", "div class='story'"), ("c.com", "main")):
        for i, (body, text) in enumerate(BODIES * 2):
            rows.append((len(rows), f"http://{host}/{i}", page(i, body, wrap), None, 1, "x"))
            want[len(rows) - 1] = text
    for html, text in ((None, ""), ("", ""), ("plain", "plain"), ("<p>cut <b", "cut <b"), ("<!-- open", ""), ("<nav>menu</nav>rest", "rest")):
        rows.append((len(rows), None, html, "", None, None))
        want[len(rows) - 1] = text
    rows.append(rows[0])
    got = extract_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.text, r.n_chars) == (want[r.page_id], len(want[r.page_id])), r.page_id


def texts(spark, bodies, host="a.com", around="<html><body><nav>Menu</nav>{}<footer>f</footer></body></html>"):
    """Texts of made-up pages of one host, in order."""
    rows = [(i, f"http://{host}/{i}", around.format(body), "", 1, "") for i, body in enumerate(bodies)]
    return [r.text for r in sorted(extract_text(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.page_id)]


def test_titles_and_leads_beside_an_inner_body_stay(spark):
    body = "<article><h1>Title {0}</h1><p>Lead {0}</p><div class='body'><p>" + "long text {0} " * 50 + "</p></div></article>"
    for n in (1, 6):
        got = texts(spark, [body.format(i) for i in range(n)])
        assert [t.split("\n")[:2] for t in got] == [[f"Title {i}", f"Lead {i}"] for i in range(n)]
        assert all(t.count("long text") == 50 for t in got)


def test_all_sections_of_a_page_alone_on_its_host_stay(spark):
    got = texts(spark, ["<section id=one><p>short</p></section><section id=two><p>" + "long " * 100 + "</p></section>"])
    assert got == ["short\n" + "long " * 99 + "long"]


def test_text_that_all_pages_share_around_the_article_goes(spark):
    got = texts(spark, [f"<div class=top>Welcome!</div><div class=story><p>Story {i}</p></div>" for i in range(5)])
    assert got == [f"Story {i}" for i in range(5)]


def test_names_that_tell_a_topic_keep_their_text(spark):
    got = texts(spark, [
        "<article><h2 id='related-work'>Related work</h2><section id='search-algorithms'><p>Trees</p></section>"
        "<div class='market-share-analysis'>Shares</div><div class='comment-list'>Nice!</div><p class='notice'>Cookies!<p>More"
        "<ul><li class='ad'>Buy<li>point</ul></article>"])
    assert got == ["Related work\nTrees\nShares\nMore\npoint"]


def test_missing_end_tags():
    found = [t for t, _, _ in blocks("<body><div class=menu><ul><li>a<li>b</div>text<td>cell<td>other</body>") if t]
    assert found == ["text", "cell", "other"]


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []
