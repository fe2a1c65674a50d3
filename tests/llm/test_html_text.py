from pyspark.sql import functions as F

from cabflow.llm.html_text import main_text, page_texts
from tests.llm.rows import table

PAGES = "page_id bigint, url string, html string"


def texts(spark, pages):
    rows = spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(pages)], PAGES)
    found = {r["page_id"]: r["text"] for r in main_text(rows).collect()}
    return [found[i] for i in range(len(pages))]


def test_whole_table_keeps_the_articles_alone(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in table(sf001, "pages")}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = pages[r["page_id"]]
        article = html[html.index("<article>") : html.index("</article>")]
        for tag in ("<article>", "<b>", "</b>", "<br>", "</p>", "</h1>"):
            article = article.replace(tag, "")
        for name, character in (("quot", '"'), ("#x27", "'"), ("lt", "<"), ("gt", ">"), ("amp", "&")):
            article = article.replace("<p>", "\n").replace("<h1>", "\n").replace(f"&{name};", character)
        blocks = [" ".join(b.split()) for b in article.split("\n")]
        assert r["text"] == "\n".join(b for b in blocks if b)
        assert r["n_chars"] == len(r["text"])


def test_marked_parts_are_told_apart(spark):
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="comments-open">
    <header><p>No</p></header><nav><ul><li>No<li>No</ul>
    <article class="post"><header class="entry-header"><h1>A &lt;title&gt;</h1></header>
    <p>First&nbsp;line<br>goes <b>on</b>, <a href="x>y">here</a>.<p>Second<!-- <p>No</p> -->
    <script>var t = "</p><p>No";</script><table><tr><td>1<td>2</table><form>No<input></form>
    <div class="ad-box">No</div><aside>No</aside><footer>No</footer></article>
    <section id="comments"><article>No</article></section><p>No</p><footer>No</footer></body></html>"""
    assert texts(spark, [("http://a.example/1", html)]) == ["A <title>\nFirst line goes on, here.\nSecond\n1\n2"]


def test_what_a_site_repeats_goes(spark):
    # Made-up pages whose markup says nothing about its purpose.
    def page(i, n):
        body = "".join(f"<p>Paragraph {'abcdefghij'[j]} of page {'xyz'[i % 3] * i}.</p>" for j in range(n))
        return f"<div class=k1>We value your visit.</div><div class=k2>{body}</div><div class=k3><ul><li>Home<li>About us</ul></div>"

    site = [(f"http://one.example/{i}", page(i, 1 + i % 7)) for i in range(40)]
    other = [("http://two.example/", page(1, 2))]
    found = texts(spark, site + other)
    for i, text in enumerate(found[:40]):
        assert text == "\n".join(f"Paragraph {'abcdefghij'[j]} of page {'xyz'[i % 3] * i}." for j in range(1 + i % 7))
    assert found[40].startswith("We value your visit.") and found[40].endswith("About us")


def test_copied_articles_stay(spark):
    html = "<nav>Home</nav><article><p>The same text everywhere.</p></article>"
    assert set(texts(spark, [(f"http://a.example/{i}", html) for i in range(50)])) == {"The same text everywhere."}


def test_odd_rows(spark):
    odd = [None, "", "no markup", "<", "<p", "<!-- open", "a<b", '<p title="open>x', "<script>open", "</p></div>x", "<div>" * 3000 + "deep" + "</p>" * 3000]
    found = texts(spark, [(None, h) for h in odd])
    assert found == ["", "", "no markup", "<", "", "", "a", "", "", "x", "deep"]
    rows = spark.createDataFrame([(i, None, h) for i, h in enumerate(odd)], PAGES)
    rows = rows.withColumns({c: F.lit("extra") for c in ("site", "text", "importance", "importances", "node")})
    assert main_text(rows.union(rows)).count() == 2 * len(odd)
    assert main_text(rows.limit(0)).count() == 0
    assert texts(spark, [("http://a.example", "<article>" + "<p>word</p>" * 100_000)])[0].count("word") == 100_000
