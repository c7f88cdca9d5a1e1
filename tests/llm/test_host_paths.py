"""Main text of pages made up for the tests."""

from shopmetrics.llm import host_paths

FRAME = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var t="</p><article>x";</script></head>
<body><nav><ul><li><a href="/x">Menu</a><li><a>More</a></ul></nav><div class="ad">Buy now, buy more.</div>{}<footer>&copy; host</footer>"""


def page(body):
    return FRAME.format(body)


def test_blocks_of_an_article():
    body = """<!-- <p>old</p> --><article class="post post-17"><h1>A  &amp; B</h1><p>One<b>two</b>
      three.<br>four<p>Five &lt;six&gt; 1 < 2 &am<ul><li>a<li>b</ul><form>Name <input></form><div class='share-box'>Share</div>
      <table><tr><td>c<td>d</table><div title="a > b">last</div><section class="comments"><p>Nice!</section></article>"""
    assert host_paths.main_text(page(body), None) == "A & B\nOnetwo three. four\nFive <six> 1 < 2 &am\na\nb\nc\nd\nlast"


def test_odd_markup():
    for html, text in (("", ""), ("plain  text", "plain text"), ("<p>a</b></div>b<script>", "ab"), ("<article></article>", ""),
                       ("<p>x<!-- open", "x"), ("<div class=>a</div", "a"), ("<div><p>a</p><div hidden>b</div></div>", "a"), ("a <a href='", "a <a href='")):
        assert host_paths.main_text(html, None) == text
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    assert host_paths.main_text(deep, None) == "x"


def test_pages_of_a_host_agree(spark):
    article = '<div class="text-{}"><p>{}</p></div><div class="answers"><p>{}</p></div>'
    html = [page(article.format(i, "Long enough to win. " * 9, "Yes.")) for i in range(30)]
    html += [page(article.format(99, "Short.", "An answer that is far longer than the article. " * 9)), page(article.format(98, "", "Only this.")), None, ""]
    rows = [(i, f"https://Me@WWW.site.example:80/{i}", h, "clash", "clash") for i, h in enumerate(html)]
    rows += [(50, None, html[30], "clash", "clash"), (51, "https://other.example", html[30], "clash", "clash"), (None, "x", html[0], "", "")]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string, host string").repartition(3)
    made = [(r.page_id, r.text, r.n_chars) for r in host_paths.main_texts(pages).collect()]
    assert len(made) == len(rows) + 1 and all(n == len(text) for _, text, n in made)
    texts = {i: text for i, text, _ in made}
    assert texts[0] == texts[None] == ("Long enough to win. " * 9).strip() and texts[30] == "Short."
    assert texts[31] == texts[32] == texts[33] == "" and texts[50] == texts[51] != "Short."
    assert host_paths.main_texts(pages.where("false")).count() == 0
