"""Operators on pages and vectors, against brute force and on odd rows."""

import numpy as np

from trailcast.llm import search, urls, vectors, wrappers

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")]


def test_url_rules(spark):
    cases = {
        "http://a.Example.ORG/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://example.org": ("example.org", "", None, "deny"),
        "http://example.org?/es/": ("example.org", "", None, "deny"),
        "no address": ("", "", None, "deny"), None: ("", "", None, "deny"), "": ("", "", None, "deny"),
        "a://b://org/": ("b:", "//org/", None, "deny"),
    }
    df = spark.createDataFrame([(u, "kept") for u in cases] * 2, "url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = urls.judge(df, rules, default="deny").collect()
    assert len(rows) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in rows)
    assert urls.judge(df.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge(df, rules.limit(0)).collect()} == {"allow"}


def test_top_k_is_exact_with_ties(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers(-3, 4, (300, 6))
    rows[50:200] = rows[50]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(900, None)], "id long, vector array<long>")
    got = sorted(map(tuple, search.top_k(df, df.where("id % 10 = 0"), 5).collect()))
    want = []
    for q in range(0, 300, 10):
        scores = rows @ rows[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert got == want
    assert search.top_k(df.limit(0), df.limit(0), 5).count() == 0
    assert search.top_k(df.where("id < 3"), df.where("id = 0"), 5).count() == 2


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PIECE", 8)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 16))
    v = centers[rng.integers(0, 12, 400)] + rng.normal(size=(400, 16)) * 0.12
    v[10:40] = v[10]
    label = rng.integers(0, 2, 400)
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0),
           (1004, v[0].tolist(), None), (1005, [], 0), (1006, [1.0], 0)]
    rows = [(i, x.tolist(), int(g)) for i, (x, g) in enumerate(zip(v, label))] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.near_vectors(df).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = np.array([got[i].n_links for i in range(400)])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.99 * near.sum()
    assert len({got[i].component_id for i in range(10, 40) if label[i] == label[10]}) == 1
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _, _ in odd)
    assert len(got) == len(rows) and vectors.near_vectors(df.limit(0)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(4)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 4000, 64)))
    b = 0.9 * a + 0.5 * b
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    about, error = vectors.estimates(a, b, vectors.rotation(64, 64))
    off = about - (a * b).sum(1)
    assert abs(off.mean()) < 0.005 and (np.abs(off) <= error).mean() > 0.999


def test_wrapper_alignment():
    assert wrappers.fold(["a", "b", "b", "b", "c"]) == ["a", "b+", "c"]
    assert wrappers.align(["a", "b", "c"], ["a", "b+", "d", "c"]) == ["a", "b+", "d?", "c"]


def test_main_text(spark):
    # an invented site: menu, advert, form and comments around the article
    page = ("<html><head><title>T</title><style>p{}</style><script>var x='</p>';</script></head><body><nav><li>Menu</nav>"
            "<div class=\"ad\">Buy</div><article><h1>Big &amp;  new</h1><p>One <b>two</b><br>three<p>Four&nbsp;five"
            "<form>Mail</form><div id='comments'><p>First!</div></article><footer>&copy; me")
    odd = [None, "", "plain words", "<p>a", "<article>", "<<>>&#x;"]
    df = spark.createDataFrame([("http://a.example/" + str(i), p, "old") for i, p in enumerate([page, page, *odd])],
                               "url string, html string, text string")
    out = {r.url[-1]: r.text for r in wrappers.extract(df).collect()}
    assert out["0"] == out["1"] == "Big & new\n\nOne two three\n\nFour five"
    assert out["2"] == out["3"] == out["6"] == ""
    assert (out["4"], out["5"]) == ("plain words", "a")
    assert wrappers.extract(df.limit(0)).count() == 0
    lone = df.where("html in ('plain words', '<p>a')")
    assert {r.text for r in wrappers.extract(lone).collect()} == {"plain words", "a"}


def test_main_text_of_a_host_with_two_layouts(spark):
    # invented pages: some hold their text in an article element, some in plain ones
    pages = {"1": "<nav>Menu</nav><article><p>One</article><div>More", "2": "<nav>Menu</nav><div><p>Two</div>",
             "3": "<main>Three</main><div>More", "4": "<div>Four</div><footer>End"}
    for host in ("http://b.example/", ""):
        df = spark.createDataFrame([(host + k, p) for k, p in pages.items()], "url string, html string")
        assert {r.url[-1]: r.text for r in wrappers.extract(df).collect()} == {"1": "One", "2": "Two", "3": "Three", "4": "Four"}


def test_texts_that_pages_share_are_left_out(spark, monkeypatch):
    # an invented site: a notice and an advert in plain elements, the advert not on every page
    monkeypatch.setattr(wrappers, "GROUP", 4)
    page = "<div>We moved.</div><div><h2>Title {0}</h2><p>Text {0}<p>More {0}</div>{1}<div>Call us</div>"
    pages = [page.format(i, "<section>Buy now</section>" * (i % 2)) for i in range(40)] + ["<article>Alone</article>"]
    df = spark.createDataFrame([(f"http://c.example/{i}", i, p) for i, p in enumerate(pages)], "url string, id int, html string")
    out = {r.id: r.text for r in wrappers.extract(df).collect()}
    assert out == {i: f"Title {i}\n\nText {i}\n\nMore {i}" for i in range(40)} | {40: "Alone"}
    # copies of one text tell nothing about a template
    assert {r.text for r in wrappers.extract(df.where("id = 1").withColumn("n", wrappers.F.explode(wrappers.F.sequence(
        wrappers.F.lit(1), wrappers.F.lit(5))))).collect()} == {"We moved.\n\nTitle 1\n\nText 1\n\nMore 1\n\nBuy now\n\nCall us"}


def test_wrappers_do_not_grow_with_ids_of_pages(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "GROUP", 4)
    df = spark.createDataFrame([("d", f"<div id='post-{i}' class='p{i}'><p>Text {i}</div><div id=n{i}>Hello</div>") for i in range(30)],
                               "host string, html string")
    row = wrappers.infer_wrappers(df).first()
    assert row.wrapper == ["div/p", f"div#{wrappers.digest('div', 'Hello')}:30"] and len(row.template) == 1


def test_articles_keep_all_their_text(spark):
    # invented pages: telling words on whole pages and articles, stray quotes, code, adverts within a text
    pages = {
        "<body class='has-sidebar'><article class=share-enabled><p>One": "One",
        "<div class='content has-sidebar'><p>Two</div><div class=sidebar>Menu</div>": "Two",
        "<article><p title=don't>Three</p><p>isn't lost</article>": "Three\n\nisn't lost",
        "<article><p class=x'>Four</p><?php echo '>'; ?><? old ><p>Five</article>": "Four\n\nFive",
        "<article><p>Six <span class='ad'>Buy <b>now</b></span>and <span class=comment>seven</span></article>": "Six and seven",
    }
    df = spark.createDataFrame([(p, f"http://{i}.example/") for i, p in enumerate(pages)], "html string, url string")
    assert {r.html: r.text for r in wrappers.extract(df).collect()} == pages


def test_headings_that_articles_share_stay(spark):
    # an invented site whose articles all have the same heading, within an article element or found by the wrapper
    for tag in ("article", "div"):
        page = "<div><p>We moved.</div><{0}><h1>Title {1}</h1><h2>Background</h2><p>Text {1}</{0}><div><p>Call us</div>"
        df = spark.createDataFrame([(f"http://e.example/{i}", i, page.format(tag, i)) for i in range(8)],
                                   "url string, id int, html string")
        assert {r.id: r.text for r in wrappers.extract(df).collect()} == {
            i: f"Title {i}\n\nBackground\n\nText {i}" for i in range(8)}
