"""Page texts, url rules and quality scores over rows made up here, odd ones included."""

from __future__ import annotations

import random

from tallyline.llm.quality_classifier import score_quality, train_quality
from tallyline.llm.url_filter import filter_urls
from tallyline.llm.wrappers import extract_text

RULES = (("allow", "org", "/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/"))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(300)]
    good = lambda: " ".join(rng.choices(words, k=rng.randint(40, 120))) + "."
    junk = lambda: " ".join(rng.choices(["$$$", "CLICK!", "#1", "now!!!"], k=rng.randint(40, 120)))
    rows = [(i, junk() if i % 4 == 0 else good(), int(i % 4 != 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    documents, labels = table.drop("quality"), table.drop("text")
    weights = train_quality(documents.where("doc_id < 400"), labels.where("doc_id < 400"))
    held_out = score_quality(documents.where("doc_id >= 400"), weights).collect()
    assert sum(r.predicted == (r.doc_id % 4 != 0) for r in held_out) >= 190 and len(held_out) == 200

    odd = spark.createDataFrame([(1, None), (1, ""), (None, "a " * 50_000)], "doc_id long, text string")
    scores = score_quality(odd, weights).collect()
    assert len(scores) == 3 and all(0 <= r.score <= 1 for r in scores)
    assert score_quality(odd.limit(0), weights).count() == 0
    untaught = score_quality(odd, train_quality(odd, labels.limit(0))).collect()
    assert {r.score for r in untaught} == {0.5}
    assert not train_quality(documents.limit(0), labels).any()


def test_url_rules(spark):
    urls = {
        "https://WWW.Example.org/en/12?x=1": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
        "http://a.com": ("a.com", "", None, None),
        "a.org/x": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, url, "clash") for i, url in enumerate([*urls, None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    judged = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    assert len(judged) == len(rows)
    for i, url, _ in rows:
        host, path, rule, verdict = urls[url]
        assert (judged[i].host, judged[i].path, judged[i].rule) == (host, path, rule)
        assert judged[i].verdict in ([verdict] if verdict else ["allow", "block"])
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_sections_deep_in_a_path(spark):
    """A blocked section at the fifth segment is told from its neighbours, on hosts without a rule as well."""
    rules = (("allow", "org", "/"), ("block", "org", "/a/b/c/d/ads/"))
    urls = [f"https://{host}/a/b/c/d/{part}/{i}" for host in ("x.org", "y.net") for part in ("ads", "news") for i in range(40)]
    long = "https://y.net/" + "deep/" * 3000
    pages = spark.createDataFrame(list(enumerate([*urls, long])), "page_id long, url string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, rules).collect()}
    assert got == {i: "block" if "/ads/" in url else "allow" for i, url in enumerate([*urls, long])}


def test_small_hosts_and_repeated_urls(spark):
    rules = (("allow", "org", "/"), ("block", "org", "/es/"))
    urls = [f"https://h{i % 3}.org/{part}/{i}" for part in ("es", "en") for i in range(60)]
    small = {f"https://tiny.net/{part}/{i}": verdict for part, verdict in (("es", "block"), ("en", "allow")) for i in range(3)}
    table = lambda urls: spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = lambda urls: {(r.host, r.path, r.template, r.verdict, r.block_share) for r in filter_urls(table(urls), rules).collect()}
    once = judged([*urls, *small])
    assert {f"https://{host}{path}": verdict for host, path, _, verdict, _ in once if host == "tiny.net"} == small
    assert judged([*urls, *small] * 20) == once


def test_page_texts(spark):
    def page(i: int) -> str:
        return (
            "<html><head><title>Site</title><style>p {}</style></head><body>"
            "<nav><a href='/'>Home</a> <a href='/news'>News</a></nav>"
            f"<article><h1>Story {i}</h1><p>Tea &amp;\n  <b>cake</b> number {i}.</p><p>The end of {i}.</p></article>"
            "<footer>All rights reserved</footer><script>var x = 1;</script></body></html>"
        )

    rows = [(i, f"https://site.org/{i}", page(i)) for i in range(6)]
    rows += [(6, "https://site.org/6", None), (7, None, ""), (8, None, None)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: f"Story {i}\nTea & cake number {i}.\nThe end of {i}." for i in range(6)} | {6: "", 7: "", 8: ""}
    assert len(found) == len(rows) and {r.page_id: r.text for r in found} == expected


def test_text_survives_common_markup(spark):
    """Each page is made up, on a host of its own unless it shares one on purpose."""
    body = "<p>one &amp; two</p><p>three</p>"
    pages = [
        ("a.org", f"<body class='has-sidebar'><article>{body}</article></body>", "one & two\nthree"),
        ("b.org", f"<article class='post share-buttons-on' id=post-825>{body}</article>", "one & two\nthree"),
        ("c.org", "<article><p>one <svg-icon name=x></svg-icon><svg/> two</p><p>three</p></article>", "one two\nthree"),
        ("d.org", "<article><p title=it's>one</p><p>two isn't lost</p></article>", "one\ntwo isn't lost"),
        ("e.org", f"<nav>menu</nav><article>{body}<div class=comments>{'me too ' * 99}</div></article>", "one & two\nthree"),
        ("e.org", f"<nav>menu</nav><main>{body}<aside>more</aside></main>", "one & two\nthree"),
        ("f.org", f"<div class=menu>menu</div><div class=text>{body}</div><script>no</script><footer>end</footer>", "one & two\nthree"),
        ("g.org", None, ""),
        ("g.org", "", ""),
        ("h.org", "<article>" + "<p>a  long\npage</p>" * 20_000 + "</article>", "\n".join(["a long page"] * 20_000)),
    ]
    pages.append(pages[0])
    rows = [(i, f"https://{host}/x", html, "clash") for i, (host, html, _) in enumerate(pages)]
    table = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text) for r in extract_text(table).collect())
    assert got == sorted([*((i, text) for i, (*_, text) in enumerate(pages)), (0, pages[0][2])])
    assert extract_text(table.limit(0)).count() == 0


def test_wrappers_do_not_grow_with_pages():
    from tallyline.llm.wrappers import _merged, page_wrapper

    page = "<article id=post-{0} class='p{0} post'><p>text {0}</p></article>"
    of = lambda n: _merged(page_wrapper(page.format(i)) for i in range(n)).pack()
    shape = lambda node: [node[0], [shape(x) for x in node[5]]]
    assert shape(of(50)) == shape(of(2))
