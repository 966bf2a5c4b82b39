"""Main text and URL verdicts of made-up pages."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rentwise.llm import html_text, url_filter

PROSE = "The river rose for three days, and then it fell again. Nobody in the village was surprised, for it did so every year."


@pytest.fixture(scope="module")
def model():
    return html_text.ContentModel(html_text.count_labelled(html_text.EXAMPLES))


@pytest.mark.parametrize("html, text", [
    ("", ""), ("   ", ""), ("no markup at all", None),
    (f"<html><body><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><article><h1>A  river&amp;\nits\tvillage</h1>"
     f"<p><b>{PROSE}<br>More.<p>{PROSE}</article><footer>&copy; us</footer>", f"A river& its village\n\n{PROSE} More.\n\n{PROSE}"),
    (f"<main><p>{PROSE}</p><div class='cookie-consent'><p>We use cookies.</p></div><script>var a='<p>x</p>'</script><p>{PROSE}</p>"
     f"<section id=comments><p>{PROSE}</p></section></main>", f"{PROSE}\n\n{PROSE}"),
    (f"<article><p title='a > b'>{PROSE}</p><!-- <p>no</p> --><form>Name <input><button>Go</button></form></article>", PROSE),
    (f"<article><p><svg class='icon'/>{PROSE}</p><p>{PROSE} <math><mi>x</mi></math></p></article>", f"{PROSE}\n\n{PROSE} x"),
    (f"<article><div><button>Go</div><p>{PROSE}</p><div><select><option>One</div><p>{PROSE}</p></article>", f"{PROSE}\n\n{PROSE}"),
    (f"<article><div><button><div>Go</div></button></div><p>{PROSE}</p></article>", PROSE),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, None), ("<p <a 'unclosed \" < & &#xZZ; &bogus;", None)])
def test_main_text(model, html, text):
    got = model.texts([html])
    assert len(got) == 1 and (text is None or got == [text])


def test_message_passing_equals_summing_over_all_labellings(model):
    """Marginals of small random trees against all labellings written out."""
    from itertools import product

    import numpy as np
    rng = random.Random(6)
    for _ in range(12):
        html = "".join(rng.choice(["<div>", "<section>", "</div>", "<p>Some words, here.", "<a href=x>link</a>", "</section>"]) for _ in range(9))
        page = html_text.PageTree(html)
        own = [sum((model.traits.get(t, np.zeros(2)) for t in traits), np.zeros(2)) for traits in html_text._looks(page)]
        total, content = 0.0, np.zeros(len(own))
        for labels in product((0, 1), repeat=len(own)):
            weight = np.exp(sum(own[i][y] + (model.pairs[labels[page.parents[i]], y] if i else 0) for i, y in enumerate(labels)))
            total, content = total + weight, content + weight * np.array(labels)
        assert model.content([page])[0] == pytest.approx(content / total)


def test_pages_of_a_table(spark):
    rows = [(1, f"<article><p>{PROSE}</p></article>"), (1, f"<article><p>{PROSE}</p></article>"), (2, None), (None, ""), (3, "<p>x")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    text = html_text.main_text(html_text.fit_content_model(pages), spark)
    got = [(r[0], r[1]) for r in pages.select("page_id", text("html")).collect()]
    assert [t for i, t in got if i == 1] == [PROSE] * 2 and [t for i, t in got if i in (2, None)] == ["", ""]
    assert pages.limit(0).select(text("html")).count() == 0


RULES = [("com/", "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow"), ("bad.org/", "block")]


def test_longest_rule_decides(spark):
    urls = {"http://a.com/x?y": ("a.com", "/x", "com/", "allow"), "x://WWW.Shop.com/en/1#t": ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
            "https://m.shop.com/en/": ("m.shop.com", "/en/", "shop.com/en/", "block"), "http://shop.com/EN/": ("shop.com", "/EN/", "com/", "allow"),
            "http://notbad.org/": ("notbad.org", "/", None, "allow"), "http://a.com": ("a.com", "", None, None), "a.com/x": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://a.net?u=http://b.com/": ("a.net", "", None, "allow"),
            "http://x.bad.org/a b\nc": ("x.bad.org", "/a b\nc", "bad.org/", "block"), "://": ("", "", None, "allow"), "http://..com/": ("..com", "/", "com/", "allow")}
    pages = spark.createDataFrame([(i, url, None, "clash") for i, url in enumerate(urls)], "page_id long, url string, html string, host string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert len(got) == len(urls)
    for row in got:
        expected = list(urls.values())[row["page_id"]]
        assert tuple(row)[1:4] == expected[:3] and expected[3] in (None, row["verdict"]), row


def test_distrust_reaches_who_links_to_blocked_hosts(spark):
    link = lambda *hosts: "".join(f'<a href="https://{host}/">x</a>' for host in hosts)
    pages = [("http://good.com/", link("fine.net", "www.fine.net")), ("http://fine.net/", link("other.eu")), ("http://bad.org/", link("fine.net")),
             ("http://farm.biz/", link("bad.org", "x.bad.org")), ("http://other.eu/", "<a href='/own'>own</a>"), ("http://alone.info/", None)]
    pages = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    got = {r["host"]: r["verdict"] for r in url_filter.judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()}
    assert got == {"good.com": "allow", "fine.net": "allow", "bad.org": "block", "farm.biz": "block", "other.eu": "allow", "alone.info": "allow"}
    empty = url_filter.judge_urls(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string"))
    assert empty.count() == 0


def test_reputation_equals_repeated_matrix_steps(spark):
    """A chain of thirty hosts up to a blocked one, and random links, against PageRank in memory."""
    rng = random.Random(4)
    links = {(f"c{i}", f"c{i + 1}"): 1 for i in range(30)} | {(f"r{rng.randrange(12)}", f"r{rng.randrange(12)}"): rng.randint(1, 4) for _ in range(40)}
    stances = {"c30": "block", "r1": "block", "r2": "allow", "r3": "allow"}
    names = sorted({host for link in links for host in link} | set(stances))
    hosts = spark.createDataFrame([(host, stances.get(host)) for host in names], "host string, stance string")
    table = spark.createDataFrame([(*link, n) for link, n in links.items()], "source string, target string, n long")
    got = {r["host"]: (r["trust"], r["distrust"]) for r in url_filter.host_verdicts(table, hosts).collect()}
    counts = np.zeros((len(names), len(names)))
    for (source, target), n in links.items():
        counts[names.index(source), names.index(target)] = n
    for at, kind, matrix in ((0, "allow", counts), (1, "block", counts.T)):
        seeds = np.array([stances.get(host) == kind for host in names], float)
        shares = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        score = seeds = seeds / seeds.sum()
        for _ in range(300):
            score = (1 - url_filter.DAMPING) * seeds + url_filter.DAMPING * score @ shares
        assert np.allclose([got[host][at] for host in names], score, atol=1e-4 / len(names))
    assert got["c0"][1] > 0


@pytest.mark.parametrize("before, after", [
    ("<div class='elementor-widget'><article>", "</article></div>"), ("<div class='search-results'><main>", "</main></div>"),
    ("<div class='content has-sidebar'>", "</div>"), ("<form id='page-form'><div class='banner-layout'><article>", "</article></div></form>")])
def test_wrappers_named_for_their_layout_keep_their_text(model, before, after):
    menu, talk = "<nav><a href=/>Home</a></nav>", f"<section class='comments'><article class='comment'><p>{PROSE}</p></article></section>"
    html = f"<body>{menu}{before}<h1>The river</h1><p>{PROSE}</p><p>{PROSE} Again.</p>{after}<aside class='related'><article><a href=/b>More</a></article></aside>{talk}</body>"
    assert model.texts([html]) == [f"The river\n\n{PROSE}\n\n{PROSE} Again."]


def test_hosts_are_cut_like_by_hand(spark):
    rng = random.Random(8)
    urls = ["".join(rng.choice(["http", "://", "/", "?", "#", "A.b", "é", " "]) for _ in range(rng.randint(0, 8))) for _ in range(200)]
    rows = spark.createDataFrame([(u,) for u in urls], "u string")
    for url, host, path in rows.select("u", url_filter.url_host(rows["u"]), url_filter.url_path(rows["u"])).collect():
        rest = url.partition("://")[2]
        own = re.split("[/?#]", rest)[0]
        assert (host, path) == (own.replace("A", "a"), re.split("[?#]", rest[len(own):])[0]), url
