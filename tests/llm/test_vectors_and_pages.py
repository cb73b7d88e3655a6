"""Vector searches, article extraction and web archives, on small made-up rows."""

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import hamming, html, topk, warc
from eventlens.session import scratch_path

NAN = float("nan")


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(6)
    good = {int(i): v.tolist() for i, v in enumerate(rng.normal(size=(1500, 12)).round(2))}
    good[50] = good[51] = good[52]  # ties
    odd = [(9000, None), (9050, []), (9100, [1.0] * 11 + [None]), (9150, [NAN] * 12), (9200, [float("inf")] * 12),
           (None, [1.0] * 12), (100, good[100])]
    frame = spark.createDataFrame([*good.items(), *odd], "vec_id long, embedding array<double>")
    return good, frame


def test_largest_products(embeddings):
    good, frame = embeddings
    ids, whole = np.array(list(good)), np.floor(256 * np.array(list(good.values()))).astype(int)
    expected = set()
    for q in range(0, 1500, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    for shard_rows in (10_000, 300):
        assert {tuple(r) for r in topk.top_products(frame, shard_rows=shard_rows).collect()} == expected


def test_neighbour_recall(embeddings):
    good, frame = embeddings
    matrix = np.array(list(good.values()))
    got = hamming.nearest(frame, shard_rows=400).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    hits = 0
    for q in range(0, 1500, 100):
        away = np.linalg.norm(matrix - matrix[q], axis=1)
        away[q] = np.inf
        hits += sum((q, int(i)) in found for i in np.argsort(away, kind="stable")[:10])
    assert len(got) == 150 and hits >= 0.9 * 150
    for r in got:
        assert r.score == pytest.approx(np.linalg.norm(matrix[r.query_id] - matrix[r.vec_id]))


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [0.0, 0.0]), (100, [1.0, 0.5]), (7, [1.0, 0.0])],
                                "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in hamming.nearest(few).collect()] == [(100, 7)]
    assert topk.top_products(few).count() == 4
    assert hamming.nearest(few.limit(0)).count() == topk.top_products(few.limit(0)).count() == 0


def test_article_text(spark):
    def page(body, extra=""):
        return (f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav>Menu</nav>"
                f"<div class='cookie-notice'>We use cookies</div>{body}{extra}<footer>End</footer></body></html>")
    rows = [
        (1, "http://a.example/1", page("<article><h1>One</h1><p>first &amp;\n  second<br>third<p>x <b>y</b>z</article>"),
         "One first & second third x yz"),
        (2, "http://a.example/2", page("<article><p>Two</p><section class=comments><article>No!</article></section></article>"),
         "Two"),
        (3, "http://b.example/", page("<div id='content'><h2>T</h2><p>a long text</p><form>Name</form></div>",
                                      "<aside>Side</aside>"), "T a long text"),
        (4, None, None, ""), (5, "nowhere", "", ""), (6, "http://c.example", "only text, 1 < 2 &copy;", "only text, 1 < 2 ©"),
        (7, "http://a.example/3", "<div><p>unlike the other pages</p></div><p", "unlike the other pages"),
        (None, "http://a.example/1", page(""), ""),
    ]
    frame = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract(frame).collect()}
    assert got == {r[0]: r[3] for r in rows}
    assert html.extract(frame.limit(0)).count() == 0


def test_whole_articles_without_repeated_parts(spark):
    # Invented pages: a menu without a telling name, and article parts whose names resemble those of other parts.
    def pages(host, body):
        return [(i, f"http://{host}/{i}", f"<html><body><div class=b7><a>Home</a><p>Call us</div>{body.format(i)}</body></html>")
                for i in range(5)]
    bodies = {
        "a.example": ("<article class='post no-sidebar'><div class='entry-header'><h1>Title {0}</h1></div><h2>Dose</h2><p>text {0}<div class='share'>Share this</div>"
                      "<section id='side-effects'>Nausea {0}</section></article>", "Title {0} Dose text {0} Nausea {0}"),
        "b.example": ("<div><p>Lead {0}</p><ul><li>a much longer list of points that holds most of the text {0}</ul></div>"
                      "<div>Second part {0}</div>",
                      "Lead {0} a much longer list of points that holds most of the text {0} Second part {0}"),
        "c.example": ("<div class='content-sidebar-wrap'><main><p>Body {0}</main></div>", "Body {0}"),
    }
    rows = [r for host, (body, _) in bodies.items() for r in pages(host, body)]
    copies = [(i, f"http://d.example/{i}", "<div><p>the same<p>page again</div>") for i in range(4)]
    got = html.extract(spark.createDataFrame(rows + copies, "page_id long, url string, html string")).collect()
    for row in got:
        host = row.url.split("/")[2]
        assert row.text == ("the same page again" if host == "d.example" else bodies[host][1].format(row.page_id))
    assert len(got) == len(rows + copies)


def test_parts_inside_articles_and_shared_headings(spark):
    # Invented pages: adverts that vary within articles, and recipes with the same headings.
    bodies = {
        "a.example": ("<article><p>Text {0}<div class='advert'>Buy {0}</div><div class='related'>More {0}</div></article>", "Text {0}"),
        "b.example": ("<main><p>Body {0}<div class='sidebar'>Side {0}</div></main>", "Body {0}"),
        "c.example": ("<div class=k1><a>Home</a> <a>About</a></div><div><h2>Ingredients</h2><p>flour {0}<h2>Method</h2><ul><li>stir {0}</ul></div>",
                      "Ingredients flour {0} Method stir {0}"),
    }
    rows = [(i, f"http://{host}/{i}", body.format(i), "clash") for host, (body, _) in bodies.items() for i in range(6)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, slot string")
    got = html.extract(frame).collect()
    assert len(got) == len(rows) and {r.slot for r in got} == {"clash"}
    for row in got:
        assert row.text == bodies[row.url.split("/")[2]][1].format(row.page_id)
    # Without the deduced template, the menu would stay.
    assert html.Page(rows[-1][2]).text("", set()).startswith("Home About")


def test_unclosed_tags_and_long_pages_take_linear_time():
    started = time.monotonic()
    many = " ".join(f'a{i}="x" b{i}=\'y\' "' for i in range(2000))
    assert html.Page(f"<p>before<div {many} <p>after").text("", set()) == f"before<div {' '.join(many.split())} after"
    assert html.Page(f"<p>one<div {many}").text("", set()) == "one"
    assert len(html.Page("<div><p>word <b>x</b>" * 500 + "long " * 500_000).text("", set())) > 2_400_000
    assert time.monotonic() - started < 10


def test_archives_round_trip(spark):
    long, tricky = "q" * 200, "WARC/1.1\r\n\r\nContent-Length: 7\r\n\r\n" * 9
    rows = [(1, "http://b.example/x", long), (2, None, long), (2, "http://a.example/\r\ny", "é"), (None, "z", None),
            (3, "http://www.a.example/", tricky), (4, "http://a.example:8080/", tricky), (5, "u", "short"), (6, "u", "short")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = scratch_path(spark, "archives")
    warc.write(frame, path)
    got = warc.read_index(spark, path).collect()
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    expected = sorted(
        (str(i), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
         {(2, long): 1, (4, tricky): 3}.get((i, h))) for i, _, h in rows)
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.refers_to) for r in got) == expected
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    empty = scratch_path(spark, "archives")
    warc.write(frame.limit(0), empty)
    assert warc.read_index(spark, empty).count() == 0


def test_archives_of_long_pages_hold_few_records(spark, monkeypatch):
    monkeypatch.setattr(warc, "LONG_PER_FILE", 2)
    pages = [(i, f"http://a.example/{i}", f"{i} é " * (20_000 if i % 3 == 0 else 5)) for i in range(30)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    path = scratch_path(spark, "archives")
    warc.write(frame, path)
    index = warc.read_index(spark, path).collect()
    assert {(r.page_id, r.payload_bytes) for r in index} == {(i, len(h.encode())) for i, _, h in pages}
    runs = Counter(r.run for r in index if r.page_id % 3 == 0)
    assert max(runs.values()) <= 2 and not any(r.run in runs for r in index if r.page_id % 3)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for count in range(12):
        runs = [sorted(({"url_key": str(rng.randrange(9)), "captured": str(rng.randrange(3)), "offset": rng.randrange(99),
                         "page_id": rng.choice([None, 1, 2])} for _ in range(rng.randrange(9))), key=warc._order)
                for _ in range(count)]
        merged = [warc._order(e) for e in warc.merge_runs(runs)]
        assert merged == sorted(warc._order(e) for run in runs for e in run)


def test_long_pages_are_read_whole(spark):
    words = " ".join(f"w{i}" for i in range(300_000))
    page = f"<html><body><nav>Menu</nav><article><p>{words}</p><p>The end</p></article></body></html>"
    frame = spark.createDataFrame([(1, "http://a.example/1", page)], "page_id long, url string, html string")
    assert html.extract(frame).first().text == f"{words} The end"
