"""Archives, page texts and embeddings on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time
import tracemalloc

import numpy as np

import pytest

from procura.llm.embeddings import near_duplicate_vectors
from procura.llm.extraction import extract_main_text, main_text, page_blocks
from procura.llm.warc import read_archives, read_records, write_archives


def _digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_archives_return_every_page(spark, tmp_path):
    payloads = ["<p>one</p>", "dup é\r\n\r\nWARC/1.1\r\n", "dup é\r\n\r\nWARC/1.1\r\n", None, "", "x" * 100_000]
    pages = [(i, f"http://a.example/{i}\r\nX: y" if i else None, p, "clash") for i, p in enumerate(payloads)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, record string"), str(tmp_path / "w"), archive_bytes=50_000)
    rows = {r.record_id: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(rows) == len(pages) and not any(r.gap for r in rows.values())
    last = {p or "": i for i, p in enumerate(payloads)}
    for i, payload in enumerate(payloads):
        row, original = rows[f"<urn:page:{i}>"], last[payload or ""]
        assert (row.payload_bytes, row.payload_digest) == (len((payload or "").encode()), _digest(payload or ""))
        assert row.record_type == ("response" if original == i else "revisit")
        assert row.refers_to == (None if original == i else f"<urn:page:{original}>")
        assert bytes(row.payload) == ((payload or "").encode() if original == i else b"")


def _record(name: str, body: bytes) -> bytes:
    return f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_reader_goes_on_after_damage_and_reports_the_gap():
    records = [_record(f"r{i}", b"body %d" % i) for i in range(5)]
    # Deliberately damaged archives, made up for the test.
    wrong_length = records[1].replace(b"Content-Length: 6", b"Content-Length: 9")
    for parts, kept in [
        (records, [0, 1, 2, 3, 4]),
        ([records[0], wrong_length, *records[2:]], [0, 2, 3, 4]),
        ([b"junk", *records[:4], records[4][:-9]], [0, 1, 2, 3]),
        ([gzip.compress(r) for r in records], [0, 1, 2, 3, 4]),
        ([gzip.compress(records[0]), gzip.compress(records[1])[:-12], *(gzip.compress(r) for r in records[2:])], [0, 2, 3, 4]),
    ]:
        data = b"".join(parts)
        rows = list(read_records(data))
        assert [r["record_id"] for r in rows if "gap" not in r] == [f"r{i}" for i in kept]
        assert [r["start"] for r in rows] == [0, *(r["end"] for r in rows[:-1])] and rows[-1]["end"] == len(data)
    assert list(read_records(b"")) == []


def test_reader_finds_every_record_of_a_gzip_member():
    records = [_record(f"r{i}", b"body %d" % i) for i in range(5)]
    # Made-up damage: the third record of the second member has no length.
    broken = [*records[:2], records[2].replace(b"Content-Length", b"Content"), *records[3:]]
    data = gzip.compress(b"".join(records)) + gzip.compress(b"".join(broken))
    rows = list(read_records(data))
    assert [r.get("record_id") for r in rows] == ["r0", "r1", "r2", "r3", "r4", "r0", "r1", None, "r3", "r4"]
    assert rows[7]["gap"] == "no content length" and {(r["start"], r["end"]) for r in rows} == {(0, rows[5]["start"]), (rows[5]["start"], len(data))}


def test_page_text_is_the_article_alone():
    page = (
        "<html><head><title>no</title><script>var a='</p>'</script></head><body><header>Site</header><nav><li>menu</nav>"
        "<div class='cookie notice'>accept</div><main><article><h1>Title &amp;  more</h1><p>One <b>two\n three<p>Four<br>five"
        "<ul><li>six<li>seven</ul><aside>see also</aside><form>mail</form><span class=\"ad\">buy</span><div id=comments><p>first!</div>"
        "</article></main><footer>&copy; us</footer>"
    )
    assert main_text(page_blocks(page), set()) == "Title & more\nOne two three\nFour five\nsix\nseven"
    assert page_blocks("") == []


def test_site_template_without_labels_is_removed(spark):
    page = "<body><div class=x1><p>Follow our channel</p></div><div class=x2><p>Story {0} about {0}</p><p>It ended {0}.</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(f"thing{i}"), "old") for i in range(8)] + [(90, None, None, None), (91, "x", "", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got == {i: f"Story thing{i} about thing{i}\nIt ended thing{i}." for i in range(8)} | {90: "", 91: ""}


def test_headings_that_many_articles_share_stay(spark):
    page = (
        "<body><article><h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>flour {0}</li></ul><section><h2>Steps</h2><p>Bake {0} for {0} minutes, then wait.</p></section>"
        "<div class=x><h3>Our channels</h3><p>Follow us</p></div></article>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(20)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Cake {i}\nIngredients\nflour {i}\nSteps\nBake {i} for {i} minutes, then wait." for i in range(20)}


@pytest.mark.parametrize("part", ["<div>", "<a ", "<div></ul>", "<b class=ad>x</i>", "<!-- ", "<p><li>"])
def test_odd_pages_take_time_by_their_length(part):
    """Made-up pages of 300 kB whose tags are nested or never closed."""
    started, page = time.process_time(), "<p>first</p>" + part * (300_000 // len(part)) + "last"
    tracemalloc.start()
    blocks = page_blocks(page)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert blocks[0][3] == "first" and time.process_time() - started < 30 and peak < 100 << 20


def test_importance_decides_inside_articles_and_names_only_hint(spark):
    page = (
        "<body class='no-sidebar p{0}'><article id=post-{0}><div class=x1><p>Follow our channel</p></div><h1>Title {0}</h1>"
        "<div class=notice><p>Thing {0} was recalled.</p></div><div class=related><a href=/>More on {0}</a></div>"
        "<div class=promo>Buy now</div><p>Story {0} about {0}, which ended.</p></article>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(10, 22)]
    # Copies of one page do not make its own text a template.
    rows += [(i, f"http://b.example/{i}", "<body><h1>Same title</h1><div class=y><p>Same and longer text</p></div>") for i in range(30, 40)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {i: f"Title {i}\nThing {i} was recalled.\nStory {i} about {i}, which ended." for i in range(10, 22)}
    assert got == expected | {i: "Same title\nSame and longer text" for i in range(30, 40)}


def test_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(2)
    base = random_.normal(size=(150, 32))
    near = base[:40].repeat(4, axis=0) + random_.normal(size=(160, 32)) * random_.uniform(0, 0.45, (160, 1))
    vectors = np.concatenate([base, near, base[:1].repeat(30, axis=0)]).astype(np.float32)
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= linked.sum(axis=1) - 1).all() and found.sum() >= 0.97 * (linked.sum() - len(vectors))
    assert {got[i].component_id for i in range(310, 340)} == {0} and got[0].kept and not got[310].kept
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].component_id == 1000 + i and got[1000 + i].kept for i in range(len(odd)))
