"""Document operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from procura.llm.decontaminate import benchmark_overlap
from procura.llm.frames import hashed_share
from procura.llm.jaccard import block_links, ngram_jaccard_components
from procura.llm.lines import drop_site_boilerplate
from procura.llm.packing import WordTokenizer, pack_documents, shortest_pack_first
from procura.llm.quality import score_quality, train_quality
from procura.llm.sharding import read_shards, shard_of, write_shards
from procura.llm.toxicity import TellingWords, _blocks, _features, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, source string, size string, id string"


def _words(random_, n, vocabulary=400):
    return [f"w{random_.randrange(vocabulary)}" for _ in range(n)]


def _documents():
    """Made-up texts: unrelated ones, copies, near copies at every distance, and odd rows."""
    random_ = random.Random(3)
    texts = [" ".join(_words(random_, random_.choice([1, 4, 5, 9, 60, 200]))) for _ in range(60)]
    base = _words(random_, 120)
    for changes in range(12):
        for _ in range(4):
            words = list(base)
            for at in random_.sample(range(len(words)), changes):
                words[at] = f"x{random_.randrange(10**6)}"
            texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[0], "", None, " \n\t ", None, "a", "a", "été " * 30, "long " * 5000]
    return [(i, text, f"s{i % 3}" if i % 7 else None, "clash", "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(3)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_jaccard_components_match_all_pairs(documents):
    sets = {}
    for row in _documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(row[1]))
        sets[row[0]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard_components(documents).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert ngram_jaccard_components(documents.limit(0)).count() == 0


def test_block_links_span_exactly_the_linked_sets():
    random_ = np.random.default_rng(1)
    sets = [np.unique(random_.choice(40, 80).astype(np.uint64)) for _ in range(80)]
    linked = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    found = block_links(sets, 80)
    assert found and all(linked(sets[a], sets[b]) for a, b in found)
    group = list(range(len(sets)))
    for a, b in found:
        group = [group[a] if g == group[b] else g for g in group]
    assert all(group[a] == group[b] for a in range(len(sets)) for b in range(a) if linked(sets[a], sets[b]))


def test_benchmark_overlap_matches_brute_force(spark, documents):
    source = {row[0]: row[1] for row in _documents()}
    items = [(1, " ".join(source[3].split()[:25])), (2, source[64]), (2, "a"), (10, "W1"), (None, source[65]), (4, ""), (5, None), (6, "ÉTÉ no")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[at : at + size])].add(item)
    expected = {}
    for doc, text in source.items():
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if items_of := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= items_of
        expected[doc] = (len(own), len(hit), sorted(str(x) for x in found if x is not None), bool(hit))
    got = benchmark_overlap(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == expected
    none = benchmark_overlap(documents, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("contaminated").count() == 0 and none.count() == len(expected)


def test_packing_is_an_exact_cut_of_all_tokens(documents):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(documents, capacity=64, keep_ids=True).toPandas()
    for doc, text, *_ in _documents():
        own = rows[rows.doc_id == doc].sort_values("start")
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert b"".join(own["ids"]) == ids.tobytes()
        assert list(own.ids_crc32) == [zlib.crc32(x) for x in own["ids"]]
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    used = rows.sort_values(["sequence_id", "offset"])
    assert (used.groupby("sequence_id").length.cumsum() - used.length == used.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert sorted(set(rows.sequence_id)) == list(range(rows.sequence_id.nunique()))


def test_word_tokenizer_equals_the_plain_tokenizer():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = WordTokenizer(file.read())
    for text in ["It's 'sabc' we'll.'s ...", "ΣΑΣ İx ét.̸", "<|startoftext|>a <|endoftext|>", "12ab ² _x_ y\x85z", "a" * 500 + " b,,c||"]:
        for _ in range(2):
            expected = own.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(own.encode(text), "<u4").tolist() == expected


def test_shortest_pack_first_places_every_piece_once():
    histogram = {90: 3, 50: 7, 30: 20, 7: 100, 1: 13, 100: 2}
    rows = shortest_pack_first(histogram, 100)
    packs = defaultdict(list)
    for length in histogram:
        own = sorted(r for r in rows.tolist() if r[0] == length)
        ends = [r[1] for r in own[1:]] + [histogram[length]]
        for (_, rank, first, offset), end in zip(own, ends, strict=True):
            for i in range(end - rank):
                packs[first + i].append((offset, length))
    assert sum(len(p) for p in packs.values()) == sum(histogram.values())
    for pack in packs.values():
        at = 0
        for offset, length in sorted(pack):
            assert offset == at
            at += length
        assert at <= 100
    assert len(packs) <= sum(k * v for k, v in histogram.items()) / 100 * 1.1 + 1


def test_shards_hold_every_document_once_and_grow_steadily(spark, documents, tmp_path):
    orders = []
    for run in ("a", "b"):
        write_shards(documents, str(tmp_path / run), 5, seed=4, bucket_bytes=4000)
        orders.append(sorted(map(tuple, read_shards(spark, str(tmp_path / run)).select("shard", "slot", "id").collect())))
    assert orders[0] == orders[1]
    assert sorted(x[2] for x in orders[0]) == [row[0] for row in _documents()]
    slots = defaultdict(list)
    for shard, slot, _ in orders[0]:
        slots[shard].append(slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    moved = spark.range(2000).select(shard_of(F.col("id"), 5, 4).alias("a"), shard_of(F.col("id"), 6, 4).alias("b")).where("a != b")
    assert {r.b for r in moved.collect()} == {5} and 200 < moved.count() < 480


def test_boilerplate_lines_go_and_copies_of_a_page_stay(spark):
    menu, own = "home | news", "text of page {}\n\nmore of {}"
    rows = [(i, f"{own.format(i, i)}\n {menu}", "a") for i in range(10)] + [(20 + i, "same page\nagain", "a") for i in range(10)]
    rows += [(40, menu, "b"), (41, None, "b"), (42, "", None), (43, menu, "a")]
    got = {r.doc_id: r for r in drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), ratio=0.5).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        expected = own.format(doc, doc) if doc < 10 else "" if doc == 43 else text
        assert got[doc].text == expected
    assert got[3].dropped_lines == [f" {menu}"] and got[41].dropped_lines == []


def test_edited_copies_of_a_page_weigh_as_one(spark):
    random_ = random.Random(11)
    footer = "terms of use"
    page = lambda: [" ".join(_words(random_, 8, 5000)) for _ in range(20)]
    first, texts = page(), []
    for i in range(120):
        lines = list(first) if i % 3 == 0 else page()
        lines[random_.randrange(20)] = f"edited by hand {i}"
        texts.append("\n".join(lines))
    rows = [(i, f"{text}\n{footer}", "a") for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == dict(enumerate(texts))


def test_a_line_on_a_few_percent_of_pages_is_boilerplate(spark):
    random_ = random.Random(12)
    texts = [" ".join(_words(random_, 30, 5000)) for _ in range(200)]
    rows = [(i, text + ("\nsports desk" if i < 7 else "\nrare line" if i < 10 else ""), "a") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].text == (texts[i] if i < 7 else rows[i][1]) for i in range(200))


def test_hashed_share_keeps_a_few_more_than_asked_for(spark):
    ids = spark.range(20_000)
    assert 400 <= hashed_share(ids, 400).count() <= 900
    assert hashed_share(ids, 20_000).count() == 20_000 and hashed_share(ids.limit(0), 5).count() == 0


def test_classifiers_on_held_out_documents(spark):
    random_ = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        words, bad, toxic = _words(random_, 150, 3000), i % 4 == 0, i % 5 == 0
        if toxic:  # made-up insults
            for at in random_.sample(range(150), 4):
                words[at] = random_.choice(["grobnik", "zlofart", "murkhead"])
        rows.append((i, "".join(f"{w}{'###' if bad else ''} " for w in words)))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    known = spark.createDataFrame([*labels, (5000, None, None)], "doc_id long, quality int, toxic int")
    train = known.where("doc_id % 3 != 0 or quality is null")
    quality = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs, train)).collect()}
    toxicity = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity(docs, train)).collect()}
    assert len(quality) == len(toxicity) == len(rows) and all(0 <= s <= 1 for s in [*quality.values(), *toxicity.values()])
    held = [x for x in labels if x[0] % 3 == 0]
    assert np.mean([(quality[i] >= 0.5) == (q == 1) for i, q, _ in held]) > 0.97
    assert np.mean([(toxicity[i] >= 0.5) == (t == 1) for i, _, t in held]) > 0.97
    nothing = known.limit(0)
    assert score_quality(docs, train_quality(docs, nothing)).where("score = 1").count() == len(rows)
    assert score_toxicity(docs, train_toxicity(docs, nothing)).where("score < 0.5").count() == len(rows)


def test_ordinary_words_missing_from_the_sample_are_not_toxic(spark):
    random_ = random.Random(6)
    ordinary = [f"{a}{b}plain" for a in "abcdefgh" for b in "klmno"]
    # "grobnik" is a made-up insult.
    rows = [(i, " ".join(random_.sample(ordinary, 4)) + " grobnik" * (i % 3 == 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 900)], "doc_id long, toxic int")
    model = train_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels, block_texts=20)
    assert set(np.flatnonzero(model.weights)) == set(_features(pa.array(["grobnik"]))[0])


def test_unlabelled_blocks_hold_every_text_once_and_share_copies(spark):
    # "grobnik" is a made-up insult; a third of the texts are copies of one.
    texts = ["grobnik one"] * 40 + [f"plain {i}" for i in range(70)] + [None, ""]
    telling = TellingWords(np.unique(_features(pa.array(["grobnik"]))[0]), np.ones(2))
    rows = _blocks(spark.createDataFrame([(t,) for t in texts], "text string"), telling, 7).collect()
    per_block = {b: sum(r.times for r in rows if r.block == b) for b in range(7)}
    assert sum(per_block.values()) == len(texts) and max(per_block.values()) - min(per_block.values()) <= 2
    assert sum(r.times for r in rows if r.words) == 40
