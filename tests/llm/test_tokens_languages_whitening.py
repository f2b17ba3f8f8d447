"""Tokenizer alignment, language identification and whitening against plain versions on made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from procura.llm.alignment import align_tokenizers
from procura.llm.language import identify_language, train_dictionaries
from procura.llm.whitening import eigenvectors, whiten_vectors

ATOMS = ["a", "the", "ing", " ", "  ", "\n", "\n\n", "\t", ".", "...", "'s", "don't", "é", "é", "²", "漢字", "😀", "<|endoftext|>",
         "<s>", "<0x41>", "%%%", "12", "\xa0", "\x00", "Word", "ß", "\r\n"]


def _texts():
    """Made-up texts of all kinds of characters, with copies and texts that a tokenizer changes."""
    random_ = random.Random(7)
    texts = ["".join(random_.choices(ATOMS, k=random_.randrange(1, 40))) for _ in range(150)]
    return texts + [texts[0]] * 30 + [None, None, "", " ", "▁", "a ▁ b", "x" * 3000, "漢😀" * 400]


def _plain_alignment(text):
    """The groups of one text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    if not hasattr(_plain_alignment, "tokenizers"):
        a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
        a.encode_special_tokens = True
        _plain_alignment.tokenizers = a, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a, b = _plain_alignment.tokenizers
    if not text:
        return None
    encoded = a.encode(" " + text, add_special_tokens=False)
    pieces = b.encode(text)
    b_bytes = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
    if b"".join(b_bytes) != (" " + text).encode():
        return None
    # In byte-level BPE each character of a token stands for one byte.
    a_left = [(i, len(token)) for i, token in zip(encoded.ids, encoded.tokens)]
    b_left = [(i, len(x)) for i, x in zip(pieces, b_bytes)]
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    while a_left or b_left:
        if at_a <= at_b:
            i, n = a_left.pop(0)
            left.append(i)
            at_a += n
        else:
            i, n = b_left.pop(0)
            right.append(i)
            at_b += n
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.mark.parametrize("common_pairs", [1 << 20, 5, 0])
def test_alignment_matches_token_by_token_version(spark, common_pairs):
    texts = _texts()
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string, copies int").repartition(3)
    found = {r["doc_id"]: r for r in align_tokenizers(docs, common_pairs=common_pairs).collect()}
    assert len(found) == len(texts)

    groups = {i: _plain_alignment(text) for i, text in enumerate(texts)}
    linked = {i: Counter((a, b) for left, right in g or [] for a in left for b in right) for i, g in groups.items()}
    documents = Counter(pair for pairs in linked.values() for pair in pairs)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for i, g in groups.items():
        text_form = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in g or [])
        expected = (
            sum(len(left) for left, _ in g or []), sum(len(right) for _, right in g or []), len(g or []), sum(linked[i].values()),
            sum(n for pair, n in linked[i].items() if documents[pair] == highest[pair[0]]),
            sum(n * documents[pair] for pair, n in linked[i].items()), sha256(text_form.encode()).hexdigest() if g else "",
        )
        assert tuple(found[i])[1:] == expected, texts[i]


def test_alignment_of_an_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0


SYLLABLES = {"north": ["vik", "bor", "sten", "ulf", "gard"], "south": ["lia", "mora", "telo", "cia", "renu"]}


def _speech(random_, language, words):
    return " ".join("".join(random_.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    """Two made-up languages; some texts quote the other one, and a common text has many copies."""
    random_ = random.Random(5)
    rows = []
    for i in range(400):
        language = "north" if i % 3 else "south"
        text = _speech(random_, language, random_.choice([8, 60, 400]))
        if i % 10 == 0:
            text += " " + _speech(random_, "south" if language == "north" else "north", 3)
        rows.append((i, text, language, 0.5))
    rows += [(1000 + i, rows[1][1], "north", 0.5) for i in range(200)]
    odd = [(2000, None, "north", 0.5), (2001, "", None, 0.5), (2002, "12 %% ²", "south", 0.5), (2003, _speech(random_, "south", 60_000), None, 0.5)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_score double").repartition(3)
    dictionaries = train_dictionaries(docs.where("doc_id % 4 != 2"), dictionary_bytes=4096, slice_chars=256)
    assert set(dictionaries) == {"north", "south"} and all(len(x) <= 4096 for x in dictionaries.values())

    found = {r["doc_id"]: r for r in identify_language(docs, dictionaries).collect()}
    assert len(found) == len(rows) + len(odd)
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert sum(found[r[0]]["lang_pred"] == r[2] for r in held_out) >= 0.98 * len(held_out)
    assert [tuple(found[i][c] for c in ("lang_pred", "lang_score", "lang_certain")) for i in (2000, 2001, 2002)] == [("und", 0.0, False)] * 3
    assert found[2003]["lang_pred"] == "south"
    assert all(0 <= r["lang_score"] <= 1 for r in found.values())


def test_languages_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert train_dictionaries(docs) == {}
    assert identify_language(docs, {}).first()["lang_pred"] == "und"
    assert identify_language(docs.limit(0), {}).count() == 0


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), np.r_[np.full(15, 3.0), np.full(15, 3 + 1e-9), np.arange(10.0)], np.r_[1e8, np.full(20, 1.0), np.zeros(19)],
])
def test_eigenvectors_reach_double_precision(values):
    """Well separated, clustered and repeated eigenvalues."""
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    matrix = axes * values @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, x = eigenvectors(matrix)
    size = np.abs(values).max()
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ x - x * found).max() < 1e-13 * size


def test_whitening_matches_a_local_version(spark):
    random_ = np.random.default_rng(3)
    vectors = (random_.normal(size=(300, 6)) @ random_.normal(size=(6, 6)) + 2).astype(np.float32).tolist()
    odd = [None, [], [1.0, 2.0], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = list(enumerate(vectors + odd + vectors[:1] * 50))
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, n string").repartition(4)
    found = {r["vec_id"]: r for r in whiten_vectors(frame, components=4).collect()}

    usable = {i: v for i, v in rows if v and len(v) == 6 and all(c is not None and np.isfinite(c) for c in v)}
    assert set(found) == set(usable)
    x = np.floor(64 * np.array(list(usable.values()), dtype=np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    whitened = np.array([found[i]["whitened"] for i in usable])
    expected = centred @ axes[:, :4] / np.sqrt(values[:4])
    assert np.abs(np.abs(whitened) - np.abs(expected)).max() < 1e-8
    assert np.abs(whitened.T @ whitened / n - np.eye(4)).max() < 1e-9
    one = found[0]
    assert one["n"] == n and one["identity_error"] < 1e-9
    assert np.allclose(one["explained"], values[:4] / values.sum(), rtol=1e-9)
    assert [found[i]["deviation"] for i in usable] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums)) for v in x]


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert [tuple(r["whitened"]) for r in whiten_vectors(same).collect()] == [(0.0, 0.0)] * 5
    assert whiten_vectors(same.limit(0)).count() == 0
    assert whiten_vectors(same.select("vec_id", F.lit(None).cast("array<float>").alias("embedding"))).count() == 0
