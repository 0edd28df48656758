"""Ranked search, packing and token alignment against plain versions of the same rules, on small rows
made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import alignment, bpe, packing, ranked_search

ODD_TEXTS = [None, "", " ", "\n\t", "a", "don't  stop\n\n now", "日本語 テキスト 😀😀", "x" * 5000, "<|endoftext|> it's <s>", "　a\x85b\xa0 c", "İ é.x", " lead and trail ", "a▁b", "if (x) {\r\n\t\ty();\r\n}\r", "a\t\n\nb \r c\xa0"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text: str | None) -> Counter:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", lower))


def plain_search(docs: list, items: list, k: int) -> list[tuple]:
    terms = [(i, words(t)) for i, t in docs]
    sizes = [sum(t.values()) for _, t in terms]
    n, total = sum(map(bool, sizes)), sum(sizes)
    held = Counter(w for _, t in terms for w in t)
    out = []
    for item, text in items:
        scores = []
        for (doc, t), size in zip(terms, sizes):
            m = 25 + 75 * size * n // max(1, total)
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m)) for w, q in words(text).items() if w in t)
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up_documents(n: int) -> list[tuple[int, str | None]]:
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(150)]
    weights = [1 / (i + 1) for i in range(150)]
    texts: list = [None, "", " .,", "É é E", "W1-w1_w2"]
    texts += [" ".join(pick.choices(vocabulary, weights, k=pick.randint(1, 60))) for _ in range(n)]
    texts += [texts[9]] * 150  # a group of copies larger than a leaf of the tree
    ids = pick.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("entries", [500, 10**6])
def test_ranked_search_matches_scoring_every_document(spark, monkeypatch, entries):
    monkeypatch.setattr(ranked_search, "TREE", entries)
    docs = made_up_documents(500)
    items = [(1, docs[9][1]), (2, "W1 w149 w149 w77"), (3, None), (4, "unseen"), (5, "é"), (6, "w0")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    found = ranked_search.best_documents(df, spark.createDataFrame(items, "item_id long, text string"), k=7).collect()
    assert sorted(map(tuple, found)) == plain_search(docs, items, 7)


def test_ranked_search_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 20)
    docs = made_up_documents(40)
    items = [(i, f"w{i} w{2 * i}") for i in range(12)]
    found = ranked_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 10)


def test_ranked_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(None, 1, "a")], none.schema)
    assert ranked_search.best_documents(none, some).count() == ranked_search.best_documents(some, none).count() == 0
    assert [(r.item_id, r.doc_id) for r in ranked_search.best_documents(some, some).collect()] == [(1, None)]


@pytest.fixture(scope="module")
def word_tokenizer():
    return packing.read_word_tokenizer(tokenizer_path("word_bpe_49k.json"))


def test_words_encode_as_the_library_does(word_tokenizer):
    own, library = packing.WordTokenizer(word_tokenizer), Tokenizer.from_str(word_tokenizer)
    marks = ["".join(f"aZ{chr(c)}b{chr(c)}.{chr(c)}'{chr(c)}(" for c in range(i, i + 64)) for i in range(1, 0xD7C0, 64)]
    for text in [*filter(None, ODD_TEXTS), *marks, "don't'S x'S (it's) 12½"]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("window", [16, 64])
def test_packed_sequences_hold_every_id_once(spark, word_tokenizer, window):
    pick = random.Random(2)
    texts = ODD_TEXTS + [" ".join(pick.choices(["the", "a", "word", "of"], k=int(pick.lognormvariate(3, 1)))) for _ in range(600)] + ["the word of a word"] * 300
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = packing.pack_sequences(df, word_tokenizer, end_id=1, window=window).collect()
    library = Tokenizer.from_str(word_tokenizer)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.token_ids) // 4 > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
        assert np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist() == ids
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sizes = []
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
        sizes.append(sum(r.length for r in pieces))
    short = [n for n in sizes if n < window]
    assert max(sizes) == window and len(set(short)) == len(short) and all(n.bit_count() == 1 for n in short)


def test_packing_cuts_few_documents():
    lengths = np.random.default_rng(1).lognormal(6, 0.8, 20_000).astype(int) % 2047 + 1
    places = packing.plan_packing(np.bincount(lengths, minlength=2049))
    counts = np.bincount(lengths, minlength=2049)
    loose = sum(counts[n] - first for n, first, sequence in zip(places.length, places.first, places.sequence) if sequence < 0)
    assert loose < 0.1 * len(lengths)


def test_packing_of_no_documents(spark, word_tokenizer):
    assert packing.pack_sequences(spark.createDataFrame([], "doc_id long, text string"), word_tokenizer, 1).count() == 0


def test_groups_end_where_both_sides_end():
    pick = random.Random(3)
    for n in (1, 2, 9, 400):
        for share in (0.2, 0.9, 1):
            ends = [sorted({n, *pick.sample(range(1, n + 1), max(1, int(share * n)))}) for _ in "ab"]
            common = sorted(set(ends[0]) & set(ends[1]))
            for side, sizes in zip(ends, alignment.align_ends(*map(np.array, ends))):
                assert np.cumsum(sizes).tolist() == [side.index(x) + 1 for x in common]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    a_side = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    names = {i: t for t, i in a_side.get_vocab().items()}
    a_bytes = lambda i: bytes(bpe.CHAR_BYTES[c] for c in names[i])
    b_bytes = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    docs = []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        groups = []
        if text and b"".join(map(b_bytes, b)) == (" " + text).encode():
            ends = [list(itertools.accumulate(len(f(i)) for i in ids)) for f, ids in ((a_bytes, a), (b_bytes, b))]
            i = j = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
                groups.append((a[i:k], b[j:m]))
                i, j = k, m
        docs.append(groups)
    links = [[pair for g in groups for pair in itertools.product(*g)] for groups in docs]
    counts = Counter(pair for x in links for pair in set(x))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    spelled = lambda ids: ",".join(map(str, ids))
    return [(i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(x), sum(counts[p] == best[p[0]] for p in x),
             sum(counts[p] for p in x), ";".join(f"{spelled(a)}|{spelled(b)}" for a, b in groups)) for i, (groups, x) in enumerate(zip(docs, links))]


def test_alignment_matches_linking_token_by_token(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 300)
    texts = ODD_TEXTS + ["tokenizers disagree, mostly on uncommonwords", "tokenizers disagree on 1234 números", "  two   spaces\n\n", "tokenizers"] * 3
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(2)
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        found = alignment.align_tokenizers(df, bpe.read_json(tokenizer_path("byte_bpe_50k.json")), f.read())
    assert sorted(map(tuple, found.collect())) == plain_alignment(texts)
    assert found.where("false").count() == 0


def test_alignment_of_no_documents(spark):
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        found = alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), bpe.read_json(tokenizer_path("byte_bpe_50k.json")), f.read())
    assert found.count() == 0
