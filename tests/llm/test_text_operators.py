"""Operators on texts against plain versions of the same rules, on small rows made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, decontamination, secrets, simple8b, token_counts, token_files
from strata.llm.html_text import extract_text, main_text
from strata.llm.spans import match_spans, spelled

ODD_TEXTS = [None, "", " ", "\n\t", "a", "don't  stop\n\n now", "日本語 テキスト 😀😀", "x" * 5000, "<|endoftext|> it's", "　a\x85b\xa0 c", "12 34²½ ⅷ", " lead and trail "]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference():
    with open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=bpe.PRETOKEN, mergeable_ranks=table, special_tokens={})


def test_ids_offsets_and_decoding(spark, ranks, reference):
    # The columns token_ids and decoded of the input clash with the results and are replaced.
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD_TEXTS)], "id int, text string, token_ids string")
    rows = bpe.decode_ids(bpe.encode_texts(df, ranks, offsets="at"), ranks).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = row.text or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == reference.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        assert row["at"] == reference.decode_with_offsets(ids)[1]


def test_json_vocabulary_matches_the_tokenizers_library():
    path = tokenizer_path("byte_bpe_50k.json")
    full = Tokenizer.from_file(path)
    for added in (True, False):
        full.encode_special_tokens = not added
        own = bpe.loaded(bpe.read_json(path, added_tokens=added))
        for text in [*filter(None, ODD_TEXTS), "a  <|endoftext|><|endoftext|>  b <|endoftext|", "<|endoftext|>"]:
            ids = own.encode(text)
            assert np.frombuffer(ids, "<u4").tolist() == full.encode(text, add_special_tokens=False).ids
            assert own.decode(ids).decode() == text


@pytest.mark.parametrize("values", [[], [0], [2**64 - 1, 5, 2**60, 2**60 - 1], [1] * 5000, list(range(1023)), [50256] * 1025, [7, 2**33] * 900])
def test_simple8b_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    assert (simple8b.decode(simple8b.encode(values)) == values).all()


def test_token_files_keep_document_order(spark, ranks, reference, tmp_path):
    df = spark.createDataFrame([(7 * i % 11, t, "x") for i, t in enumerate(ODD_TEXTS[:11])], "doc_id long, text string, start string").repartition(3)
    token_files.write_token_files(df, ranks, f"{tmp_path}/ids", end_id=2)
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    texts, start = {r.doc_id: r.text or "" for r in df.collect()}, 0
    for row in rows:
        ids = [*reference.encode_ordinary(texts[row.doc_id]), 2]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert len(rows) == 11


def test_token_files_of_no_documents(spark, ranks, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), ranks, f"{tmp_path}/ids", end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/ids").count() == 0


def test_counts_follow_random_edits(ranks, monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT", 4)
    own, pick = bpe.loaded(ranks), random.Random(5)
    signs = ["a", "B", " ", "  ", "\n", "'s", "'", "é", "1", "　", "😀", "the", "ing", ".", " x", " zz"]
    for _ in range(1500):
        text = "".join(pick.choices(signs, k=pick.randint(0, 40)))
        tree = token_counts.CountTree.of(text, own)
        for _ in range(3):
            start = pick.randint(0, len(text))
            new = "".join(pick.choices(signs, k=pick.randint(0, 3)))
            text, _ = tree.edit(text, start, min(len(text), start + pick.randint(0, 8)), new, own)
            assert tree.tokens == len(own.encode(text)) // 4


def test_edits_on_rows(spark, ranks, reference):
    df = spark.createDataFrame([(1, "call 555 now or 777", [(5, 8, "me"), (16, 19, "")]), (2, None, None), (3, "as it was", [])],
                               "id int, text string, edits array<struct<start:int,end:int,text:string>>")
    rows = {r.id: r for r in token_counts.apply_edits(token_counts.count_tokens(df, ranks), ranks).collect()}
    assert rows[1].text == "call me now or " and rows[1].n_tokens == len(reference.encode_ordinary("call me now or "))
    assert (rows[2].text, rows[2].n_tokens, rows[3].text, rows[3].n_encoded) == (None, 0, "as it was", 0)


def test_spans_are_in_code_points(spark):
    df = spark.createDataFrame([("é😀ab1 ab22",), ("",), (None,)], "text string")
    found = [r[0] for r in df.select(spelled(match_spans(F.col("text"), "ab([0-9]+)", "k", 1, 2))).collect()]
    assert found == ["k:6:10", "", ""]


# Credentials made up for the test.
SECRET_TEXTS = ["password = 'abc123' and token:x, secret=abcdef", "AKIA" + "B" * 16 + " AKIASHORT", "é " + "0af9" * 6 + " deadbeef", "API_KEY:" + "0123456789abcdef" * 2,
                "key xK9aZq7LmP2vR8tY4wB6nC3 end", "the_quick_brown_fox_jumps_over_it", "", None]


def test_known_formats_and_random_strings(spark):
    words = spark.createDataFrame([(" ".join(["the quick brown fox jumps over lazy dogs and other animals"] * 3) + f" {i}",) for i in range(40)], "text string")
    ratios = secrets.character_ratios(secrets.labelled_strings(words))
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(SECRET_TEXTS)], "id int, text string, base_spans string")
    found = {r.id: r for r in secrets.find_secrets(df, ratios).select("id", spelled(F.col("base_spans")).alias("base"), spelled(F.col("secret_spans")).alias("all")).collect()}
    assert [found[i].base for i in range(8)] == ["assign:0:18,assign:33:46", "access:0:20", "hex:2:26", "assign:0:40,hex:8:40", "", "", "", ""]
    assert found[4]["all"] == "random:4:27" and found[5]["all"] == ""
    masked = secrets.mask_secrets(df, ratios).orderBy("id").collect()
    assert masked[0].text == "[secret]' and token:x, [secret]" and masked[3].text == "[secret]" and masked[7].text is None
    assert {r.base_spans for r in masked} == {"own"}


def test_rulers_dates_paths_and_constants_are_no_secrets(spark):
    words = "the quick brown fox jumps over lazy dogs while max retry count limits every user report in the local share"
    texts = ["-" * 20, "a\n" + "_" * 24, "/" * 20, "=" * 60, "|" + "-" * 30 + "|:" + "-" * 25 + "|", "+-----+------+-----------+", "from 2024-01-15/2024-02-15 on", "MAX_RETRY_COUNT_LIMIT", "/usr/local/share/report", "a-" * 20_000, "-" * 60 + "é"]
    df = spark.createDataFrame([(f"{words} {i}",) for i in range(40)] + [(t,) for t in texts], "text string")
    masked = secrets.mask_secrets(df, secrets.character_ratios(secrets.labelled_strings(df)))
    assert masked.exceptAll(df).collect() == []


def test_samples_come_from_every_distinct_text_once(spark):
    texts = [f"word{'abcdefghij'[i % 10]} x{i}" for i in range(3000)]
    once, often = (spark.createDataFrame([(t,) for t in texts + ["some copied text"] * n], "text string") for n in (1, 5000))
    samples = secrets.labelled_strings(often)
    assert samples.where("random").count() == 2 * 3001
    assert secrets.character_ratios(samples) == secrets.character_ratios(secrets.labelled_strings(once))


def plain_passages(text, items, size=13):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    mine, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            window = w[k : k + size]
            for i in range(len(mine) - len(window) + 1):
                if mine[i : i + len(window)] == window:
                    hit |= {*range(i, i + len(window))}
                    names.add(name)
    return len(mine), len(hit), sorted(names)


def test_passages_match_a_plain_search(spark, monkeypatch):
    pick = random.Random(2)
    body = lambda n: " ".join(pick.choices(["Aa", "b", "c1", "é"], k=n))
    items = [(i, body(pick.choice([0, 2, 5, 13, 15]))) for i in range(12)] + [(3, "Aa b"), (20, None)]
    texts = [None, "", "...", *(body(pick.randint(1, 60)) for _ in range(40)), items[4][1] or "b"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (decontamination.BLOCK_BYTES, 60):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", limit)
        for row in decontamination.find_passages(df, benchmark).withColumn("hit", decontamination.n_hit()).collect():
            assert (row.n_words, row.hit, row.hit_items) == plain_passages(row.text, items)


def test_no_benchmark_hits_nothing(spark):
    found = decontamination.find_passages(spark.createDataFrame([("a b",)], "text string"), spark.createDataFrame([], "item_id long, text string"))
    assert [(r.n_words, r.hit_spans) for r in found.collect()] == [(2, [])]


LONG = "This is the main text of the page and it has a lot to say about what was done in the town. "


def test_main_text_of_an_article():
    page = f"""<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=x>Home</a></nav><div class="ad">Buy this now</div>
    <article><h1>Short &amp; head</h1><p>{LONG}<b>bold</b><br>next<p>Tiny.</p><div class="comments"><p>{LONG}</p></div></article><footer>&copy; me</footer>"""
    assert main_text(page) == f"Short & head\n{LONG}bold next\nTiny."


def test_main_text_without_an_article():
    page = f"<body><div><a href=a>One link</a> <a href=b>two</a></div><p>{LONG * 3}</p><p>Near it.</p><div><a href=c>More links of the site</a></div><form>{LONG}</form>"
    assert main_text(page) == f"{(LONG * 3).strip()}\nNear it."


@pytest.mark.parametrize("sentence", ["Вчера в городе открылась новая библиотека, куда пришли сотни жителей. ", "Package maintainers ship binary builds, headers, manual pages. "])
@pytest.mark.parametrize("times", [2, 4])
def test_long_blocks_stay_in_any_language(sentence, times):
    links = "<div><a href=a>One link</a> <a href=b>two</a></div>"
    assert main_text(f"<body>{links}<p>{sentence * times}</p><p>{sentence * 2}</p>{links}") == f"{(sentence * times).strip()}\n{(sentence * 2).strip()}"


@pytest.mark.parametrize("start", ["<script><!-- var a = 1;</script>", "<script>var a = '<!--';</script>", "<p title='<!--'></p>"])
def test_only_an_unfinished_comment_ends_a_page(start):
    assert main_text(f"{start}<article><p>{LONG}</p></article>") == LONG.strip()
    assert main_text(f"{start}<article><p>{LONG}</p><!-- never ended <p>{LONG}</p></article>") == LONG.strip()


def test_only_whole_names_leave_a_part_out():
    page = f"""<div class="content has-sidebar"><div id="page" class="widget">Above<article><h2 id="share">Share of renewables</h2><section id="related-projects"><p>{LONG}</p>
    <p><span id="Social_structure">Social</span> life</p></section><div class="box Related">Other pages</div><p id="replies">{LONG}</p></article></div></div>"""
    assert main_text(page) == f"Share of renewables\n{LONG.strip()}\nSocial life"


def test_pages_without_text(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), ("<p", 3), ("&#x20;<!-- x", 4)], "html string, text int")
    assert [r.text for r in extract_text(df).orderBy("html").collect()] == [""] * 4


def test_main_text_inside_a_form_and_with_many_links():
    menu = "<ul><li><a href=x>Home</a></li><li><a href=y>All the news of the day and of the week before it, from here</a></li></ul>"
    cited = "<p>This was found by <a href=a>the first of the two groups</a> and then by <a href=b>the second one in the north</a>, as it is told.</p>"
    plain = re.sub("<[^>]*>", "", cited)
    sign_up = "<form><p>Get the news of the week and all that is in it by mail, for you and for those with you.</p><input></form>"
    assert main_text(f"<body><form>{menu}<article><p>{LONG}</p>{cited}{sign_up}</article></form>") == f"{LONG.strip()}\n{plain}"
    assert main_text(f"<body><form>{menu}<p>{LONG * 3}</p><h1>Title</h1>{cited}</form>{sign_up}") == f"{(LONG * 3).strip()}\nTitle\n{plain}"
    # No listed stop words: links may still make up half of a paragraph in an article.
    other = "<p>Tämä löytyi <a href=a>ensimmäisen ryhmän kirjoituksista</a> sekä myöhemmin <a href=b>toisen ryhmän</a> arkistosta pohjoisessa.</p>"
    assert main_text(f"<article><p>{LONG}</p>{other}</article>") == f"{LONG.strip()}\n{re.sub('<[^>]*>', '', other)}"
