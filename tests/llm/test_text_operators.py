"""Encoding, fingerprints, statistics and page texts against references and hand-worked cases; all texts are made up."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerspark.llm import bpe, jobs
from ledgerspark.llm.boilerplate import ARTICLE, OPEN, SITE, extract_main_text, page_blocks
from ledgerspark.llm.outliers import judge_texts
from ledgerspark.llm.text_stats import text_counts
from ledgerspark.llm.winnowing import PIECE_PATTERN, compare_with_edits, kept_hashes, kept_positions, winnow, with_next

ODD_TEXTS = [
    None, "", " ", "  \n\n \t x", "I'll don't 'S", "naïve café 日本語テキスト ٣٤ ½ 🙂🙂", "a" * 3000, "ab" * 500 + "!" * 77, "  x\r\n",
    "<|endoftext|> stays text", "x1y22z333 ... --- ###", "\x00\x01", "word " * 400,
]


#: The split pattern as the vocabulary's publisher states it.
PUBLISHED_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("reference", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}), ranks


def test_token_ids_equal_tiktoken(spark, reference, sf0001):
    encoding, _ = reference
    texts = ODD_TEXTS + [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    rows = df.withColumn("ids", bpe.encode("text", ranks)).withColumn("back", bpe.decode("ids", ranks)).collect()
    for r in rows:
        assert r["ids"] == encoding.encode_ordinary(r["text"] or ""), r["i"]
        assert bytes(r["back"]) == (r["text"] or "").encode()


def test_pieces_beyond_the_remembered_ones(reference, monkeypatch):
    encoding, ranks = reference
    monkeypatch.setattr(bpe, "_REMEMBERED", 3)
    encoder = bpe.BytePairEncoder(ranks)
    for text in ("one two", "one two three four five", "five one"):
        ids = memoryview(encoder.encode([text])[0]).cast("i").tolist()
        assert ids == encoding.encode_ordinary(text)


def brute_winnow(hashes: list[int], window: int) -> set[tuple[int, int]]:
    kept = set()
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i : i + window]
        if part:
            kept.add((min(part), i + max(j for j, h in enumerate(part) if h == min(part))))
    return kept


def test_winnowing_keeps_the_rightmost_minimum_of_each_window(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("a b c de fghijklmnop".split()) for _ in range(n)) for n in (1, 2, 3, 5, 9, 10, 11, 40, 300)] + [None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECE_PATTERN), F.lit(0))
    one = winnow(df.withColumn("p", pieces), "text", "every", window=1)
    for r in winnow(one, "text", "kept").select(
        F.size("p").alias("n"), kept_hashes("every").alias("all"), kept_positions("every").alias("at"), kept_hashes("kept").alias("h"), kept_positions("kept").alias("p")
    ).collect():
        assert r["at"] == list(range(min(r["n"], max(1, r["n"] - 2))))
        assert set(zip(r["h"], r["p"], strict=True)) == brute_winnow(r["all"], 8)


def test_next_ids_wrap_around(spark):
    ids = random.Random(1).sample(range(10**6), 500)
    df = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: int(r["next_text"].split()[1]) for r in with_next(df, ["text"], 16).collect()}
    ids.sort()
    assert found == dict(zip(ids, ids[1:] + ids[:1], strict=True))


def test_edits_take_the_beginning_of_the_next_document(spark):
    docs = [(1, "abcdef"), (5, "12"), (3, None), (7, "é" * 9), (7, "é" * 9)]
    rows = compare_with_edits(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["edited"]) for r in rows) == [(1, "abc"), (3, ""), (5, "1é"), (7, "éééééabcd"), (7, "ééééééééé")]
    single = compare_with_edits(spark.createDataFrame([(4, "wxyz")], "doc_id long, text string")).first()
    assert (single["edited"], single["near_next"]) == ("wxwx", 1.0)
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_text_counts():
    assert text_counts("") == (0, 0, 0, 0, 0)
    assert text_counts("a b c\na b c\n\n\n#é|") == (7, 9, 2, 1, 6)
    assert text_counts("x x x x") == (4, 4, 0, 0, 4)
    assert text_counts("a b c") == (2, 4, 0, 0, 0)


def test_outliers_are_rejected_and_the_bulk_is_kept(spark):
    rng = random.Random(4)

    def prose(sign: str = "") -> str:
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) + sign for _ in range(rng.randint(80, 300)))

    docs = [(i, prose(), "en", "a") for i in range(300)] + [(1000 + i, prose("$$$"), "en", "a") for i in range(40)]
    docs += [(2000, None, None, None), (2001, "few words", "en", "b"), (2002, "same old thing " * 60, "en", "b"), (2003, prose(), None, "c")]
    rows = {r["doc_id"]: r for r in judge_texts(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()}
    assert len(rows) == len(docs)
    assert sum(rows[i]["kept"] for i in range(300)) >= 299
    assert not any(rows[1000 + i]["kept"] for i in range(40))
    assert [rows[i]["base_failed"] for i in (2000, 2001, 2002, 2003)] == [True, True, True, False]
    assert rows[2003]["kept"] and rows[2003]["distance"] is None
    assert judge_texts(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
<body><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>
<main><article><header><h1>The &amp; title</h1></header><p>First <b>bold</b>
  text<br>goes on<p>Second &lt;b&gt;<div class="newsletter notice">Sign up</div><form>Name <input></form>
<section class="comments"><p>Nice!</section><aside>More</aside><p title="a > b">Third</p></article></main><footer>&copy;</footer></body></html>"""


def test_article_without_what_is_around_it(spark):
    pages = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "odd", ""), (4, "http://a.example/4", "plain &eacute; text"), (1, "http://a.example/1", PAGE)]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    article = "The & title\nFirst bold text goes on\nSecond <b>\nThird"
    assert sorted((r["page_id"], r["text"]) for r in rows) == [(1, article), (1, article), (2, ""), (3, ""), (4, "plain é text")]


def test_block_kinds():
    blocks = page_blocks("<div>open</div><nav>menu<nav>inner</nav>more</nav>after<!-- <p>no --><article>in<div class='share'>x</div>side</article>")
    assert blocks == [(OPEN, "open"), (SITE, "menu"), (SITE, "inner"), (SITE, "more"), (OPEN, "after"), (ARTICLE, "in"), (SITE, "x"), (ARTICLE, "side")]


def test_text_that_a_site_repeats_goes_where_pages_have_no_markup(spark):
    notice = "This site uses your data to show you what you may like"
    pages = [(i, f"http://a.example/{i}", f"<div>{notice}</div><div>Story {i} tells of number {i} alone</div><div>Home News</div>") for i in range(5)]
    pages += [(10, "http://b.example/", f"<div>{notice}</div>"), (11, "http://a.example/11", "<nav>Top ten</nav><div>Top ten</div><div>Own words</div>")]
    pages += [(12 + i, f"http://a.example/x{i}", f"<nav>Top ten</nav><p>{i}") for i in range(3)]
    rows = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(rows[i] == f"Story {i} tells of number {i} alone" for i in range(5))
    assert (rows[10], rows[11]) == (notice, "Own words")
