"""Repeated passages and near duplicates against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.near_duplicates import near_duplicate_groups
from ledgerspark.llm.repeats import remove_repeats, store_texts, without_runs

DOCS = "doc_id long, text string, removed string, bucket long"


def brute_repeats(docs: list[tuple], length: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        out[doc_id] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(re.findall(b"\1+", bytes(gone))))
    return out


def test_repeats_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["a", "né", "toi", "straße", "of", "xyz", "lorem", "日本"]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))

    shared = [prose(40) for _ in range(4)]
    docs = [(i, " ".join(rng.choice([prose(rng.randrange(30)), rng.choice(shared)[rng.randrange(20) :]]) for _ in range(4))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "a" * 700), (103, "b" + "a" * 300), (104, docs[3][1]), (105, docs[3][1]), (106, "ab" * 99), (107, "short"), (108, "short")]
    rows = [(i, t, "other", i) for i, t in docs]
    rng.shuffle(rows)
    found = remove_repeats(spark.createDataFrame(rows, DOCS).repartition(5), 100).collect()
    expected = brute_repeats(docs, 100)
    assert len(found) == len(docs)
    assert sum(n for _, n in expected.values()) > 40
    for r in found:
        assert (bytes(r["kept"]), len(r["removed"])) == expected[r["doc_id"]], r["doc_id"]
    assert found[0].bucket == found[0].doc_id


def test_many_equal_texts_fill_several_row_groups(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("equal text "), 100).alias("text"))
    groups = []
    for path in Path(store_texts(docs.coalesce(1), 1 << 21)).glob("*.parquet"):
        file = pq.ParquetFile(path)
        groups += [pc.sum(pc.binary_length(file.read_row_group(i, ["text"])["text"])).as_py() for i in range(file.num_row_groups)]
    assert sum(groups) == 20_000 * 1100
    assert len(groups) >= 10 and max(groups) <= 1.2 * (1 << 21)


def test_repeats_of_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cut_texts_keep_whole_characters(spark):
    df = spark.createDataFrame([("aéb", [(2, 4)]), ("aéb", [(1, 2)]), ("aéb", []), (None, None)], "t string, r array<struct<start: long, end: long>>")
    assert [r[0] for r in df.select(without_runs("t", "r")).collect()] == ["aé", "aéb", "aéb", None]


def brute_groups(docs: list[tuple]) -> dict:
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(8)
    docs = []
    for group in range(12):
        text = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([20, 60, 200]))]
        for _ in range(rng.choice([1, 2, 9])):
            # A chain of small edits: neighbours are alike, the ends need not be.
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
            docs.append((len(docs), " ".join(text).upper() if rng.random() < 0.2 else " ".join(text)))
        docs.append((len(docs), docs[-1][1]))
    docs += [(500, None), (501, ""), (502, " \t\n"), (503, "One two"), (504, "one  TWO"), (505, "one two three"), (506, "É e"), (507, "é e"), (508, "one two")]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(docs)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_group_without_a_common_centre_stays_whole(spark):
    """Every text is like its neighbours in a ring of edits only, and more texts share a bucket than lead at once."""
    words = [f"w{i}" for i in range(120)]
    docs = [(i, " ".join(f"x{i // 2}" if 0 <= j - i < 6 else w for j, w in enumerate(words))) for i in range(110)]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(docs)


def test_near_duplicates_of_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, "else")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in found) == [(-1, -1, True), (-1, -1, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 300), (300, 200)]
    table = spark.createDataFrame(links, "a long, b long").repartition(4)
    for most in (7, 1 << 20):
        found = {r["node"]: r["component"] for r in connected_components(table, most).collect()}
        assert found == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys((100, 200, 300), 100)}


def test_digest_is_of_kept_bytes(spark):
    row = remove_repeats(spark.createDataFrame([(1, "text")], "doc_id long, text string")).selectExpr("sha2(kept, 256)").first()
    assert row[0] == hashlib.sha256(b"text").hexdigest()
