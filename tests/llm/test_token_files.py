"""Token files: round trips, places and single documents."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from ledgerspark.llm import token_files
from ledgerspark.llm.token_files import TokenFile, TokenFileWriter, from_planes, read_token_files, to_planes, write_token_files

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.mark.parametrize("ids", [[], [0], [0, 0, 0], [1], [50256, 0, 7] * 11, [2**32 - 1, 5]])
def test_planes_give_back_the_ids(ids):
    ids = np.array(ids, "<u4")
    assert len(to_planes(ids)) == int(ids.max(initial=0)).bit_length()
    assert from_planes(to_planes(ids), len(ids)).tolist() == ids.tolist()


def test_file_gives_back_any_document(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    rng = np.random.default_rng(1)
    documents = [rng.integers(0, 50_000, n).astype("<u4") for n in (1, 0, 63, 64, 1, 500, 2, 128, 0)]
    writer = TokenFileWriter(f"{tmp_path}/new/a.ids")
    for i, ids in enumerate(documents):
        writer.add(None if i == 0 else i, ids.tobytes())
    assert writer.close() == (f"{tmp_path}/new/a.ids", 9, sum(map(len, documents)))
    file = TokenFile(f"{tmp_path}/new/a.ids")
    for i in (5, 0, 8, 3, 7, 1, 2, 4, 6):
        assert file.ids(i).tolist() == documents[i].tolist()


def test_incomplete_file_is_refused(tmp_path):
    (tmp_path / "cut.ids").write_bytes(b"IDPLANES and then the writer was lost")
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(f"{tmp_path}/cut.ids")


def test_documents_come_back_in_their_places(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    texts |= {5000: "word " * 400_000, 5001: None, 5002: "", 5003: "  two  spaces \n "}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, start int, path string").repartition(5)
    manifest = write_token_files(docs, f"{tmp_path}/files", VOCABULARY, file_ids=100_000)
    assert manifest.count() > 3
    found = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in read_token_files(manifest, 50_000).collect()}
    start, wanted = 0, {}
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        wanted[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert found == wanted


def test_no_documents_and_null_ids(spark, tmp_path):
    schema = "doc_id long, text string"
    assert read_token_files(write_token_files(spark.createDataFrame([], schema), f"{tmp_path}/a", VOCABULARY)).collect() == []
    docs = spark.createDataFrame([(None, "b"), (1, "a"), (None, "b"), (1, "a")], schema)
    rows = read_token_files(write_token_files(docs, f"{tmp_path}/b", VOCABULARY)).collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in sorted(rows, key=lambda r: r.start)] == [(None, 0, 2), (None, 2, 2), (1, 4, 2), (1, 6, 2)]
