"""Alignment of two tokenizers against the libraries' tokens of whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from ledgerspark.llm import alignment
from ledgerspark.llm.common import staged
from ledgerspark.llm.segments import segments

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
#: Made-up texts with odd white space, signs of several bytes, and characters that tokenizers treat specially.
ODD = [
    None, "", " ", "  ", "a", "a ", "a  ", " a", "  a  b   c ", "x\n y \n\n z", "tab\t sep  nbsp", "don't  'll go", "naïve café 東京タワー 🙂🙂",
    "<|endoftext|> <s> </s> <0x0A>", "under▁score ▁x", "\x00 nul \x1c x", "ﬁne ½", "1234567 89,10", "same text", "same text", "ends with newline\n", "a\r\n b",
]


def test_ends_are_grouped_like_their_common_ends():
    def plain(a, b):
        common = sorted(set(a) & set(b))
        return [(a.index(e) + 1, b.index(e) + 1) for e in common]

    for a, b in [
        ([], []), ([5], [5]), ([1, 2, 3, 4, 9], [1, 2, 3, 4, 9]), ([1, 2, 5, 6, 7, 8, 9], [2, 3, 5, 6, 7, 8, 9]), ([9], [1, 2, 9]), ([1, 2, 9], [9]),
        (list(range(1, 200)) + [210], [*range(1, 50), *range(55, 200, 2), 210]),
    ]:
        assert alignment.align_ends(a, b) == plain(a, b)


@pytest.fixture(scope="module")
def libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=PATHS[1])


def test_segments_give_the_tokens_of_whole_texts(libraries):
    a, b = libraries
    for text in filter(None, ODD):
        cut = segments(text)
        assert "".join(cut) == text
        assert [i for s in cut for i in a.encode(s).ids] == a.encode(text).ids, text
        spaced = segments(" " + text)
        assert [i for s in spaced for i in (b.encode(s[1:]) or [b.piece_to_id("▁")])] == b.encode(text) or "▁" in text, text


def expected(texts: list[str | None], libraries) -> list[tuple]:
    a, b = libraries
    byte_of = alignment._byte_values()
    rows, documents, most = [], Counter(), defaultdict(int)
    for text in texts:
        raw = (" " + text).encode() if text else b""
        ids_a, ids_b = (a.encode(" " + text).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        ends = [[sum(map(len, tokens[: i + 1])) for i in range(len(tokens))] for tokens in (bytes_a, bytes_b)]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            ni, nj = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((ids_a[i:ni], ids_b[j:nj]))
            i, j = ni, nj
        links = Counter((x, y) for p, q in groups for x in p for y in q)
        documents.update(links.keys())
        rows.append((len(ids_a), len(ids_b), groups, links))
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    return [
        (
            n_a, n_b, len(groups), links.total(), sum(t for k, t in links.items() if documents[k] == most[k[0]]),
            sum(t * documents[k] for k, t in links.items()), ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups),
        )
        for n_a, n_b, groups, links in rows
    ]


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0])
def test_alignment_equals_the_libraries(spark, sf0001, libraries, broadcast_pairs):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(60).collect()]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], "doc_id long, text string, pairs string, n_best string").repartition(3)
    stored = staged(alignment.align_texts(docs, *PATHS), "alignment-test")
    weighed = alignment.weigh_links(stored, alignment.piece_count(docs, PATHS[1]), broadcast_pairs)
    found = weighed.orderBy("doc_id").select("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    for text, row, wanted in zip(texts, found, expected(texts, libraries), strict=True):
        assert tuple(row) == wanted, text


def test_alignment_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    stored = staged(alignment.align_texts(docs, *PATHS), "alignment-test")
    assert alignment.weigh_links(stored, 32_000).collect() == []
