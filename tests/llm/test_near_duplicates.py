"""Near duplicates of very short texts."""

from __future__ import annotations

import numpy as np

from ledgerspark.llm import near_duplicates


def test_shingles_of_a_single_short_text():
    longer = "one two three four five six seven"
    for n in range(6):
        text = " ".join(longer.split()[:n])
        alone = near_duplicates.shingle_sets([text])[0]
        assert len(alone) == min(n, 1)
        assert np.array_equal(alone, near_duplicates.shingle_sets([longer, text])[1])


def test_table_of_one_short_text(spark):
    for n in range(1, 6):
        docs = spark.createDataFrame([(7, " ".join("abcde"[:n]))], "doc_id long, text string")
        assert [tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()] == [(7, 1, 7, True)]
