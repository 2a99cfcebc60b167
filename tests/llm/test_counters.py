"""Counts over all texts, against counts made in one place. Texts are made up for the test."""

import numpy as np

from salesmart.llm.counters import PARTS, counted


def test_counts_of_all_tasks_add_up(spark):
    texts = [None, "", "abba", "cab", *("a" * n for n in range(250))]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)

    def letters(text):
        return np.frombuffer((text or "").encode(), np.uint8).astype(np.int64) % 64

    want = np.bincount(np.concatenate([letters(t) for t in texts]), minlength=4 * PARTS)
    assert counted(table, letters, 4 * PARTS).tolist() == want.tolist()
    assert counted(table.limit(0), letters, 4 * PARTS).tolist() == [0] * 4 * PARTS
