"""Line removal against a comparison of all pairs. All lines are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from salesmart.llm import line_dedup


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_of_every_length_equal_all_pairs(spark):
    r = random.Random(12)
    lines = []
    for size in range(1, 61):
        base = [r.choice("abcdeé ") for _ in range(size - 1)] + ["x"]
        for edits in (0, 0, 1, 1, 2, 2, 3):
            line = list(base)
            for _ in range(edits):
                at = r.randrange(len(line))
                line[at : at + 1] = r.choice([[], ["z"], [line[at], "y"]]) if len(line) > 1 else ["z"]
            lines.append("".join(line))
    lines = [line for line in lines if line.strip()]
    docs = [(i, "\n".join(lines[i::50]), "kept", "kept") for i in range(50)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, dropped string, row_key string")
    ids = {x.line: x.id for x in spark.createDataFrame([(x,) for x in set(lines)], "line string").select("line", F.xxhash64("line").alias("id")).collect()}
    alike = {
        a for a in ids for b in ids
        if ids[b] < ids[a] and abs(len(a) - len(b)) <= 2 and _distance(a, b) <= min(2, min(len(a), len(b)) // 12)
    }
    found = line_dedup.without_repeated_lines(frame).collect()
    assert Counter(x for row in found for x in row.text.split("\n") if x) == Counter(set(lines) - alike)
    assert sum(row.n_dropped for row in found) == len(lines) - len(set(lines) - alike)
    assert len(alike) > 100 and all(row.dropped == row.row_key == "kept" for row in found)


def test_near_copies_that_share_segments_are_not_all_paired(spark):
    """Long lines with a few changed words each share segments, but hardly ever two."""
    r = random.Random(4)
    words = ["".join(r.choices("abcdefghij", k=6)) for _ in range(60)]
    lines = []
    for _ in range(300):
        line = list(words)
        for at in r.sample(range(60), 5):
            line[at] = "".join(r.choices("abcdefghij", k=6))
        lines.append(" ".join(line))
    texts = spark.createDataFrame(list(enumerate(lines)), "id long, line string").withColumn("parity", F.lit(0))
    keys = [texts.select("id", F.explode(line_dedup._keys(F.col("line"), 2, probes)).alias("key")) for probes in (False, True)]
    once, twice = (
        x.alias("x").join(y.alias("y"), F.expr("x.key = y.key and x.id < y.id")).count()
        for x, y in (keys, [line_dedup._closer(texts, k, 2, probes) for k, probes in zip(keys, (False, True))])
    )
    assert once > 1000 and twice < once / 4


def test_stored_length_gives_the_same_keys(spark):
    line = spark.createDataFrame([("a line of some length",), ("ñandú, wörter und mehr",)], "line string").withColumn("n", F.length("line"))
    for probes in (False, True):
        found = line.select(line_dedup._keys(F.col("line"), 2, probes).alias("counted"), line_dedup._keys(F.col("line"), 2, probes, F.col("n"))).collect()
        assert all(counted == stored for counted, stored in found)
