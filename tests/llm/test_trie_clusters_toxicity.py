"""Prefix trees and centroids against brute force, toxicity on texts it never saw.

All conversations, vectors, texts and labels are made up for the tests.
"""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import centroids, prefix_trie, queries, toxicity

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected_tree(rows, other, head):
    """The same tree from rebuilt conversations held in memory."""
    stored = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            stored.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(turns)] for c, turns in stored.items()}
    rebuilt = {c: tuple(stored.get(other(c), [])[: head(c)] + turns[head(c) :]) for c, turns in stored.items()}
    members, children = {}, {}
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children.get(prefix, [])
        leaves[prefix] = sum(leaves[p] for p in below) or 1
        saved[prefix] = sum(saved[p] for p in below) + (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    out = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        counts = (len(convs), len(children.get(prefix, [])), leaves[prefix], saved[prefix])
        out.append((min(convs), len(prefix), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    out = []
    for conv in range(60):
        for turn in range(r.randrange(0, 9)):
            out.append((conv * 7, turn, r.choice(["user", "assistant"]), r.choice(["yes", "no", "é" * 3, "", None]), "own"))
    out += [(500, turn, "user", "again", "own") for turn in range(400)]  # most turns belong to one conversation
    out += [(501, turn, "user", "again", "own") for turn in range(300)]
    out += [(3, None, "user", "before", None), (3, 0, "user", "b", None), (3, 0, "user", "a", None), (None, 0, "user", "lost", None)]
    return out + [out[5], (9, 1, None, None, None)]


@pytest.mark.parametrize("slices", ["true", "false"])
def test_prefix_tree_equals_rebuilt_conversations(spark, rows, slices):
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    other, head = F.expr("conv_id - conv_id % 100"), F.crc32(F.col("conv_id").cast("string")) % 6
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", slices)
    try:
        found = prefix_trie.prefix_tree(turns, other, head)
        got = sorted(map(tuple, found.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == expected_tree(rows, lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)


def test_prefixes_that_collide_are_fingerprinted_anew(spark):
    rows = [(1, 0, "user", "a", None), (1, 1, "user", "b", None), (2, 0, "user", "b", None), (2, 1, "user", "a", None)]
    turns = spark.createDataFrame(rows, TURNS)
    blind = np.ones(4, np.uint64)  # ignores the order of turns
    found = prefix_trie.prefix_tree(turns, draws=iter([blind, prefix_trie.multipliers(1)]))
    assert sorted(map(tuple, found.collect()), key=str) == expected_tree(rows, lambda c: c, lambda c: 0)
    with pytest.raises(ValueError):
        prefix_trie.prefix_tree(turns, draws=iter([blind]))


def test_long_lists_of_ends_are_hashed_in_pieces(spark):
    rows = [(conv, 0, "user", "hello", None) for conv in range(3 * prefix_trie.PIECE + 1)]
    found = prefix_trie.prefix_tree(spark.createDataFrame(rows, TURNS))
    assert sorted(map(tuple, found.collect()), key=str) == expected_tree(rows, lambda c: c, lambda c: 0)
    assert prefix_trie.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_centroids_equal_plain_rounds(spark):
    random_ = np.random.default_rng(1)
    vectors = [(i, v.tolist(), "x") for i, v in enumerate(random_.normal(0, 0.2, (90, 4)).round(3))]
    vectors += [(90 + i, vectors[0][1], "copy") for i in range(40)]
    odd = [(200, None, ""), (201, [1.0, None, 0.0, 0.0], ""), (202, [float("nan")] * 4, ""), (203, [float("inf"), 0.0, 0.0, 0.0], ""), (204, [1.0], "")]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, cluster string").repartition(3)
    got = {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in centroids.clustered(table, k=7, rounds=3, width=4).collect()}

    codes = np.floor(256 * np.array([v[1] for v in vectors])).astype(int)
    order = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = codes[order[:7]]
    for turn in range(4):
        far = ((codes[:, None] - centres) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        if turn < 3:
            centres = np.array([codes[nearest == k].sum(axis=0) // max(1, (nearest == k).sum()) if (nearest == k).any() else c for k, c in enumerate(centres)])
    least = far.min(axis=1)
    want = {i: (k, least[i], least[nearest == k].sum(), least.sum(), centres[k].tolist()) for i, k in enumerate(nearest)}
    assert got == want
    assert centroids.clustered(table.limit(0), width=4).count() == 0
    assert centroids.clustered(table.where("vec_id < 3"), width=4).count() == 3


def test_toxic_words_are_learned_and_found_in_long_texts(spark):
    random_ = random.Random(2)
    plain = "river stone light the house garden market morning rain window letter".split()
    texts = [" ".join(random_.choice(plain) for _ in range(random_.choice([30, 400]))) for _ in range(600)]
    toxic = [i % 5 == 0 for i in range(600)]
    texts = [t.replace("stone", "you blockhead", 2).replace("rain", "Nitwit", 2) if bad else t for t, bad in zip(texts, toxic)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)] + [(900, None, ""), (901, "", ""), (None, "x", ""), (3, texts[3], "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic) if i < 400] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.trained(docs, labels, per_class=60)
    found = toxicity.scored(docs, model).collect()
    assert len(found) == 604 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    unseen = [(r.predicted, int(toxic[r.doc_id])) for r in found if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    assert {r.predicted for r in found if not r.text} == {0}


def test_toxicity_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for marks, want in (([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(7, 1)], 0)):
        model = toxicity.trained(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
        assert {r.predicted for r in toxicity.scored(docs, model).collect()} == {want}
    assert toxicity.scored(docs.limit(0), model).count() == 0


def test_queries_over_a_folder(spark, odd_dir):
    tree = queries.conversation_prefixes(spark, odd_dir)
    rows = spark.read.parquet(f"{odd_dir}/conversations.parquet").collect()
    assert sorted(map(tuple, tree.collect()), key=str) == expected_tree(rows, lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)
    found = queries.vector_clusters(spark, odd_dir)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    scores = queries.document_toxicity(spark, odd_dir)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scores.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
