import random

import numpy as np

from salesmart.llm.near_dedup import COUNTERS, _sharing_rare, near_duplicates, rarest


def test_similar_sets_share_a_rare_shingle():
    draw = np.random.default_rng(5)
    counts = draw.integers(0, 50, COUNTERS)
    for _ in range(300):
        common = draw.integers(0, 2**63, draw.integers(3, 80), np.uint64)
        most = len(common) // 3
        extra = draw.integers(0, 2**63, draw.integers(0, most + 1), np.uint64)
        cut = draw.integers(0, len(extra) + 1)
        a, b = (np.unique(np.append(common, x)) for x in (extra[:cut], extra[cut:]))
        assert np.isin(rarest(a, counts, 75), rarest(b, counts, 75)).any()


def test_texts_that_differ_too_much_are_not_paired(spark):
    """Every text has 76 shingles in common with each other one, and 14 of its own."""
    common = [f"w{i}" for i in range(80)]
    texts = [(bytes([i]), " ".join(common + [f"own{i}x{j}" for j in range(14)])) for i in range(40)]
    texts.append((b"near", texts[0][1] + " more"))
    texts = spark.createDataFrame(texts, "node binary, text string")
    pairs = _sharing_rare(texts.selectExpr("node", "node as root"), texts, 75, 5).collect()
    assert [{bytes(r.a), bytes(r.b)} for r in pairs] == [{b"near", bytes([0])}]


def test_large_group_of_texts_somewhat_alike(spark):
    """Texts that share a long passage are linked only where little else follows it."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    common = draw.choices(words, k=130)
    texts = [" ".join(common + draw.choices(words, k=draw.randint(14, 70))) for _ in range(250)]
    texts += [text + " one more" for text in texts[:40]]
    sets = []
    for text in texts:
        own = text.split()
        sets.append({tuple(own[i : i + 5]) for i in range(len(own) - 4)})
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == dict(enumerate(root))
    assert 50 < len(set(root)) < 250
