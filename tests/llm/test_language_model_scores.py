"""The filter's scores against a plain dictionary model. All texts are made up for the tests."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from salesmart.llm import filter_lm, queries, trusted_ratio

WORDS = "river stone light of and the house garden market morning rain window letter".split()


def plain_scores(texts, training):
    """log10 probability of each text under word and pair counts held in memory."""
    sequences = [[*t.lower().split(), None] for t in training]
    words = Counter(w for s in sequences for w in s)
    pairs = Counter(p for s in sequences for p in pairwise(s))
    total, once, twice = sum(words.values()), *(sum(n == i for n in words.values()) for i in (1, 2))
    unseen = max(once, 1) / (total + 1)
    each = unseen / max(1.0, once * (once - 1) / (2 * (twice + 1)))
    out = []
    for text in texts:
        score, before = 0.0, None
        for i, word in enumerate([*text.lower().split(), None]):
            p = (1 - unseen) * words[word] / total if words[word] else each
            if i:
                n = pairs[before, word]
                p = (filter_lm.PRIOR * p + (2 ** int(math.log2(n)) if n else 0)) / (words[before] + filter_lm.PRIOR)
            score += math.log10(p)
            before = word
        out.append(score)
    return out


def test_scores_equal_a_plain_model_and_nonsense_scores_lowest(spark):
    r = random.Random(8)
    rare = [f"w{i}" for i in range(400)]
    texts = [" ".join(r.choice(WORDS) if r.random() < 0.9 else r.choice(rare) for _ in range(60)) for _ in range(120)]
    nonsense = [" ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(60)) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts + nonsense)), "doc_id long, text string").repartition(3)
    found = {x.doc_id: x.score for x in filter_lm.scored(docs, docs.where("doc_id < 100"), ["doc_id"]).collect()}
    want = plain_scores(texts + nonsense, texts[:100])
    assert [found[i] for i in range(len(want))] == pytest.approx(want, rel=0.01)
    assert max(found[i] for i in range(120, 130)) < min(found[i] for i in range(120))


def test_columns_of_the_text_reports(spark, odd_dir):
    scores = queries.held_out_scores(spark, odd_dir)
    assert scores.columns[:7] == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rules = queries.trusted_ratios(spark, odd_dir)
    assert rules.columns[-3:] == ["base_failed", "kept", "log_ratio"]
    row = rules.where("kept").first()
    assert row.log_ratio >= -0.8 and not row.base_failed
    assert trusted_ratio.ADDED.startswith("n_words long")
