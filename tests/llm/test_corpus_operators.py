"""The corpus operators against brute force, exact round trips and known answers.

All texts, labels and vectors are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import (
    byte_bpe,
    filter_lm,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    perplexity,
    substring_dedup,
    suffixes,
    trusted_ratio,
    vector_dedup,
)
from salesmart.llm.components import connected_components
from salesmart.llm.scratch import saved
from salesmart.llm.words import shingle_set, utf8

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string"
LABELS = "doc_id long, quality int, toxic int"


def _text(random_, words=120, vocabulary="river stone light of and the house garden market morning rain".split()):
    return " ".join(random_.choice(vocabulary) + random_.choice(["", "s", "ed", ""]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    base = _text(r, 150)
    near = base.split()
    near[70] = "changed"
    texts = [_text(r) for _ in range(30)] + [base, base, " ".join(near), base + "\n" + _text(r, 20)]
    texts += [None, "", " \n\t", "one two three", "One two THREE", "é" * 500, "x" * 30000, "### $$$ %%% ||| " * 30]
    out = [(i, t, "en" if i % 9 else None, ["a", "b", None][i % 3], "kept") for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[30], "en", "a", None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, 1, 0) for i in range(28)] + [(41, 0, 0), (None, 1, 0)], LABELS)


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = [set(shingle_set(utf8(r[1])).tolist()) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    found = near_dedup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert near_dedup.near_duplicates(empty).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_edit_distance_equals_levenshtein(spark):
    r = random.Random(3)
    pairs = []
    for _ in range(400):
        a = [r.choice("abé") for _ in range(r.randint(4, 30))]
        b = list(a)
        for _ in range(r.randint(0, 4)):
            b[r.randrange(len(b)) : r.randrange(len(b)) + 1] = r.choices("abé", k=r.randint(0, 2))
            b += ["a"] * (4 - len(b))
        pairs.append(("".join(a), "".join(b)))
    frame = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2):
        ours = line_dedup.within_edits(F.col("a"), F.col("b"), edits)
        assert frame.where(ours != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_repeated_and_like_lines_go_once(spark, empty):
    line = "all rights in this invented notice are reserved by nobody"
    texts = [f"first\n{line}\nend", f"{line}\nsecond", f"third\n{line[:-1]}!", "short\n\nshort\n\nshore", None, ""]
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    out = line_dedup.without_repeated_lines(frame).orderBy("doc_id").collect()
    assert sum(r.n_dropped for r in out) == 3 and sum(line[:-1] in (r.text or "") for r in out) == 1
    assert [r.text for r in out[3:]] == ["short\n\n\nshore", None, ""] and "first" in out[0].text and "end" in out[0].text
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_suffix_order_and_common_prefixes():
    r = np.random.default_rng(1)
    for trial in range(300):
        text = r.integers(0, r.integers(1, 5), r.integers(0, 40))
        text = np.tile(text, 3) if trial % 3 == 0 else text
        order = suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = suffixes.common_prefixes(text, order) if len(text) else []
        for a, b in zip(order[:-1], order[1:]):
            same = [x == y for x, y in zip(text[a:], text[b:])] + [False]
            assert shared[b] == same.index(False)


def test_suffix_order_with_many_symbols():
    r = np.random.default_rng(2)
    some = r.permutation(3000)
    for text in (r.integers(0, 2000, 9000), np.tile(some, 3), np.append(np.repeat(some, 2), some)):
        order = suffixes.suffix_array(text).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_shared_anchors_are_not_sorted_byte_by_byte(monkeypatch):
    r, lengths = np.random.default_rng(5), []
    monkeypatch.setattr(substring_dedup, "suffix_array", lambda text: lengths.append(len(text)) or suffixes.suffix_array(text))
    size, anchor = substring_dedup.LENGTH, substring_dedup.ANCHOR
    rows = []
    for number in range(40):
        core, sides = r.bytes(anchor), [r.bytes(104) for _ in range(3)]
        # the second piece differs from the first in its tenth byte, the third on both sides
        other = sides[0][:9] + bytes([sides[0][9] ^ 1]) + sides[0][10:]
        for left, right in ((sides[0], sides[1]), (other, sides[1]), (sides[2], sides[0])):
            rows.append({"anchor": number, "content": len(rows), "n": 1, "place": len(left), "piece": left + core + right})
    found = substring_dedup._sorted(pa.Table.from_pylist(rows)).to_pylist()
    strings = len(rows[0]["piece"]) - size + 1
    assert {f["content"]: f["runs"] for f in found} == {i: [10, strings] for i in range(len(rows)) if i % 3 < 2}
    assert sum(lengths) < 0.75 * sum(len(row["piece"]) for row in rows)


@pytest.mark.parametrize("array_bytes", [1 << 20, 1500, 1])
def test_repeated_strings_are_cut(docs, rows, empty, monkeypatch, array_bytes):
    monkeypatch.setattr(substring_dedup, "ARRAY_BYTES", array_bytes)
    r = random.Random(9)
    passage = _text(r, 60)
    # passages of about the length that counts, in different surroundings
    shared = [(i, _text(r, 30) + passage[i % 3 : 150 + i * 3] + _text(r, 30), None, None, None) for i in range(100, 130)]
    shared = [(i, t.replace(passage[:150], passage[: 130 + i]), *rest) for i, t, *rest in shared]
    rows, docs = rows + shared, docs.union(docs.sparkSession.createDataFrame(shared, SCHEMA))
    texts = [utf8(r[1]) for r in rows]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for row, t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        want[(row[0], len(t), bytes(b for b, g in zip(t, gone) if not g))] += 1
    found = substring_dedup.without_repeats(docs, ["doc_id"]).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == want
    assert substring_dedup.without_repeats(empty, ["doc_id"]).count() == 0


def test_every_stretch_of_the_mix_keeps_its_shares(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(mixing, "UNITS", 64)
    r = random.Random(2)
    for _ in range(20):
        blocks = {i: r.randint(1, 200) for i in range(r.randint(1, 6))}
        placed = set()
        for sources, _, length in mixing.phases(blocks, {i: r.random() + 0.01 for i in blocks}):
            units, count = {k: u for k, u, _ in sources}, Counter()
            for low in range(0, length, 64):  # each stretch is worked out on its own
                for k, block, slot in mixing.placed(sources, low, min(length, low + 64)):
                    count[k] += 1
                    placed |= {(k, block)} if block < blocks[k] else set()
                    assert all(abs(count[j] - (slot + 1) * u / mixing.UNITS) < 1 for j, u in units.items())
        assert len(placed) == sum(blocks.values())
    monkeypatch.undo()
    found = mixing.mixed(docs, {"a": 2, "b": 1}, block_bytes=500)
    assert Counter(x.doc_id for x in found.collect()) == Counter(x[0] for x in rows)
    assert mixing.in_order(found).columns == docs.columns and mixing.mixed(empty).count() == 0


def test_tokens_keep_the_order_of_the_mix(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "")
    monkeypatch.setattr(byte_bpe, "broadcast_vocabulary", lambda spark, path: None)
    monkeypatch.setattr(byte_bpe, "encode", lambda docs, vocabulary: docs)
    r = random.Random(7)
    data = [(i, _text(r, r.randint(5, 900)), "en", "ab"[i % 3 == 0], None) for i in range(300)]
    docs = spark.createDataFrame(data, SCHEMA)
    want = [x.doc_id for x in mixing.mixed(docs).orderBy("slot", "position").collect()]
    mix = saved(corpus_pipeline.mix_sources(spark, docs, ""))
    # stored files come back in any order
    tokens = corpus_pipeline.encode_texts(spark, mix.repartition(5), "")
    assert [x.doc_id for x in tokens.collect()] == want
    assert [x.doc_id for x in saved(tokens).orderBy("mix_slot", "mix_position").collect()] == want


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = byte_bpe.broadcast_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=vocabulary.value.ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, vocabulary)
    assert all(r.ids == other.encode_ordinary(r.text or "") for r in encoded.collect())
    assert all(bytes(r.decoded) == utf8(r.text) for r in byte_bpe.decode(encoded, vocabulary).collect())


def test_quality_by_perplexity_and_by_ratio(docs, labels, empty):
    for judged in (perplexity.judged, trusted_ratio.judged):
        kept = {r.doc_id: r.kept for r in judged(docs, labels, ["doc_id", "lang"]).collect()}
        assert all(kept[i] for i in range(30)) and not kept[41] and not kept[35]
        assert judged(empty, labels).count() == 0
        assert judged(docs, labels.limit(0)).count() == docs.count()


def test_clean_texts_of_a_rare_language_are_kept(spark):
    r = random.Random(6)
    rare = "reka kamen svetlo hisa vrt trg jutro dez".split()
    data = [(i, _text(r, 200), "en", None, None) for i in range(300)] + [(i, _text(r, 200, rare), "sl", None, None) for i in range(300, 400)]
    trusted = spark.createDataFrame([(i, 1, 0) for i in range(308)], LABELS)
    found = perplexity.judged(spark.createDataFrame(data, SCHEMA), trusted, ["doc_id", "lang"])
    assert found.where("lang = 'sl' and kept").count() >= 97


def test_all_trusted_text_counts(spark):
    frame = spark.range(60_000).selectExpr("id as doc_id", "format_string('%04x', id) as text", "1 as quality", "0 as toxic")
    found = trusted_ratio.judged(frame.select("doc_id", "text"), frame.select("doc_id", "quality", "toxic"), ["doc_id"])
    assert found.where("log_ratio < -0.8").count() == 0


def test_counts_of_a_text():
    text = "a b c d e f g h\na b c d e f g h\nx #1 é\n\n"
    assert trusted_ratio.text_counts(text) == (19, 20, 1, 1, 16)
    assert trusted_ratio.text_counts("") == (0, 0, 0, 0, 0)


def test_language_model_base_and_score(docs, rows, empty):
    training = docs.where("doc_id < 25")
    counts = Counter(w for r in rows if r[0] is not None and r[0] < 25 for w in [*(r[1] or "").encode().lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    found = filter_lm.scored(docs, training, ["doc_id"]).where("doc_id is not null").collect()
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        tokens = [*(texts[r.doc_id] or "").encode().lower().split(), None]
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert filter_lm.scored(empty, empty, ["doc_id"]).count() == 0


def test_rare_pairs_count_in_a_large_corpus(spark):
    texts = ["the " * 600_000, *["zephyr quartz"] * 3, "quartz zephyr"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in filter_lm.scored(frame, frame.where("doc_id < 4"), ["doc_id"]).collect()}
    assert score[1] == score[2] > score[4] + 1e-6


def test_filter_never_forgets_a_count():
    keys = np.arange(1, 5000, dtype=np.uint64)
    counts = np.random.default_rng(1).integers(1, 1000, len(keys))
    stored = filter_lm.LogBloom(keys, counts)
    read = stored.counts(keys)
    assert (read >= 2.0 ** np.floor(np.log2(counts))).all() and (read <= counts).mean() > 0.9
    assert (stored.counts(keys + np.uint64(10**6)) > 0).mean() < 0.05


def test_languages_of_texts_never_seen(spark):
    r = random.Random(4)
    words = {"en": "the and with this from they house water".split(), "de": "der und mit dieser von sie haus wasser".split()}
    data = [(i, _text(r, 30, words[k]), k, None, None) for i, k in enumerate(["en", "de"] * 60)]
    frame = spark.createDataFrame([*data, (500, "123 !!", None, None, None), (501, None, None, None, None)], SCHEMA)
    found = language_id.identified(frame, language_id.trained(frame.where("doc_id < 80")), ["doc_id", "lang"]).collect()
    assert all(x.lang_pred == (x.lang or "und") and 0 <= x.score <= 1 for x in found)


def test_near_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 16))
    x = np.repeat(centres, 5, axis=0) + r.normal(scale=0.12, size=(200, 16))
    x[7] = x[6]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(200, dtype=bool)
    links = sum(found[i].n_links for i in range(200))
    assert 0.9 * near.sum() <= links <= near.sum() and found[7].component_id <= 6
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903))


def test_links_inside_a_large_group_of_near_vectors(spark):
    r = np.random.default_rng(8)
    x = r.normal(size=(3000, 64))
    centre = r.normal(size=64)
    x[::3] = centre / np.linalg.norm(centre) + r.normal(scale=0.2 / 8, size=(1000, 64))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum() - len(x)
    links = sum(r.n_links for r in vector_dedup.near_vectors(frame).collect())
    assert near > 100_000 and 0.9 * near <= links <= near


def test_digest_of_tokens_is_plain_sha256(spark):
    listed = F.sha2(F.concat_ws(",", F.array(F.lit(5), F.lit(17)).cast("array<string>")), 256)
    assert spark.range(1).select(listed).first()[0] == hashlib.sha256(b"5,17").hexdigest()
