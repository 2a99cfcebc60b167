"""Removal of lines that repeat, exactly or within a few edits, across a corpus.

Lines are split into one segment more than the edits allowed: two lines within
that distance share at least one segment, nearly in place. Each distinct line
lists its segments under its length; each longer or equal line looks up the few
substrings that could match. Lines that meet must match once more in what is left of them,
so that a segment shared by very many lines doesn't pair them all. Those that do are compared by a banded
bit-parallel edit distance. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import only_result_stays, saved


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment i of edits + 1; the last ones take the remainder."""
    parts = edits + 1
    base, extra = F.floor(length / parts), length % parts
    longer_before = F.greatest(F.lit(0), F.lit(i) - (F.lit(parts) - extra))
    return F.lit(i) * base + longer_before, base + F.when(F.lit(i) >= F.lit(parts) - extra, 1).otherwise(0)


def _matches(line: Column, edits: int, probes: bool, length: Column | None = None) -> list[tuple[Column, Column, Column]]:
    """Hash, start (from 0) and length of each of a line's own segments.

    With `probes`: of each substring that could equal a segment of a line no longer than it.
    A stored `length` saves counting the line's characters for every key.
    """
    n, found = F.length(line) if length is None else length, []
    for delta in range(edits + 1 if probes else 1):
        for i in range(edits + 1):
            start, size = _segment(n - delta, i, edits)
            low, high = max(-i, delta - (edits - i)), min(i, delta + (edits - i))
            for move in range(low, high + 1) if probes else (0,):
                at, size = (start + move).cast("int"), size.cast("int")
                found.append((F.xxhash64(F.substring(line, at + 1, size), n - delta, F.lit(i)), at, size))
    return found


def _keys(line: Column, edits: int, probes: bool, length: Column | None = None) -> Column:
    return F.array(*(key for key, _, _ in _matches(line, edits, probes, length)))


def _closer(texts: DataFrame, found: DataFrame, edits: int, probes: bool) -> DataFrame:
    """Keys for two matches instead of one: (id, parity, n, key).

    `found` holds the keys (id, key) that lines of `texts` share with others. Without the part
    that matches, two lines are still within `edits` edits, so what is left of them
    must match in one of its own segments too.
    """
    line = F.col("line")
    rests = F.array(
        *(
            F.struct(key.alias("key"), F.concat(F.substring(line, F.lit(1), at), F.substring(line, at + size + 1, F.length(line))).alias("rest"))
            for key, at, size in _matches(line, edits, probes)
        )
    )
    shared = F.filter(rests, lambda x: F.array_contains("shared", x["key"]))
    both = F.transform(shared, lambda x: F.transform(_keys(x["rest"], edits, probes), lambda key: F.xxhash64(x["key"], key)))
    # a line has a dozen keys at most
    keys = found.groupBy("id").agg(F.collect_set("key").alias("shared"))
    return texts.join(keys, "id").select("id", "parity", F.length("line").alias("n"), F.explode(F.array_distinct(F.flatten(both))).alias("key"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def within_edits(a: Column, b: Column, edits: int, allowed: Column | None = None) -> Column:
    """Whether texts a and b are within `edits` edits of each other, or within `allowed` if that is less.

    Only the diagonals within `edits` of the main one are followed: for each
    character of b, one number holds their rises (up) and falls (down) as bits.
    Both texts must be longer than `edits`.
    """
    width = 2 * edits + 2
    full, top = (1 << width) - 1, 1 << (width - 1)
    m, n = F.length(a), F.length(b)
    start = F.struct(
        F.lit(full & ~((1 << (edits + 1)) - 1)).cast("long").alias("up"),
        F.lit(0).cast("long").alias("down"),
        F.lit(edits).alias("distance"),
        F.lit(top >> 1).cast("long").alias("edge"),
    )

    def column(chars: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            def equal(k: int) -> Column:
                return F.when(F.get(chars["a"], i + (edits - width + 1 + k)) == F.get(chars["b"], i), 1 << k).otherwise(0)

            def diagonals(eq: Column) -> Column:
                carried = (eq.bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"])
                return carried.bitwiseOR(eq).bitwiseOR(s["down"]).bitwiseAND(F.lit(full))

            def moved(same: Column) -> Column:
                right = s["down"].bitwiseOR(F.lit(full) - same.bitwiseOR(s["up"]))
                left = same.bitwiseAND(s["up"])
                half = F.shiftright(same, 1)
                on_diagonal = i < m - edits
                costs = F.when(on_diagonal, F.when(same.bitwiseAND(F.lit(top)) == 0, 1).otherwise(0)).otherwise(
                    F.when(right.bitwiseAND(s["edge"]) != 0, 1).when(left.bitwiseAND(s["edge"]) != 0, -1).otherwise(0)
                )
                return F.struct(
                    left.bitwiseOR(F.lit(full) - half.bitwiseOR(right.bitwiseAND(F.lit(full)))).alias("up"),
                    half.bitwiseAND(right).alias("down"),
                    (s["distance"] + costs).alias("distance"),
                    F.when(on_diagonal, s["edge"]).otherwise(F.shiftright(s["edge"], 1)).alias("edge"),
                )

            eq = reduce(lambda x, y: x + y, map(equal, range(width))).cast("long")
            return _let(_let(eq, diagonals), moved)

        return F.aggregate(F.sequence(F.lit(0), n - 1), start, step, lambda s: s["distance"])

    chars = F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b"))
    return F.when(F.abs(m - n) > edits, False).otherwise(_let(chars, column) <= (edits if allowed is None else F.least(F.lit(edits), allowed)))


def _cut(pair: Column, head: bool, block: int = 16) -> Column:
    """Fields a and b without the equal blocks they start (or end) with; at least one block of each stays.

    The distance between what is left is the distance between the whole texts.
    """
    shorter = F.least(F.length(pair["a"]), F.length(pair["b"]))
    most = F.greatest(F.floor(shorter / block) - 1, F.lit(0)).cast("int")

    def equal(i: Column) -> Column:
        start = i * block + 1 if head else -(i + 1) * block
        return F.substring(pair["a"], start, F.lit(block)) == F.substring(pair["b"], start, F.lit(block))

    blocks = F.slice(F.sequence(F.lit(0), most), F.lit(1), most)
    count = F.aggregate(blocks, F.lit(0), lambda n, i: F.when((n == i) & equal(i), n + 1).otherwise(n))

    def rest(n: Column) -> Column:
        start = n * block + 1 if head else F.lit(1)
        return F.struct(*(F.substring(pair[c], start, F.length(pair[c]) - n * block).alias(c) for c in "ab"))

    return _let(count, rest)


def _parity(line: str) -> Column:
    """64 bits, each for whether some characters occur an odd number of times.

    An edit turns at most two bits, so lines within k edits differ in 2 * k bits at most.
    """
    codes = F.transform(F.split(line, ""), lambda c: F.ascii(c) % 64)
    return F.aggregate(codes, F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), c)))


@only_result_stays
def repeated_lines(docs: DataFrame, edits: int = 2, chars_per_edit: int = 12) -> DataFrame:
    """The lines to take out: (row_key, dropped), dropped being sorted line numbers from 0.

    row_key is xxhash64(doc_id, text); only texts that lose a line appear, and
    repeated rows share one answer. Lines without a word always stay. Of equal
    lines the one with the smallest (row_key, number) stays, whatever their
    length. Of two different lines that are alike the one with the smaller
    hash stays, unless it must itself give way to a third. Lines are alike within one edit for
    every `chars_per_edit` characters of the shorter one, and `edits` at most: in a
    line of a few characters any edit makes another word.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = rows.where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))
    # one row for each different line: copies add nothing to the search
    different = saved(lines.where(F.length("line") >= max(chars_per_edit, 3 * edits + 3)).select("id", "line").distinct().withColumn("n", F.length("line")))
    listed, asked = (
        different.select("id", F.explode(_keys(F.col("line"), edits, probes, F.col("n"))).alias("key")) for probes in (False, True)
    )
    # only lines that share a key with another line, without pairing them yet
    asked = saved(asked.alias("x").join(listed.alias("y"), F.expr("x.key = y.key and x.id <> y.id"), "left_semi"))
    listed = saved(listed.alias("x").join(asked.alias("y"), F.expr("x.key = y.key and x.id <> y.id"), "left_semi"))
    needed = asked.union(listed).select("id").distinct()
    texts = saved(different.join(needed, "id", "left_semi").withColumn("parity", _parity("line")))
    # lines of equal length find each other both ways, and one is enough
    close = f"x.key = y.key and x.id <> y.id and (x.n <> y.n or x.id < y.id) and bit_count(x.parity ^ y.parity) <= {2 * edits}"
    pairs = (
        _closer(texts, listed, edits, False).alias("x")
        .join(_closer(texts, asked, edits, True).alias("y"), F.expr(close))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
        .join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b")
    )
    whole = F.struct(F.col("line_a").alias("a"), F.col("line_b").alias("b"))
    cut = _let(_let(whole, lambda x: _cut(x, True)), lambda x: _cut(x, False))
    allowed = F.floor(F.least(F.length("line_a"), F.length("line_b")) / chars_per_edit)
    like = pairs.where(_let(cut, lambda x: within_edits(x["a"], x["b"], edits, allowed))).select(F.col("b").alias("id")).distinct()
    copies = lines.groupBy("id").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "pos")).alias("first"))
    answers = copies.where("n > 1").select("id", "first").join(like.withColumn("like", F.lit(True)), "id", "full")
    judged = lines.select("row_key", "pos", "id").join(answers, "id")
    gone = judged.where("like or struct(row_key, pos) <> first")
    return gone.groupBy("row_key").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))


def without_repeated_lines(docs: DataFrame, edits: int = 2, chars_per_edit: int = 12) -> DataFrame:
    """`docs` without its repeated lines (see repeated_lines), with a new column n_dropped.

    Other columns are untouched, whatever their names, except that an existing n_dropped is
    replaced. A text that loses all its lines becomes empty; a null text stays null.
    """
    docs = docs.drop("n_dropped")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    joined = rows.join(repeated_lines(docs, edits, chars_per_edit), "row_key", "left")
    between = """
        transform(array(struct(split(row.text, '\n') as l, concat(array(-1), dropped) as d)), x -> array_join(flatten(transform(
            sequence(0, size(x.d) - 1),
            j -> slice(x.l, x.d[j] + 2, coalesce(get(x.d, j + 1), size(x.l)) - x.d[j] - 1))), '\n'))[0]"""
    text = F.when(F.isnull("dropped"), F.col("row.text")).otherwise(F.expr(between))
    return joined.select(
        *((text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
