"""Sales to win back from lines that cleaning drops, and how long resends take.

Cleaning judges a sale by the first line of its id. If that line is bad, a later
valid copy is lost with it; `recovered_sales` finds those, and `repaired_sales` those
where the bad line itself tells what was sold. All jobs
reduce the feed per id with partial aggregates, so an id sent again
millions of times reaches each shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY, ratio
from ..functions.ordering import sequence
from ..functions.parsing import parse_money, parse_quantity, parse_timestamp
from .cleaning import TYPED_LINES_SQL, judged_lines

PERCENTILES = (50, 90, 99)


def recovered_sales(raw: DataFrame) -> DataFrame:
    """Per sale id whose first line is bad: the reason, and its earliest later line that passes every rule."""
    line = F.struct("feed_seq", "ts", "product", "category", "unit_price", "quantity", "total", "supplier_id")
    per_id = (
        judged_lines(raw.filter(F.col("sale_id").isNotNull()))
        .groupBy("sale_id")
        .agg(
            F.min(F.struct("feed_seq", "reason")).alias("first"),
            F.min(F.when(F.col("reason").isNull(), line)).alias("valid"),
        )
    )
    return per_id.filter("first.reason IS NOT NULL AND valid IS NOT NULL").select("sale_id", "first.reason", "valid.*")


def resend_delays(raw: DataFrame) -> DataFrame:
    """(till_day, sale_id, delay, n): how many lines of an id came `delay` seconds after its first line.

    till_day is the date of the first line's time, null if that can't be read.
    """
    lines = raw.filter(F.col("sale_id").isNotNull()).groupBy("sale_id", "received_at")
    lines = lines.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("feed_seq", "ts")).alias("line"))
    firsts = lines.groupBy("sale_id").agg(
        F.min(F.struct("line.feed_seq", "line.ts", "received_at")).alias("first"), F.sum("n").alias("copies")
    )
    resent = firsts.filter("copies > 1").select("sale_id", F.col("first.ts").alias("ts"), F.col("first.received_at").alias("began"))
    # The first line itself is no resend.
    itself = F.when(F.col("received_at") == F.col("began"), 1).otherwise(0)
    delay = F.expr("timestampdiff(SECOND, began, received_at)")
    return (
        lines.join(resent, "sale_id")
        .select(F.to_date(parse_timestamp(F.col("ts"))).alias("till_day"), "sale_id", delay.alias("delay"), (F.col("n") - itself).alias("n"))
        .filter("n > 0")
    )


def resend_delay_profile(raw: DataFrame) -> DataFrame:
    """Per till day: ids sent again, resends, and exact percentiles of their delays in seconds.

    Delays are counted per value first and running counts then give the percentiles, so
    no day's delays are gathered in one place.
    """
    delays = resend_delays(raw)
    counts = delays.groupBy("till_day", "delay").agg(F.sum("n").alias("n"))
    ranked = sequence(counts, [F.asc("delay")], "place", within=("till_day",), running=("n", "up_to"), total="resends")
    points = [F.min(F.when(F.col("up_to") * 100 >= F.col("resends") * p, F.col("delay"))).alias(f"p{p}_seconds") for p in PERCENTILES]
    profile = ranked.groupBy("till_day").agg(F.max("resends").alias("resends"), *points, F.max("delay").alias("max_seconds"))
    # An id has one till day, so its distinct ids can be counted apart.
    ids = delays.groupBy("till_day", "sale_id").agg(F.lit(1).alias("one")).groupBy("till_day").agg(F.count("one").alias("resent_ids"))
    both = profile.join(ids.withColumnRenamed("till_day", "_day"), F.col("till_day").eqNullSafe(F.col("_day")))
    return both.select("till_day", "resent_ids", "resends", *(f"p{p}_seconds" for p in PERCENTILES), "max_seconds").orderBy("till_day")


# Sales repaired from the line itself ----------------------------------------------------------

_OTHER_NUMBER = r"^(S/ *)?(-?[0-9]+([.,][0-9]+)?)\z"
_OTHER_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
REPAIRABLE = ("bad_ts", "bad_quantity", "missing_amount")


def _plain(text: Column) -> Column:
    """The number in text with a currency mark or a decimal comma, written plainly."""
    return F.translate(F.regexp_extract(text, _OTHER_NUMBER, 2), ",", ".")


def _plain_time(text: Column) -> Column:
    """d/M/yyyy H:mm as yyyy-MM-dd HH:mm:ss."""
    part = [F.regexp_extract(text, _OTHER_TIME, i) for i in range(1, 6)]
    day, month, hour = (F.lpad(part[i], 2, "0") for i in (0, 1, 3))
    written = F.concat(part[2], F.lit("-"), month, F.lit("-"), day, F.lit(" "), hour, F.lit(":"), part[4], F.lit(":00"))
    return F.when(text.rlike(_OTHER_TIME), written)


def repaired_sales(raw: DataFrame) -> DataFrame:
    """Per sale id lost to an oddly written or missing field: its first line, with what the line itself tells.

    Numbers may have a currency mark and a decimal comma, times another layout; one missing
    amount follows from the other two. Ids with a valid later copy are left to `recovered_sales`.
    """
    kept = ("ts", "unit_price", "quantity", "total", "product", "category", "supplier_id")
    written = F.struct(*(F.col(c).alias(c) for c in kept)).alias("written")
    judged = judged_lines(raw.filter(F.col("sale_id").isNotNull()).withColumn("written", written))
    # Few lines can be repaired; only these are kept whole, and of all others just their place in the feed.
    place = F.coalesce("feed_seq", F.lit(-(2**63)))  # lines without one come first
    per_id = judged.groupBy("sale_id").agg(F.min(place).alias("place"), F.count_if(F.col("reason").isNull()).alias("valid"))
    broken = judged.filter(F.col("reason").isin(*REPAIRABLE)).groupBy("sale_id")
    broken = broken.agg(F.min(F.struct(place.alias("place"), "reason", "written", "feed_seq")).alias("first"))
    lost = broken.join(per_id.filter("valid = 0"), "sale_id").filter("first.place = place")
    lines = lost.select("sale_id", "first.feed_seq", "first.written.*")
    read = {"ts": (parse_timestamp, _plain_time), "unit_price": (parse_money, _plain), "quantity": (parse_quantity, _plain), "total": (parse_money, _plain)}
    typed = lines.withColumns({f"_{c}": parse(F.col(c)) for c, (parse, _) in read.items()})
    typed = typed.withColumns({f"_{c}2": F.coalesce(f"_{c}", parse(other(F.col(c)))) for c, (parse, other) in read.items()})
    price, quantity, total = (F.col(c) for c in ("_unit_price2", "_quantity2", "_total2"))
    whole = F.try_mod(total, price) == 0
    typed = typed.withColumns(
        {
            "_unit_price3": F.coalesce(price, ratio(total, quantity, 2).cast(MONEY)),
            "_quantity3": F.coalesce(quantity, F.when(whole, ratio(total, price, 0)).try_cast("int")),
            "_total3": F.coalesce(total, (price * quantity).try_cast(MONEY)),
            "_ts3": F.col("_ts2"),
        }
    )
    repaired = F.concat_ws(",", *(F.when(F.col(f"_{c}").isNull(), F.lit(c)) for c in read))
    out = typed.select(
        "sale_id", repaired.alias("repaired"), "feed_seq", F.col("_ts3").alias("ts"), "product", "category",
        F.col("_unit_price3").alias("unit_price"), F.col("_quantity3").alias("quantity"), F.col("_total3").alias("total"), "supplier_id",
    )
    return out.dropna(subset=["ts", "unit_price", "quantity", "total"]).filter("total > 0")


# The same results as DuckDB SQL over pos_lines; the tests compare them.

RECOVERED_SALES_SQL = f"""
    WITH judged AS (
        SELECT *, CASE WHEN ts_v IS NULL THEN 'bad_ts' WHEN quantity_v IS NULL THEN 'bad_quantity'
            WHEN unit_price_v IS NULL OR total_v IS NULL THEN 'missing_amount'
            WHEN total_v <= 0 THEN 'not_positive' END AS reason
        FROM ({TYPED_LINES_SQL}) WHERE sale_id IS NOT NULL
    )
    SELECT f.sale_id, f.reason, v.feed_seq, v.ts_v AS ts, v.product, v.category, v.unit_price_v AS unit_price,
        v.quantity_v AS quantity, v.total_v AS total, v.supplier_id
    FROM judged f JOIN judged v ON f.sale_id = v.sale_id AND f.copy_no = 1 AND f.reason IS NOT NULL AND v.reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY v.sale_id ORDER BY v.feed_seq) = 1
"""

RESEND_DELAY_PROFILE_SQL = f"""
    WITH copies AS (
        SELECT sale_id, copy_no, received_at, first_value(received_at) OVER w AS began, first_value(ts_v) OVER w AS first_ts
        FROM ({TYPED_LINES_SQL}) WHERE sale_id IS NOT NULL WINDOW w AS (PARTITION BY sale_id ORDER BY feed_seq)
    ), delays AS (
        SELECT CAST(first_ts AS DATE) AS till_day, sale_id,
            CAST(trunc((epoch_us(received_at) - epoch_us(began)) / 1000000) AS BIGINT) AS delay
        FROM copies WHERE copy_no > 1
    )
    SELECT till_day, count(DISTINCT sale_id) AS resent_ids, count(*) AS resends,
        quantile_disc(delay, 0.5) AS p50_seconds, quantile_disc(delay, 0.9) AS p90_seconds,
        quantile_disc(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
    FROM delays GROUP BY till_day
"""
