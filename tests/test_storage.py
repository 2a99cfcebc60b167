"""Stored outputs: CSV round trip, incremental batches and the feed stream."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.operators import cleaning, star, views
from salesmart.plans.incremental import CleanStore, StarStore, incremental_star, load_increments
from salesmart.plans.refresh import (
    LOAD_STAR_SQL,
    clean_sales,
    export_bundle,
    load_star,
    open_star,
    publish_from_feed,
    publish_star_tables,
    rejected_lines,
)
from salesmart.schema import CLEAN_COLUMNS
from salesmart.sources.csv_export import read_csv, write_csv
from salesmart.sources.feed import LINES_PER_TASK, read_pos_lines, session_for
from salesmart.streaming.feed_stream import daily_partials, daily_summary_from_partials, run_clean_stream

from .compare import assert_same, duck
from .fixtures import ODD_LINES, WORKED_LINES, feed, providers

LINES = WORKED_LINES + ODD_LINES


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CLEAN_COLUMNS).collect())


def test_csv_exports_read_back_exactly(spark):
    out = tempfile.mkdtemp(prefix="salesmart-csv-")
    clean = cleaning.clean_sales(feed(spark, LINES))
    dim = star.dim_product(clean)
    sup = star.dim_supplier(providers(spark))
    counts = {r.file_name: r.row_count for r in export_bundle(clean, dim, sup, out).collect()}
    assert counts == {"products": 3, "suppliers": 3, "sales": clean.count(), "daily_summary": 3}
    sales = clean.drop("feed_seq")
    back = read_csv(spark, f"{out}/sales", sales.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sales.collect()))
    back_sup = read_csv(spark, f"{out}/suppliers", sup.schema)
    assert sorted(map(tuple, back_sup.collect()), key=str) == sorted(map(tuple, sup.collect()), key=str)
    first = next(f for f in os.listdir(f"{out}/products") if f.endswith(".csv"))
    with open(f"{out}/products/{first}", "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"


def test_incremental_batches_equal_one_full_clean(spark):
    store = CleanStore(spark, tempfile.mkdtemp(prefix="salesmart-inc-"))
    first_part = feed(spark, LINES[:9])
    assert load_increments(first_part, store, batch_span=4) == 2
    everything = feed(spark, LINES)
    # A restart resumes after the last committed batch.
    assert load_increments(everything, store, batch_span=3) == 5
    assert load_increments(everything, store, batch_span=3) == 5
    expected = _rows(cleaning.clean_sales(everything))
    assert _rows(store.clean()) == expected
    # Rerunning a committed batch leaves the table unchanged.
    store.merge_batch(everything.filter("feed_seq between 5 and 8"), 1)
    assert _rows(store.clean()) == expected


def test_batch_stopped_before_its_commit_is_replaced(spark):
    store = CleanStore(spark, tempfile.mkdtemp(prefix="salesmart-stop-"))
    everything = feed(spark, LINES)
    store.merge_batch(everything.filter("feed_seq <= 9"), 0)  # stops before commit()
    load_increments(everything, store, batch_span=2)
    assert _rows(store.clean()) == _rows(cleaning.clean_sales(everything))


def test_first_batch_without_clean_lines(spark):
    store = CleanStore(spark, tempfile.mkdtemp(prefix="salesmart-none-"))
    store.merge_batch(feed(spark, [LINES[2]]), 0)
    store.commit(0, 3)
    assert store.clean().count() == 0
    store.merge_batch(feed(spark, LINES[3:5]), 1)
    assert store.clean().count() == 0  # not before the batch is committed
    store.commit(1, 5)
    assert _rows(store.clean()) == _rows(cleaning.clean_sales(feed(spark, LINES[2:5])))


def test_names_keep_their_outer_spaces_in_csv(spark):
    path = tempfile.mkdtemp(prefix="salesmart-spaces-") + "/names"
    names = spark.createDataFrame([("tea ",), (" tea",), ("tea",)], "product string")
    write_csv(names, path)
    assert sorted(r[0] for r in read_csv(spark, path, names.schema).collect()) == [" tea", "tea", "tea "]


def test_large_csv_exports_have_parts_of_bounded_length(spark):
    path = tempfile.mkdtemp(prefix="salesmart-parts-") + "/numbers"
    numbers = spark.range(95).coalesce(1)
    write_csv(numbers, path, rows_per_part=20)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 5
    assert sorted(r[0] for r in read_csv(spark, path, numbers.schema).collect()) == list(range(95))
    write_csv(numbers, path, single_file=True, rows_per_part=20)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 1


def _tables(tables):
    return {name: sorted(map(tuple, t.select(*sorted(t.columns)).collect()), key=str) for name, t in tables.items()}


def _star(spark, lines):
    """The star that one run over all `lines` gives."""
    clean = cleaning.clean_sales(feed(spark, lines))
    dim = star.dim_product(clean)
    return {"fact_sales": star.fact_sales(clean, dim), "dim_product": dim, "dim_supplier": star.dim_supplier(providers(spark))}


def test_star_grows_in_batches_without_renumbering(spark):
    path = tempfile.mkdtemp(prefix="salesmart-star-")
    old = providers(spark).limit(1)
    assert load_increments(feed(spark, LINES[:7]), StarStore(spark, path, old, ids_per_folder=4), batch_span=3) == 2
    first = _tables(StarStore(spark, path, old).tables())
    assert first["fact_sales"] == _tables(_star(spark, LINES[:7]))["fact_sales"]
    store = StarStore(spark, path, providers(spark), ids_per_folder=4)
    store.merge_batch(feed(spark, LINES[7:]), 3)  # stops before its commit
    assert _tables(store.tables()) == first
    load_increments(feed(spark, LINES), store, batch_span=4)
    full = _tables(_star(spark, LINES))
    assert _tables(store.tables()) == full
    store.merge_batch(feed(spark, LINES[:2]), 1)  # a committed batch stays as it is
    assert load_increments(feed(spark, LINES), store, batch_span=1) == store.last_commit()[0]
    assert _tables(store.tables()) == full


def test_batches_look_up_only_ids_near_their_own(spark):
    store = CleanStore(spark, tempfile.mkdtemp(prefix="salesmart-near-"), ids_per_folder=100)
    lines = [(i, i, *WORKED_LINES[0][2:]) for i in range(1, 1001)]
    load_increments(feed(spark, lines), store, batch_span=500)
    near = store.seen_near(feed(spark, [(2000, 950, *WORKED_LINES[0][2:]), (2001, 5000, *WORKED_LINES[0][2:])]), 2)
    assert sorted(r[0] for r in near.collect()) == list(range(900, 1000))
    assert len(near.inputFiles()) >= 1 and "PartitionFilters: [isnotnull(batch" in near._jdf.queryExecution().toString()


def test_batches_write_one_file_for_each_range_of_ids(spark):
    path = tempfile.mkdtemp(prefix="salesmart-ranges-")
    lines = feed(spark, [(i, i * 7 % 1000, *WORKED_LINES[0][2:]) for i in range(1000)]).repartition(6)
    CleanStore(spark, path, ids_per_folder=100).merge_batch(lines, 0)
    folders = [files for _, _, files in os.walk(f"{path}/seen") if any(f.endswith(".parquet") for f in files)]
    assert [sum(f.endswith(".parquet") for f in files) for files in folders] == [1] * 10


def test_incremental_star_equals_published_star(spark, odd_dir):
    published = publish_from_feed(spark, odd_dir)[1]["fact_sales"]
    assert _tables({"f": incremental_star(spark, odd_dir)}) == _tables({"f": published})


def test_star_opens_from_storage_in_another_session(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        assert_same(load_star(spark, folder), duck(folder), LOAD_STAR_SQL)


def test_published_views_are_found_by_name_in_any_session(spark, odd_dir):
    publish_from_feed(spark, odd_dir)
    later = spark.newSession()
    lines = later.table("salesmart.fact_sales").count()
    assert later.table("salesmart.daily_sales").agg({"transactions": "sum"}).first()[0] == lines > 0
    assert later.table("salesmart.product_totals").count() == later.table("salesmart.dim_product").count()
    assert later.table("salesmart.category_totals").count() > 0


def test_readers_never_meet_a_half_published_star(spark):
    root = tempfile.mkdtemp(prefix="salesmart-versions-")
    feeds = [cleaning.clean_sales(feed(spark, lines)).persist() for lines in (WORKED_LINES, LINES)]
    publish_star_tables(feeds[0], providers(spark), root)
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(publish_star_tables, clean, providers(spark), root) for clean in feeds * 2]
        reader, seen = spark.newSession(), 0
        while seen < 3 or not all(r.done() for r in runs):
            relations = open_star(reader, root)
            products = relations["fact_sales"].where("product_id is not null").select("product_id").distinct().count()
            assert products == relations["dim_product"].count()
            assert reader.table("salesmart.product_totals").count() > 0
            seen += 1
        for r in runs:
            r.result()


def test_storing_jobs_run_side_by_side_and_again(spark, sf001):
    first = clean_sales(spark, sf001)
    with ThreadPoolExecutor(2) as pool:
        kept, gone = (f.result().count() for f in [pool.submit(job, spark, sf001) for job in (clean_sales, rejected_lines)])
    assert first.count() == kept and kept + gone == read_pos_lines(spark, sf001).count()


def test_long_feeds_get_more_and_smaller_tasks(spark):
    own = session_for(spark, 60 * LINES_PER_TASK)
    assert own.conf.get("spark.sql.shuffle.partitions") == "60"
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == str(32 << 20)
    assert own.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8" == session_for(spark, 5).conf.get("spark.sql.shuffle.partitions")


def test_stored_flags_hold_raw_texts_of_rejected_lines_only(spark):
    flagged = cleaning.texts_of_rejected(cleaning.flag_lines(feed(spark, LINES)))
    texts = {r.feed_seq: (r.ts, r.total) for r in flagged.collect()}
    clean = {r.feed_seq for r in cleaning.clean_sales(feed(spark, LINES)).collect()}
    assert texts == {line[0]: (None, None) if line[0] in clean else (line[2], line[7]) for line in LINES}


def test_stream_refuses_lines_that_come_late(spark):
    src, state = tempfile.mkdtemp(prefix="salesmart-feed-"), tempfile.mkdtemp(prefix="salesmart-state-")
    feed(spark, LINES[6:]).coalesce(1).write.parquet(f"{src}/part-0")
    store = run_clean_stream(spark, f"{src}/part-*/*.parquet", state)
    before = _rows(store.clean())
    feed(spark, LINES[:6]).coalesce(1).write.parquet(f"{src}/part-1")
    with pytest.raises(StreamingQueryException, match="feed_seq 1 arrived after"):
        run_clean_stream(spark, f"{src}/part-*/*.parquet", state)
    assert _rows(store.clean()) == before


def test_stream_looks_first_copies_up_without_sorting_whole_lines(spark, monkeypatch):
    src, state, plans = tempfile.mkdtemp(prefix="salesmart-feed-"), tempfile.mkdtemp(prefix="salesmart-state-"), []
    feed(spark, LINES).coalesce(1).write.parquet(f"{src}/part-0")
    write_tables = CleanStore._write_tables

    def noted(store, flagged, batch):
        write_tables(store, flagged, batch)
        plans.append(flagged._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(CleanStore, "_write_tables", noted)
    large = spark.newSession()  # no table counts as small there
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = run_clean_stream(large, f"{src}/part-*/*.parquet", state)
    assert "ShuffledHashJoin" in plans[0].split("== Initial Plan ==")[0]
    assert _rows(store.clean()) == _rows(cleaning.clean_sales(feed(spark, LINES)))


def test_stream_follows_the_feed_and_not_file_times(spark):
    src, state = tempfile.mkdtemp(prefix="salesmart-feed-"), tempfile.mkdtemp(prefix="salesmart-state-")
    for i in range(3):
        feed(spark, LINES[i * 6 : i * 6 + 6]).coalesce(1).write.parquet(f"{src}/part-{i}")
        for name in os.listdir(f"{src}/part-{i}"):
            os.utime(f"{src}/part-{i}/{name}", (1_700_000_000 - i, 1_700_000_000 - i))
    store = run_clean_stream(spark, f"{src}/part-*/*.parquet", state)
    assert _rows(store.clean()) == _rows(cleaning.clean_sales(feed(spark, LINES)))


def test_stream_survives_restart_without_loss_or_repeats(spark):
    src = tempfile.mkdtemp(prefix="salesmart-feed-")
    state = tempfile.mkdtemp(prefix="salesmart-state-")
    chunks = [LINES[0:6], LINES[6:12], LINES[12:18]]
    for i, chunk in enumerate(chunks[:2]):
        path = f"{src}/part-{i}"
        feed(spark, chunk).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    glob = f"{src}/part-*/*.parquet"
    run_clean_stream(spark, glob, state, {"daily": daily_partials})
    path = f"{src}/part-2"
    feed(spark, chunks[2]).coalesce(1).write.parquet(path)
    store = run_clean_stream(spark, glob, state, {"daily": daily_partials})
    everything = feed(spark, LINES)
    expected = cleaning.clean_sales(everything)
    assert _rows(store.clean()) == _rows(expected)
    summary = daily_summary_from_partials(spark.read.parquet(f"{state}/daily_partials"))
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, views.daily_summary(expected).collect()))
