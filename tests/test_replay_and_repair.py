"""Answers as of the time of a request, and catalogs under one spelling per category. All rows are made up."""

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tessera.operators.rekey import misfiled_keys, ranked_by_main_key
from tessera.operators.replay import replay_search_requests, spans_of_instant, spans_of_interval

VERSION = "categoryName string, id string, docType string, productId string, name string, currentPrice double, inventory long, stars long, _etag string, _ts long"
REQUEST = "request_id long, queryName string, categoryName string, limitN long, requestedAt timestamp"


def version(key, doc, price, ts, etag="e", kind="product"):
    return (key, doc, kind, doc, f"{doc}@{ts}", price, 1, None, etag, ts)


def request(number, key, limit, at):
    return (number, "search_products", key, limit, datetime.fromtimestamp(at, timezone.utc))


def test_spans_cover_each_second_of_an_interval_once(spark):
    pairs = [(a, b) for a in range(17) for b in range(a + 1, 17)]
    intervals = spark.createDataFrame(pairs, "a long, b long")
    spans = intervals.select("a", "b", F.explode(spans_of_interval(F.col("a"), F.col("b"), 4)).alias("span"))
    instants = spark.range(16).select("id", F.explode(spans_of_instant(F.col("id"), 4)).alias("span"))
    got = sorted(map(tuple, spans.join(instants, "span").select("a", "b", "id").collect()))
    assert got == sorted((a, b, t) for a, b in pairs for t in range(a, b))


def test_replay_equals_a_search_at_the_time_of_each_request(spark):
    rng = random.Random(3)
    keys, start = ["x", "y", " x", None], 1_700_000_000
    rows = [
        version(rng.choice(keys), f"d{rng.randrange(12)}", rng.choice([None, 0.0, 5.0, 7.5]), start + rng.randrange(60),
                rng.choice([None, "a", "b"]) , rng.choice(["product"] * 4 + ["review", None]))
        for _ in range(150)
    ]
    rows = list({(r[0], r[1], r[9], r[8]): r for r in rows}.values())  # no full ties: those may fall either way
    rows.append(("x", "undated", "product", "undated", "n", 99.0, 1, None, "e", None))
    asked = [request(i, rng.choice(keys), rng.choice([None, 0, -1, 1, 3, 10**12]), start - 5 + rng.randrange(70)) for i in range(60)]
    writes = [(*r, i) for i, r in enumerate(rows) if i % 2]
    got = replay_search_requests(
        spark.createDataFrame(asked + asked[:9], REQUEST),
        spark.createDataFrame(rows[::2], VERSION),
        spark.createDataFrame(writes + writes[:9], VERSION + ", lsn long"),
    )

    want = []
    for number, _, key, limit, at in asked:
        newest = {}
        for r in rows:
            if key is not None and r[0] == key and r[9] is not None and r[9] <= at.timestamp():
                newest[r[1]] = max(newest.get(r[1], r), r, key=lambda v: (v[9], v[8] is not None, v[8] or ""))
        found = [r for r in newest.values() if r[2] == "product"]
        found.sort(key=lambda r: (r[5] is None, -(r[5] or 0), r[1]))
        want += [(number, i + 1, r[1], r[9]) for i, r in enumerate(found[: max(5 if limit is None else limit, 0)])]
    assert sorted(map(tuple, got.select("request_id", "rank", "id", "_ts").collect())) == sorted(want)


def test_replayed_requests_are_not_sent_to_the_driver(spark):
    catalog = spark.createDataFrame([version("x", "1", 1.0, 5)], VERSION)
    asked = spark.createDataFrame([request(1, "x", 1, 9)], REQUEST)
    answers = replay_search_requests(asked, catalog, catalog.withColumn("lsn", F.lit(1)))
    assert "BroadcastExchange" not in answers._jdf.queryExecution().executedPlan().toString()
    assert [r.id for r in answers.collect()] == ["1"]


def test_no_requests_get_no_rows(spark):
    empty = spark.createDataFrame([], VERSION)
    assert replay_search_requests(spark.createDataFrame([], REQUEST), empty, empty.withColumn("lsn", F.lit(1))).count() == 0


def test_spellings_of_a_category_become_one_and_stay_so(spark):
    docs = [version("Ab", "1", 1.0, 5), version("Ab", "2", 1.0, 5), version(" ab", "1", 2.0, 6), version("AB ", "3", 1.0, None, None),
            version("", "4", 1.0, 1), version(" ", "4", 1.0, 1), version(None, "1", 1.0, 9)]
    catalog = spark.createDataFrame(docs, VERSION)
    ranked = ranked_by_main_key(catalog, misfiled_keys(catalog))
    kept = ranked.where("place = 1")
    got = {(r.categoryName, r.id): (r.old_category, r.merged) for r in kept.collect()}
    assert got == {("Ab", "1"): (" ab", 2), ("Ab", "2"): ("Ab", 1), ("Ab", "3"): ("AB ", 1), ("", "4"): ("", 2), (None, "1"): (None, 1)}
    assert ranked.count() == len(docs)
    assert misfiled_keys(kept).count() == 0
