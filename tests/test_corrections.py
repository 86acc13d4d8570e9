"""Cases in which rows were once lost or judged wrongly. All rows are made up for these tests."""

import datetime as dt

from tessera.operators import kmeans, vectors
from tessera.session import complete_copy, written_once
from tessera.sources.json_feed import with_validation

NOON = dt.datetime(2026, 1, 1, 12)


def feed(spark, *bodies):
    rows = [("f.json", i + 1, body, NOON) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "source_file string, line_no long, body string, received_at timestamp")


def test_text_after_the_object_makes_a_line_invalid(spark):
    bodies = ['{"id":"a"} x', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', '{"id":"a"}]', "", '[{"id":"a"}]', ' {"id":"a"} ']
    got = with_validation(feed(spark, *bodies)).orderBy("line_no").select("reason").collect()
    assert [r.reason for r in got] == ["not_object"] * 6 + [None]


def test_a_query_of_the_wrong_length_has_no_neighbours(spark):
    rows = spark.createDataFrame([("c", "a", [1.0, 0.0], 1.0)], "categoryName string, id string, vectors array<float>, norm double")
    assert vectors.vector_top_k(rows, [1.0], dimensions=2).count() == 0
    assert vectors.vector_top_k(rows, [1.0, None], dimensions=2).count() == 0
    assert vectors.vector_top_k(rows, [1.0, 0.0], dimensions=2).count() == 1


def test_the_last_round_assigns_and_its_centroids_score(spark):
    rows = [("c", f"{i}", [float(x), float(y)]) for i, (x, y) in enumerate([(1, 0), (0, 1), (0.6, 0.8), (0.8, 0.6)])]
    units = spark.createDataFrame(rows, "categoryName string, id string, vectors array<double>")
    got = {r.id: r for r in kmeans.spherical_kmeans(units, k=2, max_rounds=1).collect()}
    assert [got[str(i)].cluster for i in range(4)] == [0, 1, 1, 0]
    assert 0.9 < got["0"].score < 1


def test_an_unfinished_copy_is_not_trusted(spark, tmp_path):
    path = str(tmp_path / "frozen")
    (tmp_path / "frozen" / "stopped").mkdir(parents=True)
    assert complete_copy(spark, path) is None
    assert written_once(spark, spark.range(3), path).count() == 3
    assert written_once(spark, spark.range(9), path).count() == 3
