"""Uploaded JSON files in blocks, against reading each file whole."""

import json
import random

import pytest

from tessera.operators.insert import InsertConflict
from tessera.plans import upload_jobs
from tessera.session import ship_library
from tessera.sources import json_uploads


def whole_file(text):
    """Items of a file as ``(pos, value)``, ``None`` in place of a list for a broken array; bad lines are ``...``."""
    if text.lstrip(" \t\r\n").startswith("["):
        try:
            return list(enumerate(json.loads(text), 1))
        except ValueError:
            return None
    items = []
    for line in text.split("\n"):
        if line.strip(" \t\r"):
            try:
                items.append(json.loads(line))
            except ValueError:
                items.append(...)
    return list(enumerate(items, 1))


def expected(files):
    rows = {}
    for name, text in files.items():
        items = whole_file(text)
        for pos, value in [(None, None)] if items is None else items:
            rows[name, pos] = value if isinstance(value, dict) else None
    return rows


def check(got, files):
    rows = {(r.source_file, r.pos): r for r in got}
    want = expected(files)
    assert len(got) == len(rows) and rows.keys() == want.keys()
    for place, value in want.items():
        r = rows[place]
        assert (json.loads(r.doc) if r.doc else None) == value
        text = lambda name: value[name] if value and isinstance(value.get(name), str) else None
        assert (r.id, r.categoryName, r.fields) == (text("id"), text("categoryName"), sorted(value) if value is not None else None)


#: Files made up for the test, several broken on purpose.
FILES = {
    "empty": "", "space": " \n ", "none": " [ ] ", "open": "[1, 2", "comma": '[{"id": "a"},]', "two": "[1] [2]", "close": "[1]]",
    "brace": "[1}", "mixed": '[{"a": [1, {"b": "]"}], "id": 7}, null, "x,\\"]", [1, 2], {}]\n', "before": 'x [1]', "late": '[1] "',
    "lines": '{"id": "a"}\n\n \r\n{"id": "b", "categoryName": null}\r\n{"id":\n[1]\n"x"\n{"id": "c"} {"id": "d"}', "slash": '["\\\\", "\\\\\\"", {"id": "\\\\"}]',
    "twice": '[{"id": 1, "id": "last", "Id": "other"}]', "bare": "[,]", "quote": '[{"id": "a}]', "backslash": "[\\]",
}


@pytest.mark.parametrize("chunk", [2, 4_096])
def test_blocks_cut_anywhere_give_the_documents_of_the_whole_file(spark, monkeypatch, chunk):
    monkeypatch.setattr(json_uploads, "CHUNK_BLOCKS", chunk)
    ship_library(spark)
    rng = random.Random(chunk)
    text = lambda: "".join(rng.choices('ab"\\[]{},:\n\t é\U0001f600/', k=rng.randrange(12)))
    doc = lambda: {"id": text(), "categoryName": rng.choice([None, text(), 3]), "n": [rng.random(), {text(): text()}]}
    files = dict(FILES)
    for i in range(12):
        docs = [doc() for _ in range(30)]
        files[f"array{i}"] = json.dumps(docs, ensure_ascii=i % 2 == 0, indent=i % 3 or None)
        files[f"lines{i}"] = "\n".join(json.dumps(d) for d in docs)
    blocks = []
    for name, body in files.items():
        at = number = 0
        while at < len(body) or not number:
            size = rng.choice([1, 2, 3, 17, 300]) if len(body) < 60 else rng.choice([1, 5, 40, 300])
            number += 1
            blocks.append((name, number, body[at : at + size]))
            at += size
    rng.shuffle(blocks)
    table = spark.createDataFrame(blocks, "source_file string, block_no long, body string").repartition(4)
    check(json_uploads.describe_documents(json_uploads.read_items(table)).collect(), files)


def test_given_files_equal_reading_them_whole(spark, sf0001):
    files = {}
    for r in spark.read.parquet(f"{sf0001}/json_uploads.parquet").orderBy("source_file", "block_no").collect():
        files[r.source_file] = files.get(r.source_file, "") + r.body
    check(upload_jobs.read_json_documents(spark, sf0001).collect(), files)


def test_large_files_are_read_in_splits(spark, tmp_path):
    docs = [{"id": f"d{i}", "categoryName": "é}" * (i % 5), "k": {"x": i}} for i in range(500)]
    (tmp_path / "one-line.json").write_text(json.dumps(docs, ensure_ascii=False))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, docs)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        blocks = json_uploads.file_blocks(spark, str(tmp_path))
        got = json_uploads.describe_documents(json_uploads.read_items(blocks)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for name in ("one-line", "lines"):
        own = sorted((r.pos, json.loads(r.doc)["id"], r.categoryName) for r in got if name in r.source_file)
        assert own == [(i + 1, d["id"], d["categoryName"]) for i, d in enumerate(docs)]


def test_inserting_twice_adds_nothing(spark, sf001, tmp_path):
    path = str(tmp_path / "c")
    first = upload_jobs.insert_documents(spark, sf001, path, "one").collect()
    stored = spark.read.parquet(f"{path}/container/data").select("productId", "id", "vectors", "_load").collect()
    seen = {(r.productId, r.id): "conflict" for r in stored if r["_load"] != "one"}
    for r in sorted(first, key=lambda r: (r.source_file, r.pos or 0)):
        if r.status == "invalid":
            assert r.id is None and r.productId is None
        else:
            assert r.status == seen.get((r.productId, r.id), "inserted")
            seen.setdefault((r.productId, r.id), "duplicate")
    new = [r for r in stored if r["_load"] == "one"]
    assert {r.status for r in first} == {"inserted", "conflict", "duplicate", "invalid"}
    assert len(new) == sum(r.status == "inserted" for r in first) and len(stored) == len(seen) and any(r.vectors for r in new)
    assert sorted(map(repr, upload_jobs.insert_documents(spark, sf001, path, "one").collect())) == sorted(map(repr, first))
    again = upload_jobs.insert_documents(spark, sf001, path, "two").collect()
    assert {r.status for r in again} == {"conflict", "invalid"}
    assert spark.read.parquet(f"{path}/container/data").count() == len(stored)
    with pytest.raises(InsertConflict):
        upload_jobs.insert_documents(spark, sf001, path, "three", on_conflict="error")
