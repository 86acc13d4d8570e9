"""JSON documents from large files, read by many tasks whatever a file's layout.

A file holds one JSON array or one document per line, and arrives as blocks of
text cut anywhere, even inside a string or an escape.  Where an element of an
array ends depends on all text before it, but only through two facts: whether
that text stops inside a string, and how many brackets are open.  So every block
is first summed up as what it does to these facts from each possible start.  The
short sums are put together in order, which tells how each block begins, and then
all blocks are cut into elements at once.  Only elements that cross a border
between blocks are shuffled.

The pieces of an array are its elements exactly if each is a JSON value and the
brackets around them close at the end, so the parts prove the whole file valid.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import json_types as jt
from tessera.session import store
from tessera.sources.json_feed import DUPLICATE_KEYS_CONF, parse_single

#: Blocks whose sums are put together in one step.
CHUNK_BLOCKS = 4_096
SPACE = r"[ \t\r\n]"

#: Where a block can begin: between tokens, inside a string, or inside one after a backslash.
OUTSIDE, INSIDE, ESCAPED = range(3)

_REST_OF_STRING = re.compile(r'[^"\\]*+(?:\\.[^"\\]*+)*+', re.DOTALL)
_STRING = re.compile(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', re.DOTALL)
_TOKEN = re.compile(r'"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\\?\Z)|[\[\]{},]', re.DOTALL)


def _string_end(text: str, start: int) -> tuple[int, int]:
    """Where the string that ``text`` begins in ends, and the state there if it goes on to the next block."""
    if start == OUTSIDE:
        return 0, OUTSIDE
    if start == ESCAPED and not text:
        return 0, ESCAPED
    end = _REST_OF_STRING.match(text, 1 if start == ESCAPED else 0).end()
    if end == len(text):
        return end, INSIDE
    return (end + 1, OUTSIDE) if text[end] == '"' else (len(text), ESCAPED)


def effect(text: str, start: int) -> tuple[int, int]:
    """State at the end of a block that begins in state ``start``, and how many more brackets are open."""
    at, state = _string_end(text, start)
    if state != OUTSIDE:
        return state, 0
    plain, quote, last = _STRING.sub("", text[at:]).partition('"')
    depth = sum(map(plain.count, "[{")) - sum(map(plain.count, "]}"))
    if not quote:
        return OUTSIDE, depth
    return (ESCAPED if (len(last) - len(last.rstrip("\\"))) % 2 else INSIDE), depth


def cut_array(text: str, start: int, depth: int) -> tuple[list[str], int]:
    """Pieces of a block between the brackets and commas of the outermost array, and how often that array closes."""
    pieces, begin, closed = [], 0, 0
    at, state = _string_end(text, start)
    for token in _TOKEN.finditer(text, at) if state == OUTSIDE else ():
        symbol = token[0]
        if symbol in "]}":
            depth -= 1
        if symbol == "," and depth == 1 or symbol in "[]" and depth == 0:
            pieces.append(text[begin : token.start()])
            begin = token.end()
            closed += symbol == "]"
        if symbol in "[{":
            depth += 1
    return [*pieces, text[begin:]], closed


def _folded(effects: pd.DataFrame, starts: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """For each possible start, its state and depth before every block of ``effects`` and after the last."""
    table = list(zip(*(effects[f"{kind}{s}"].tolist() for s in range(3) for kind in ("state", "depth"))))
    found = []
    for state, depth in starts:
        steps = [(state, depth)]
        for row in table:
            state, depth = row[2 * state], depth + row[2 * state + 1]
            steps.append((state, depth))
        found.append(steps)
    return found


_EFFECTS = ", ".join(f"state{s} int, depth{s} long" for s in range(3))


def block_starts(blocks: DataFrame) -> DataFrame:
    """``source_file, block_no, state, depth``: how each block of ``blocks(source_file, block_no, body)`` begins.

    Sums are folded in two steps, first within runs of blocks, so that no task
    sees every block of a large file.
    """

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch[["source_file", "block_no"]].copy()
            for s in range(3):
                found[f"state{s}"], found[f"depth{s}"] = zip(*(effect(t, s) for t in batch["body"]))
            yield found

    def fold_chunk(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ends = [steps[-1] for steps in _folded(rows.sort_values("block_no"), [(s, 0) for s in range(3)])]
        columns = ["source_file", "chunk", *(f"{kind}{s}" for s in range(3) for kind in ("state", "depth"))]
        return pd.DataFrame([[*key, *(v for end in ends for v in end)]], columns=columns)

    def begin(order: str) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
        def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(order)
            first = (int(rows["state"].iloc[0]), int(rows["depth"].iloc[0])) if "state" in rows else (OUTSIDE, 0)
            state, depth = zip(*_folded(rows, [first])[0][:-1])
            return rows[["source_file", order]].assign(state=state, depth=depth)

        return place

    effects = store(blocks.mapInPandas(sum_up, f"source_file string, block_no long, {_EFFECTS}"), "block_effects")
    chunked = effects.withColumn("chunk", F.expr(f"block_no div {CHUNK_BLOCKS}"))
    chunks = chunked.groupBy("source_file", "chunk").applyInPandas(fold_chunk, f"source_file string, chunk long, {_EFFECTS}")
    starts = chunks.groupBy("source_file").applyInPandas(begin("chunk"), "source_file string, chunk long, state int, depth long")
    return chunked.join(starts, ["source_file", "chunk"]).groupBy("source_file", "chunk").applyInPandas(
        begin("block_no"), "source_file string, block_no long, state int, depth long"
    )


def _running_total(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows of the same file before each, in runs as above."""
    run = df.withColumn("_run", F.expr(f"{order} div {CHUNK_BLOCKS}"))
    before = lambda *keys: Window.partitionBy("source_file", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sums = run.groupBy("source_file", "_run").agg(F.sum(value).alias("_sum"))
    sums = sums.select("source_file", "_run", F.coalesce(F.sum("_sum").over(before("_run")), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum(value).over(before("_run", order)), F.lit(0))
    return run.join(sums, ["source_file", "_run"]).withColumn(name, F.col("_before") + inside).drop("_run", "_before")


def _items(blocks: DataFrame) -> DataFrame:
    """``source_file, is_array, place, text, closed``: all pieces of every file, in order of ``place`` from 0.

    An array's first and last piece are what stands around its brackets.
    """
    visible = blocks.where(F.col("body").rlike(r"[^ \t\r\n]"))
    first = F.regexp_extract("body", rf"^{SPACE}*([^ \t\r\n])", 1)
    kinds = visible.groupBy("source_file").agg((F.min_by(first, "block_no") == "[").alias("is_array"))
    known = store(blocks.join(kinds, "source_file").select("source_file", "block_no", "body", "is_array"), "json_blocks")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = [cut_array(*row) for row in zip(batch["body"], batch["state"], batch["depth"])]
            yield batch[["source_file", "block_no", "is_array"]].assign(pieces=[p for p, _ in cuts], closed=[c for _, c in cuts])

    arrays = known.where("is_array")
    shape = "source_file string, block_no long, is_array boolean, pieces array<string>, closed long"
    of_arrays = arrays.join(block_starts(arrays), ["source_file", "block_no"]).mapInPandas(cut, shape)
    of_lines = known.where("not is_array").select("source_file", "block_no", "is_array", F.split("body", "\n").alias("pieces"), F.lit(0).cast("long").alias("closed"))
    pieces = store(of_arrays.unionByName(of_lines), "json_pieces")

    counts = pieces.select("source_file", "block_no", (F.size("pieces") - 1).alias("cuts"))
    placed = pieces.join(_running_total(counts, "block_no", "cuts", "before"), ["source_file", "block_no"]).select(
        "source_file", "block_no", "is_array", "closed", "cuts", "before", F.posexplode("pieces").alias("i", "text")
    ).withColumn("place", F.col("before") + F.col("i")).withColumn("closed", F.when(F.col("i") == 0, F.col("closed")).otherwise(0))
    whole = placed.where("i > 0 and i < cuts").select("source_file", "is_array", "place", "text", "closed")
    parts = F.array_sort(F.collect_list(F.struct("block_no", "text")))
    crossing = placed.where("i = 0 or i = cuts").groupBy("source_file", "is_array", "place").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"), F.sum("closed").alias("closed")
    )
    return whole.unionByName(crossing.select(*whole.columns))


def read_items(blocks: DataFrame) -> DataFrame:
    """``source_file, pos, value``: every item of every file as VARIANT, null where a line is no JSON.

    ``pos`` counts a file's items from 1.  An array file that is not valid JSON as
    a whole gives one row with neither.
    """
    blocks.sparkSession.conf.set(DUPLICATE_KEYS_CONF, "true")
    items = store(_items(blocks), "json_items").withColumn("blank", ~F.col("text").rlike(r"[^ \t\r\n]"))
    value = parse_single(F.col("text"))

    arrays = items.where("is_array").withColumn("value", value)
    inner = F.col("place").between(1, F.col("last") - 1)
    last = arrays.groupBy("source_file").agg(F.max("place").alias("last"), F.sum("closed").alias("closings"))
    sound = F.when(~inner | (F.col("last") == 2) & F.col("blank"), F.col("blank")).otherwise(F.col("value").isNotNull())
    marked = arrays.join(last, "source_file").withColumn("sound", sound & (F.col("closings") == 1))
    valid = marked.groupBy("source_file").agg(F.bool_and("sound").alias("valid"))
    elements = marked.where(inner & ~F.col("blank")).join(valid.where("valid"), "source_file").select("source_file", F.col("place").alias("pos"), "value")
    broken = valid.where("not valid").select("source_file", F.lit(None).cast("long").alias("pos"), F.lit(None).cast("variant").alias("value"))

    counted = _running_total(
        items.where("not is_array").withColumn("item", (~F.col("blank")).cast("int")), "place", "item", "earlier"
    )
    lines = counted.where("not blank").select("source_file", (F.col("earlier") + 1).alias("pos"), value.alias("value"))
    return elements.unionByName(lines).unionByName(broken)


def describe_documents(items: DataFrame) -> DataFrame:
    """``source_file, pos, id, categoryName, fields, doc`` of ``read_items``; only objects are documents."""
    v = F.col("value")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def text(name: str) -> Column:
        value = jt.field(v, name)
        return F.when(is_object & jt.is_string(F.schema_of_variant(value)), F.try_variant_get(value, "$", "string")).alias(name)

    fields = F.sort_array(F.map_keys(v.cast("map<string,variant>")))
    return items.select(
        "source_file", "pos", text("id"), text("categoryName"),
        F.when(is_object, fields).alias("fields"), F.when(is_object, F.to_json(v)).alias("doc"),
    )


def file_blocks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The text of files as blocks that tasks read side by side, even where a file has no line break.

    Files are split after every ``}``, the one mark that no document lacks.
    """
    rows = spark.read.option("lineSep", "}").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"), F.monotonically_increasing_id().alias("row"), F.col("value"),
    )
    rows = store(rows, "file_text")
    firsts = rows.groupBy("source_file", "split").agg(F.min("row").alias("first"))
    # A row takes at least one byte, so places of one split stay below the next split's.
    placed = rows.join(firsts, ["source_file", "split"]).withColumn("block_no", F.col("split") + F.col("row") - F.col("first"))
    sizes = placed.groupBy("source_file").agg(F.sum(F.octet_length("value") + 1).alias("bytes"), F.max("block_no").alias("last"))
    closed = (F.col("block_no") < F.col("last")) | (F.col("bytes") == F.col("file_size"))
    return placed.join(sizes, "source_file").select(
        "source_file", "block_no", F.concat("value", F.when(closed, "}").otherwise("")).alias("body")
    )
