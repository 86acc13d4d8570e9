"""All pairs of vectors that are nearly parallel, without comparing everything with everything.

Some vectors serve as pivots, and every vector lives in the cell of its nearest
one.  For two pivots ``p`` and ``q``, how much farther a vector lies from ``p``
than from ``q`` can change no faster than the vector itself moves.  So by the
triangle inequality two vectors of different cells that are close to each other
both lie close to the border between the cells, and only those near a border
visit the other cell.  They visit just the earlier of the two, where each pair
is found once.

Vectors visit cells as sketches: their part in a subspace drawn at random.
Sketches of two vectors are never farther apart than the vectors, rounding aside,
so no pair is lost, and they take a sixth of the space.  Only vectors whose
sketches are close to another's in some cell are then sent there whole.

A cell that outgrows a task's memory is cut into blocks, and every two blocks
meet in a task of their own.  Spark deals out the cells; tasks multiply the
vectors of a cell as matrices and return only pairs above the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.identity import ID, KEY
from tessera.session import store

PAIR_COLUMNS = ("id_a", "category_a", "id_b", "category_b")
PAIR_SCHEMA = "id_a string, category_a string, id_b string, category_b string, score double"

#: Vectors that a cell should hold on average; with ``MAX_PIVOTS`` vectors of 1,536 floats, pivots take 25 MB.
CELL_ROWS = 512
MAX_PIVOTS = 4_096
#: Vectors of a cell that meet in one task are at most twice as many.
BLOCK_ROWS = 2_048
#: Of 1,536 dimensions, vectors with a cosine below about 0.97 are told apart at a threshold of 0.99.
SKETCH_DIMENSIONS = 512
#: Half-precision numbers move a sketch by less than half of this.
SKETCH_ROUNDING = 2e-3
#: Vectors of one block that are compared with the other block in one go.
COMPARED_ROWS = 256
_ROUNDING = 1e-5
_MEETING = ["cell", "low", "high"]


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_to_visit(units: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, cell, home``: each vector's own cell and the earlier ones where it may have a partner within ``radius``."""
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    near = units @ pivots.T
    home = near.argmax(axis=1)
    reached = near[np.arange(len(units)), home][:, None] - near <= radius * apart[home] + _ROUNDING
    reached &= np.arange(len(pivots)) < home[:, None]
    row, cell = np.nonzero(reached)
    own = np.arange(len(units))
    return np.append(own, row), np.append(home, cell), np.arange(len(own) + len(row)) < len(own)


def sketches(units: np.ndarray) -> np.ndarray:
    """Half-precision vectors of fewer dimensions, of which no two are farther apart than the two ``units``."""
    dimensions = units.shape[1]
    drawn = np.random.default_rng(1).normal(size=(dimensions, min(SKETCH_DIMENSIONS, dimensions)))
    return (units @ np.linalg.qr(drawn)[0].astype(np.float32)).astype(np.float16)


def place_in_cells(candidates: DataFrame, pivots: np.ndarray, threshold: float) -> DataFrame:
    """Sketches of ``candidates(categoryName, id, vectors)``, once for each ``cell`` they live in or visit."""
    shared = candidates.sparkSession.sparkContext.broadcast(pivots)
    radius = math.sqrt(max(0.0, 2 - 2 * threshold))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at : at + BLOCK_ROWS]
                units = _unit_rows(part["vectors"])
                row, cell, home = cells_to_visit(units, shared.value, radius)
                named = part[[KEY, ID]].assign(sketch=[s.tobytes() for s in sketches(units)])
                for i in range(0, len(row), BLOCK_ROWS):
                    some = slice(i, i + BLOCK_ROWS)
                    yield named.iloc[row[some]].assign(cell=cell[some], home=home[some])

    return candidates.select(KEY, ID, "vectors").mapInPandas(
        place, f"{KEY} string, {ID} string, sketch binary, cell int, home boolean"
    )


def _close_in(threshold: float):
    reach = (math.sqrt(max(0.0, 2 - 2 * threshold)) + SKETCH_ROUNDING) ** 2

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """The rows of a meeting whose sketch is close to one of the other block."""
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.float16).reshape(len(rows), -1).astype(np.float32)
        square = np.einsum("ij,ij->i", sketch, sketch)
        block, home = rows["block"].to_numpy(), rows["home"].to_numpy()
        a, b = np.flatnonzero(block == rows["low"].iat[0]), np.flatnonzero(block == rows["high"].iat[0])
        close = np.zeros(len(rows), dtype=bool)
        for i in range(0, len(a), COMPARED_ROWS):
            some = a[i : i + COMPARED_ROWS]
            apart = square[some][:, None] + square[b] - 2 * sketch[some] @ sketch[b].T
            met = (apart <= reach) & (home[some][:, None] | home[b]) & (some[:, None] != b)
            close[some] |= met.any(axis=1)
            close[b] |= met.any(axis=0)
        return rows.loc[close, [*_MEETING, "block", "home", KEY, ID]]

    return compare


def _joining(rows: np.ndarray, others: np.ndarray, similar: np.ndarray, label: np.ndarray) -> Iterator[tuple[int, int]]:
    """Those of the ``similar`` pairs that join two labels, which ``label`` then holds as one."""
    for row, partners in zip(rows, similar):
        near = others[partners]
        for other in near[np.unique(label[near], return_index=True)[1]]:
            if label[other] != label[row]:
                yield row, other
                label[label == label[other]] = label[row]


def _similar_in(threshold: float, joining: bool):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        block, home, norm = (rows[c].to_numpy() for c in ("block", "home", "norm"))
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        widened = lambda some: np.stack(rows["vectors"].iloc[some].to_numpy()).astype(np.float64)
        others = widened(b) if len(b) else None
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        label = np.arange(len(rows))
        for at in range(0, len(a) if len(b) else 0, COMPARED_ROWS):
            some = a[at : at + COMPARED_ROWS]
            scores = widened(some) @ others.T / np.outer(norm[some], norm[b])
            # Two visitors meet in a cell where one of them lives.
            similar = (scores >= threshold) & (home[some][:, None] | home[b]) & ((low < high) | (some[:, None] < b))
            if joining:
                links = np.array([*_joining(some, b, similar, label)], np.int64).reshape(-1, 2)
                similar[:] = False
                similar[np.searchsorted(some, links[:, 0]), np.searchsorted(b, links[:, 1])] = True
            i, j = np.nonzero(similar)
            found.append((some[i], b[j], scores[i, j]))
        left, right, score = map(np.concatenate, zip(*found))
        names = [(n, c is not None, c or "") for n, c in zip(rows[ID], rows[KEY])]
        pairs = [sorted((names[x], names[y])) for x, y in zip(left, right)]
        side = lambda k: [(p[k][0], p[k][2] if p[k][1] else None) for p in pairs]
        columns = [*zip(*side(0)), *zip(*side(1))] if pairs else [[]] * 4
        return pd.DataFrame({n: pd.Series(c, dtype=object) for n, c in zip(PAIR_COLUMNS, columns)}).assign(score=score)

    return compare


def pairs_above(
    candidates: DataFrame, threshold: float, cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS, joining: bool = False
) -> DataFrame:
    """Every unordered pair of ``candidates`` with at least the given cosine, as ``PAIR_SCHEMA``.

    With ``joining``, only so many of them that they connect the same vectors: fewer
    than a task has vectors, where all pairs grow with the square of a group's size.

    ``candidates`` holds ``categoryName, id, vectors, norm`` of valid vectors, read
    several times; in a pair, the smaller id comes first, then the smaller category,
    null before all.
    """
    wanted = min(MAX_PIVOTS, max(1, candidates.count() // cell_rows))
    drawn = candidates.orderBy(F.xxhash64(ID, KEY), ID, KEY).limit(wanted).select("vectors").toPandas()
    if drawn.empty:
        return candidates.sparkSession.createDataFrame([], PAIR_SCHEMA)
    placed = store(place_in_cells(candidates, _unit_rows(drawn["vectors"]), threshold), "vector_cells")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))  # a row per pivot
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meetings = (
        placed.join(F.broadcast(blocks), "cell")
        .withColumn("block", F.pmod(F.xxhash64(ID, KEY), F.col("blocks")).cast("int")).withColumn("other", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select(*_MEETING, "block", "home", KEY, ID, "sketch")
    )
    close = store(
        meetings.groupBy(*_MEETING).applyInPandas(
            _close_in(threshold), f"cell int, low int, high int, block int, home boolean, {KEY} string, {ID} string"
        ), "close_sketches"
    )
    whole = candidates.select(F.col(KEY).alias("_key"), F.col(ID).alias("_id"), "vectors", "norm")
    same = F.col(KEY).eqNullSafe(F.col("_key")) & (F.col(ID) == F.col("_id"))
    return close.join(whole, same).drop("_key", "_id").groupBy(*_MEETING).applyInPandas(_similar_in(threshold, joining), PAIR_SCHEMA)
