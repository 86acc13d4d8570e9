"""Pack documents into training sequences of several permitted lengths.

Documents longer than the largest length are cut into pieces of that length and
a rest.  Pieces are placed longest first, each into the open bin that it fills
best.  When none has room, a bin is opened in the size whose cost per unit of
length is least for what is still to come, and at the end every bin shrinks to
the smallest permitted length that holds its contents.  All sizes are tried as
the one to open, and the cheapest packing stands, so the lengths are chosen
together and not one after another.

Pieces are dealt by a hash over groups of bounded size, each packed in one task
as plain numbers; texts never move.  A group leaves a few bins partly filled,
which for ``GROUP_PIECES`` pieces is far below a thousandth of its length.

Defined results for odd rows: null and empty texts still take their end mark;
repeated rows are packed once each; an empty table gives no bins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTHS = (2_048, 4_096, 8_192, 16_384)
GROUP_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Cost of one sequence: its length, its share of attention work and a fixed part."""
    return length * (1 + length / 65_536) + 64


def best_fit(
    lengths: np.ndarray, permitted: tuple[int, ...], cost: Callable[[int], float] = sequence_cost
) -> tuple[np.ndarray, np.ndarray]:
    """Bin of every piece and size of every bin, for pieces no longer than the largest permitted length."""
    order = np.argsort(-lengths, kind="stable").tolist()
    sizes = np.array(sorted(permitted))
    costs = np.array([cost(int(s)) for s in sizes])
    best = None
    for preferred in sizes.tolist():
        bins, filled = _place(lengths, order, sizes.tolist(), preferred)
        shrunk = np.searchsorted(sizes, filled)
        total = costs[shrunk].sum()
        if best is None or total < best[0]:
            best = total, bins, sizes[shrunk]
    return best[1], best[2]


def _place(lengths: np.ndarray, order: list[int], sizes: list[int], preferred: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit with new bins of the preferred size, or of the smallest one that holds the piece."""
    open_bins: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]  # by room left
    rooms = 0  # bit r is set while a bin with room r is open
    bins = np.empty(len(lengths), dtype=np.int64)
    filled: list[int] = []
    for piece in order:
        n = int(lengths[piece])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room = preferred if n <= preferred else next(s for s in sizes if s >= n)
            target = len(filled)
            filled.append(0)
        bins[piece] = target
        filled[target] += n
        if room > n:
            open_bins[room - n].append(target)
            rooms |= 1 << (room - n)
    return bins, np.array(filled, dtype=np.int64)


def pack(docs: DataFrame, length: Column, permitted: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """Where every piece of every document lies.

    ``length`` gives a document's length without its end mark, which takes one
    unit.  The result has ``doc_id``, the piece's ``start`` in the document and
    its ``length``, the ``sequence`` it lies in, that sequence's ``capacity`` and
    the piece's ``offset`` in it.
    """
    longest = max(permitted)
    total = F.coalesce(length, F.lit(0)).cast("long") + 1
    pieces = docs.select("doc_id", total.alias("total")).select(
        "doc_id", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(longest).cast("long"))).alias("start")
    ).select("doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).cast("long").alias("length"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "length"], ignore_index=True)  # the same bins whatever order rows arrive in
        bins, sizes = best_fit(rows["length"].to_numpy(), permitted)
        placed = rows.assign(sequence=(int(key[0]) << 32) + bins, capacity=sizes[bins])
        ahead = placed.groupby("sequence")["length"].cumsum() - placed["length"]
        return placed.assign(offset=ahead)[["doc_id", "start", "length", "sequence", "capacity", "offset"]]

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack_group, f"doc_id {kind}, start long, length long, sequence long, capacity long, offset long"
    )
