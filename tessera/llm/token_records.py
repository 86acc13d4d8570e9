"""Token ids of every document in length-delimited binary record files.

A record is an 8-byte length, its masked CRC-32C, the payload and the payload's
masked CRC-32C, all little-endian: the framing that TFRecord readers know.  The
payload is a document's token ids as unsigned integers, 16 bits wide when the
vocabulary fits and 32 otherwise, closed by an end id.  A separate Parquet index
gives file, offset and length of each record, so a reader can fetch records in
any order.

Documents are range-partitioned by ``doc_id``: files and records lie in
ascending order, rows without an id first.  A task writes its file under a
temporary name and renames it when complete, so one that runs again replaces its
own file.  A null text is an empty one; repeated rows have a record each; an
empty table gives an empty index.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.crc32c import masked_crc32c
from tessera.llm.storage import file_system, new_file

INDEX_SCHEMA = "file string, doc_id long, offset long, length long, first_token long, n_tokens long"
READ_BYTES = 8 << 20
CACHED_PIECES = 1_200_000

_BEFORE_WORD = re.compile(r" (?=\S)")

#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class PieceEncoder(dict):
    """Token ids (packed) of text pieces, each encoded by the tokenizer when first met.

    A byte-level BPE splits a text before every space that a word follows, and on
    both sides of a lone line break, before it merges anything.  Pieces cut there
    can therefore be encoded one by one and remembered.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > 2 and piece[-1] in ".,!?" and piece[-2].isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]  # letters and a closing mark never merge
        else:
            if piece[1:].isalpha() and piece[0] == " ":  # a single word: the merges alone are left to do
                word = "\u0120" + piece[1:] if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                found = [token.id for token in self.merge(word)]
            else:
                found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = array(self.dtype.char, found).tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > CACHED_PIECES:
            self.clear()
        if not text:
            return b""
        if any(token in text for token in self.added):  # these are cut out before the text is split
            return array(self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if not _evenly_spaced(text):
            first, *rest = _BEFORE_WORD.split(text)
            return b"".join([self[first], *(self[" " + piece] for piece in rest)])
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))


def _evenly_spaced(text: str) -> bool:
    """Whether single spaces and line breaks between words are the only white space."""
    return (
        not any(pair in text for pair in ("  ", " \n", "\n ", "\n\n"))
        and text[0] not in " \n"
        and text[-1] not in " \n"
        and text.replace("\n", "").isprintable()
    )


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of a tokenizer file, one per Python worker."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def frame(payloads: list[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    return [
        n + struct.pack("<I", a) + p + struct.pack("<I", b)
        for n, a, p, b in zip(lengths, masked_crc32c(lengths).tolist(), payloads, masked_crc32c(payloads).tolist())
    ]


def unframe(records: list[bytes]) -> list[bytes]:
    """Payloads of framed records; a record whose length or checksum does not hold raises ``ValueError``."""
    payloads = [r[12:-4] for r in records]
    if records and records != frame(payloads):
        raise ValueError("damaged record")
    return payloads


def write_records(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write record files and their index under ``path`` and return the index."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        codec = encoder(tokenizer_file)
        end = np.array([end_id], dtype=codec.dtype).tobytes()
        name = f"{path}/records/part-{TaskContext.get().partitionId():06d}.records"
        offset = tokens = 0
        index = []
        with new_file(name) as out:
            for batch in (b for bs in ([first], batches) for b in bs):
                payloads = [codec.encode(text) + end for text in batch["text"]]
                framed = frame(payloads)
                out.write(b"".join(framed))
                length = np.array([len(r) for r in framed], dtype=np.int64)
                n = np.array([len(p) for p in payloads], dtype=np.int64) // codec.dtype.itemsize
                index.append(
                    pd.DataFrame(
                        {"file": name, "doc_id": batch["doc_id"], "offset": offset + length.cumsum() - length,
                         "length": length, "first_token": tokens + n.cumsum() - n, "n_tokens": n}
                    )
                )
                offset += int(length.sum())
                tokens += int(n.sum())
        yield from index  # only once the file is in place

    (
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(write, INDEX_SCHEMA)
        .write.parquet(f"{path}/index")
    )
    return record_index(docs.sparkSession, path)


def record_index(spark: SparkSession, path: str) -> DataFrame:
    """Index of the records under ``path``, with ``start``: the number of ids in all records before."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")
    )
    return index.join(files, "file").withColumn("start", F.col("file_start") + F.col("first_token")).drop("file_start")


def read_records(index: DataFrame, describe: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
    """Fetch the records that ``index`` lists, check them and describe each one.

    ``describe`` turns the token ids of a record into the values of ``schema``,
    which follow the index columns in the result.
    """
    names = index.columns

    def fetch(rows: pd.DataFrame) -> list[bytes]:
        """Records of one file; neighbours are read in one go."""
        system, name = file_system(rows["file"].iloc[0])
        begin, length = rows["offset"].to_numpy(), rows["length"].to_numpy()
        found = []
        with system.open_input_file(name) as source:
            i = 0
            while i < len(rows):
                j = i + 1
                while j < len(rows) and begin[j] == begin[j - 1] + length[j - 1] and begin[j] - begin[i] < READ_BYTES:
                    j += 1
                data = source.read_at(int(begin[j - 1] + length[j - 1] - begin[i]), int(begin[i]))
                found += [data[b - begin[i] : b - begin[i] + n] for b, n in zip(begin[i:j], length[i:j])]
                i = j
        return found

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("file", sort=False):
                payloads = unframe(fetch(rows))
                width = [len(p) // n for p, n in zip(payloads, rows["n_tokens"])]
                described = [describe(np.frombuffer(p, dtype=f"<u{w}")) for p, w in zip(payloads, width)]
                yield pd.concat([rows.reset_index(drop=True), pd.DataFrame(described)], axis=1)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.select(names).mapInPandas(read, f"{types}, {schema}")


def ids_checksum(ids: np.ndarray) -> dict:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}
