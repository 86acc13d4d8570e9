"""Web archives in ZIP packages: write pages as WARC records and read them back by range.

A package holds the compressed records as a stored member under ``archive/`` and
a CDXJ index, also stored, under ``indexes/``, as web archive collections are
exchanged.  Every record is compressed on its own, so a reader that knows the
package's directory and index fetches single records without unpacking.

Of pages with equal payloads the one with the largest ``page_id`` is a full
response; the others are revisit records that refer to it and repeat only its
HTTP header.  Defined results for odd rows: a null page has an empty payload;
rows that repeat the largest ``page_id`` are responses too, as are all rows of a
group without any ``page_id``; an empty table writes no package.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import zip_members
from tessera.llm.storage import file_system, new_file
from tessera.session import store

PACKAGE_BYTES = 1 << 30
READ_BYTES = 8 << 20
#: Length of archive that one task reads at least.
STRETCH_BYTES = 64 << 20
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def warc_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed WARC record; ``refers_to`` makes it a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(level=3, wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def parse_record(packed: bytes) -> dict:
    """Fields of ``RECORD_SCHEMA`` from one compressed record; a wrong payload digest raises ``ValueError``."""
    head, _, rest = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record of {fields['WARC-Target-URI']}")
    length = next(int(v[15:]) for v in http.decode().split("\r\n") if v.lower().startswith("content-length:"))
    number = lambda key: int(v) if (v := fields.get(key, "").strip("<>").removeprefix(PAGE_URN)) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"] or None,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: which pages repeat the payload of another.

    Payloads shorter than ``min_bytes`` never refer to another.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(html).alias("digest"))
    groups = (
        known.where(F.octet_length(html) >= min_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return known.join(groups, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def write_packages(pages: DataFrame, path: str, date: str, min_bytes: int = 0) -> DataFrame:
    """Write all pages as packages under ``path`` and return their names, column ``package``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        number = 0
        while row is not None:
            name = f"{path}/packages/part-{TaskContext.get().partitionId():06d}-{number:04d}.wacz"
            index = []
            with new_file(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo("archive/data.warc.gz"), "w", force_zip64=True) as archive:
                    offset = 0
                    while row is not None and offset < PACKAGE_BYTES:
                        digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                        record = warc_record(row.page_id, row.url, (row.html or "").encode(), digest, row.refers_to, date)
                        archive.write(record)
                        entry = {"url": row.url, "filename": "data.warc.gz", "offset": offset, "length": len(record)}
                        index.append(json.dumps(entry))
                        offset += len(record)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo("indexes/index.cdxj"), "\n".join(index))
            yield pd.DataFrame({"package": [name]})
            number += 1

    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}  # pandas would turn nullable numbers into floats
    with_originals(pages, min_bytes).withColumns(ids).mapInPandas(write, "package string").write.parquet(f"{path}/names")
    return pages.sparkSession.read.schema("package string").parquet(f"{path}/names")


def _locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Package, offset and length of every record, from the packages' directories and indexes."""
    for batch in batches:
        for name in batch["package"]:
            system, path = file_system(name)
            with system.open_input_file(path) as source:
                stored = {m.name: m for m in zip_members.members(source) if m.method == zip_members.STORED}
                begin = {
                    n.removeprefix("archive/"): zip_members.data_offset(source, m)
                    for n, m in stored.items() if n.startswith("archive/")
                }
                for n, m in stored.items():
                    if n.startswith("indexes/") and m.size:
                        lines = source.read_at(m.size, zip_members.data_offset(source, m)).decode().split("\n")
                        entries = [json.loads(line[line.index("{") :]) for line in lines if "{" in line]
                        yield pd.DataFrame(
                            {"package": name, "offset": [begin[e["filename"]] + int(e["offset"]) for e in entries],
                             "length": [int(e["length"]) for e in entries]}
                        )


def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for name, rows in batch.groupby("package", sort=False):
            system, path = file_system(name)
            with system.open_input_file(path) as source:
                found, size = [], 0
                for offset, length in zip(rows["offset"].tolist(), rows["length"].tolist()):
                    found.append(parse_record(source.read_at(length, offset)))
                    size += found[-1]["payload_bytes"]
                    if size > READ_BYTES:
                        yield pd.DataFrame(found, columns=columns, dtype=object)
                        found, size = [], 0
                yield pd.DataFrame(found, columns=columns, dtype=object)


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in column ``package``, as ``RECORD_SCHEMA``."""
    names = max(1, packages.count())
    # Explicit numbers, as Spark would merge these few small rows into one task.
    located = packages.repartition(names, "package").mapInPandas(_locate, "package string, offset long, length long")
    located = store(located, "record_places")
    tasks = max(names, (located.agg(F.sum("length")).first()[0] or 0) // STRETCH_BYTES)
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    return located.repartition(tasks, "package", stretch).mapInPandas(_fetch, RECORD_SCHEMA)
