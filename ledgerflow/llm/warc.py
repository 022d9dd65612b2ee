"""WARC archives of web pages: writing with revisit records, and reading by boundary chains.

The words that open a record may also stand inside a payload, so a reader that starts anywhere
in a file can't trust them. Here every task reports, for each place that looks like a record,
where the next record must begin. The true records are those that this chain reaches from the
start of the file; pointer jumping finds them in few rounds however long the file is.

Archives are written and read by Spark's text source, whose line separator is set to what ends
a record (writing) or begins one (reading), so they can lie on any storage that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import scratch_path, stored

MAGIC = "WARC/1."
RECORD_END = "\r\n\r\n"
# A record opens a line. Within a header only a line's end could do so, so no field's value can hold this.
OPENING = f"\n{MAGIC}"
FIELDS = re.compile(rb"([A-Za-z-]+):[ \t]*([^\r\n]*)\r\n")
CANDIDATE = ("file string, part long, begin long, size long, next long, kind string, page string, refers string, "
             "url string, payload_bytes long, payload_digest string, whole boolean")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32 (A-Z, 2-7): each five hex digits are four of its letters."""
    parts = (F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str | None = None, min_bytes: int = 0, date: str = "2027-01-01T00:00:00Z",
                   compression: str = "gzip") -> str:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the folder.

    Of records with equal payloads of at least ``min_bytes`` bytes the one with the smallest
    page_id is a response, the others are revisits that name it and carry no payload. Rows that
    repeat this page_id are responses too; without any page_id all are. A null html is an empty
    payload; line breaks in a url become spaces.
    """
    path = path or scratch_path(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
                           F.sha2(payload, 256).alias("same"))
    first = records.groupBy("same").agg(F.min("page_id").alias("first"))
    size = F.octet_length("payload")
    revisit = (size >= min_bytes) & F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    head = F.concat(F.lit(f"{MAGIC}0\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
                    field("WARC-Record-ID", page("page_id")), field("WARC-Date", date),
                    field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
                    field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("payload")))),
                    field("WARC-Payload-Length", size.cast("string")),
                    F.when(revisit, F.concat(field("WARC-Refers-To", page("first")), field("Content-Length", "0")))
                    .otherwise(field("Content-Length", size.cast("string"))), F.lit("\r\n"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    (records.join(first, "same").select(F.concat(head, body).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", compression).text(path))
    return path


def fragments(spark: SparkSession, path: str) -> DataFrame:
    """The text between record openings, with the file and the part of it that a task read."""
    return (spark.read.option("lineSep", OPENING).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                    F.col("value").cast("binary").alias("value")))


def positions(batch: pa.RecordBatch, state: list) -> Iterator[tuple[str, int, int, bytes]]:
    """File, part and place within the part of each fragment; ``state`` carries over between batches.

    A file's first fragment has no opening before it and still holds its own magic.
    """
    for file, part, value in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
        if state[:2] != [file, part]:
            state[:] = [file, part, 0]
        yield file, part, state[2], value
        state[2] += len(value) + len(OPENING)


def record_begin(part: int, at: int) -> int:
    """Where the magic of the fragment at ``at`` stands in its part."""
    return at - len(MAGIC) if part or at else 0


def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every fragment where it begins in its part and, if it looks like a record, where the next must begin."""
    state: list = [None, None, 0]
    for batch in batches:
        rows = []
        for file, part, at, value in positions(batch, state):
            # The next opening took a line break, which may be the last of this header.
            head, mark, _ = (value + b"\n").partition(b"\r\n\r\n")
            body = value[len(head) + len(mark):]
            fields = {name.lower(): text for name, text in FIELDS.findall(head + b"\r\n")} if mark else {}
            length = fields.get(b"content-length", b"")
            row = [file, part, record_begin(part, at), len(value) + len(OPENING), None, *[None] * 7]
            opened = part or at or value.startswith(MAGIC.encode())
            if opened and length.isdigit() and b"warc-type" in fields:
                size, revisit = int(length), fields[b"warc-type"] == b"revisit"
                whole = len(body) >= size
                payload = body[:size]
                ids = [re.sub(rb"^<urn:page:|>$", b"", fields.get(name, b"")).decode("utf-8", "replace") or None
                       for name in (b"warc-record-id", b"warc-refers-to")]
                row[4:] = [at + len(head) + 4 + size + 4, fields[b"warc-type"].decode("utf-8", "replace"), *ids,
                           fields.get(b"warc-target-uri", b"").decode("utf-8", "replace"),
                           int(fields.get(b"warc-payload-length", b"0")) if revisit else size,
                           fields.get(b"warc-payload-digest", b"")[5:].decode() if revisit
                           else base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else None, whole]
            rows.append(row)
        kinds = [pa.string(), *[pa.int64()] * 4, *[pa.string()] * 4, pa.int64(), pa.string(), pa.bool_()]
        names = [field.split()[0] for field in CANDIDATE.split(", ")]
        yield pa.record_batch([pa.array(column, kind) for column, kind in
                               zip(list(zip(*rows, strict=True)) or [()] * len(kinds), kinds, strict=True)], names=names)


def block_exits(nodes: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of one block the first place beyond the block that its chain leads to."""
    nodes = nodes.sort_values("begin")
    known: dict[int, int] = {}
    end = (nodes["block"].iloc[0] + 1) * nodes["width"].iloc[0]
    for begin, following in zip(nodes["begin"].to_numpy()[::-1].tolist(), nodes["next"].to_numpy()[::-1].tolist(), strict=True):
        known[begin] = following if following >= end else known.get(following, -1)
    return pd.DataFrame({"file": nodes["file"], "begin": nodes["begin"], "exit": nodes["begin"].map(known)})


def block_records(nodes: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one block that the chain visits from its entry on."""
    following = dict(zip(nodes["begin"].tolist(), nodes["next"].tolist(), strict=True))
    at, found = int(nodes["entry"].iloc[0]), []
    while at in following:
        found.append(at)
        at = following[at]
    return pd.DataFrame({"file": nodes["file"].iloc[0], "begin": np.array(found, dtype=np.int64)})


def record_starts(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """The true records among ``nodes`` (file, begin, next): those reachable from each file's start.

    Chains are first shortened to one jump per block of ``block_bytes``. Then every round doubles
    the length of the jumps and adds the places they reach, until one round has covered all
    blocks of the largest file.
    """
    blocks = nodes.select("file", "begin", "next", F.floor(F.col("begin") / block_bytes).alias("block"),
                          F.lit(block_bytes).cast("long").alias("width"))
    jumps = stored(blocks.groupBy("file", "block").applyInPandas(block_exits, "file string, begin long, exit long"), "jumps")
    entries = nodes.where("begin = 0").select("file", F.col("begin").alias("entry"))
    remaining = (blocks.agg(F.max("block")).first()[0] or 0)
    while remaining:
        step = jumps.withColumnRenamed("begin", "entry")
        entries = stored(entries.union(entries.join(step, ["file", "entry"]).select("file", "exit")).distinct(), "entries")
        jumps = stored(jumps.join(jumps.select("file", F.col("begin").alias("exit"), F.col("exit").alias("further")),
                                  ["file", "exit"]).select("file", "begin", F.col("further").alias("exit")), "jumps")
        remaining //= 2
    entered = entries.withColumn("block", F.floor(F.col("entry") / block_bytes))
    return blocks.join(entered, ["file", "block"]).groupBy("file", "block").applyInPandas(
        block_records, "file string, begin long")


def read_archives(spark: SparkSession, path: str, block_bytes: int = 16 << 20) -> DataFrame:
    """The records of the archives in ``path``, whatever their payloads contain.

    Returns ``file``, ``begin`` (byte offset of the record, uncompressed), ``kind``, ``page``, ``refers``, ``url``,
    ``payload_bytes`` and ``payload_digest`` (computed from the payload; a revisit states those of the
    response it refers to). An archive without records gives no rows.
    """
    found = stored(fragments(spark, path).mapInArrow(candidates, CANDIDATE), "record-candidates")
    # Places are counted from the start of each task's part; the parts before it give its offset.
    parts = found.groupBy("file", "part").agg(F.sum("size").alias("length"))
    offsets = parts.select("file", "part", (F.sum("length").over(Window.partitionBy("file").orderBy("part"))
                                            - F.col("length")).alias("offset"))
    placed = (found.join(offsets, ["file", "part"]).withColumn("begin", F.col("begin") + F.col("offset"))
              .withColumn("next", F.col("next") + F.col("offset")))
    nodes = stored(placed.where("next IS NOT NULL").select("file", "begin", "next"), "record-chain")
    starts = stored(record_starts(nodes, block_bytes), "record-starts")
    records = placed.join(starts, ["file", "begin"])
    names = ["file", "begin", "kind", "page", "refers", "url", "payload_bytes", "payload_digest"]
    split = stored(records.where("NOT whole").select(*names, "next"), "split-records")
    if split.isEmpty():
        return records.select(*names)
    bodies = payloads(spark, path, offsets, split.select("file", "begin", "next"), block_bytes)
    mended = split.drop("payload_digest").join(bodies, ["file", "begin"]).withColumn("payload_digest", payload_digest(F.col("payload")))
    return records.where("whole").select(*names).union(mended.select(*names))


def payloads(spark: SparkSession, path: str, offsets: DataFrame, records: DataFrame, block_bytes: int) -> DataFrame:
    """The payloads of ``records`` (file, begin, next), put together from the fragments they span."""

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = [None, None, 0]
        for batch in batches:
            rows = list(positions(batch, state))
            yield pa.record_batch({"file": pa.array([r[0] for r in rows], pa.string()),
                                   "part": pa.array([r[1] for r in rows], pa.int64()),
                                   "at": pa.array([record_begin(r[1], r[2]) for r in rows], pa.int64()),
                                   "value": pa.array([r[3] for r in rows], pa.binary())})

    pieces = (fragments(spark, path).mapInArrow(located, "file string, part long, at long, value binary")
              .join(offsets, ["file", "part"]).select("file", (F.col("at") + F.col("offset")).alias("at"), "value")
              .withColumn("block", F.floor(F.col("at") / block_bytes)))
    spans = records.withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_bytes),
                                                             F.floor(F.col("next") / block_bytes))))
    whole = (pieces.join(spans, ["file", "block"]).where("at >= begin AND at < next").groupBy("file", "begin")
             .agg(F.first("next").alias("next"), F.array_sort(F.collect_list(F.struct("at", "value"))).alias("pieces")))

    @F.arrow_udf("binary")
    def body(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for pieces in batch.to_pylist():
                head, _, rest = OPENING.encode().join(piece["value"] for piece in pieces).partition(b"\r\n\r\n")
                size = int({name.lower(): text for name, text in FIELDS.findall(head + b"\r\n")}[b"content-length"])
                out.append(rest[:size])
            yield pa.array(out, pa.binary())

    return whole.select("file", "begin", body("pieces").alias("payload"))
