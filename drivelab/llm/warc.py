"""WARC archives written and read in parallel.

Writing: each page becomes a WARC record.  Of pages with equal payloads of
some size only one is stored, and the others refer to it (revisit records).

Reading: archives are split anywhere, and the text that starts a record may
also stand inside a payload.  So every place where it occurs is a candidate,
and its header tells where the next record would start.  Each task follows
these offsets through its own split; pointer jumping over what leaves the
splits then finds, from the start of each file, the places that are really
reached.  All other candidates are part of a payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelab.operators.joins import sized
from drivelab.session import ensure_checkpoint_dir

MAGIC = "WARC/1.0\r\n"
MIN_REVISIT_BYTES = 1000

_RECORD = ("id string, type string, url string, refers_to string, payload_bytes long, payload_digest string, "
           "intact boolean")


def find_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                  min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``(id, digest, refers_to)`` of pages whose payload equals that of a larger id and has at least ``min_bytes`` bytes."""
    ensure_checkpoint_dir(pages.sparkSession)
    digests = pages.where(F.octet_length(payload_col) >= min_bytes).select(
        F.col(id_col).alias("id"), F.sha1(payload_col).alias("digest"))
    repeated = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where(
        "least < refers_to").select("digest", "refers_to").checkpoint()
    return digests.join(sized(repeated), "digest").where("id < refers_to").select(
        "id", "digest", "refers_to").distinct().checkpoint()


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line ends in the value are percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html", min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write every row of ``pages`` as a record of WARC files in the new folder ``path``.

    The payload is the text in UTF-8, a null one is empty.  Record ids are
    ``urn:page:`` and the row's id; rows with a null id have none.  Of rows that share an id, only those with
    the repeated payload are revisits.
    """
    revisits = find_revisits(pages, id_col, payload_col, min_bytes)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload")).join(
        sized(revisits), ["id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _header("Content-Length", F.octet_length("payload")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    urn = F.lit("<urn:page:")
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", F.concat(urn, F.col("id"), F.lit(">"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                           "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.concat(urn, F.col("refers_to"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", F.octet_length("block")), F.lit("\r\n"), F.col("block"))
    # Two line ends close a record, so they serve as the writer's line separator.
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record of the WARC files in ``path``.

    Columns: id, type, url, refers_to, payload_bytes and payload_digest (of
    the full payload, also for revisits), intact (the stored payload has the
    digest that its header gives) and, if asked for, payload (null for
    revisits).  A record cut off by the end of its file is not intact.
    """
    ensure_checkpoint_dir(spark)
    # The reader splits files of any size at the text that starts a record.
    chunks = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    places = _reached(chunks)
    found = chunks.select("file", "block", F.col("value").cast("binary").alias("value")).mapInArrow(
        _record_reader(spark.sparkContext.broadcast(places), payload),
        f"{_RECORD}, payload binary, file string, start long, place long, piece binary")
    if not places["spread"]:  # no record is spread over splits
        return found.drop("file", "start", "place", "piece", *([] if payload else ["payload"]))
    found = found.checkpoint()
    parts = found.where("piece is not null").groupBy("file", "start").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("parts"))
    joined = parts.select(F.aggregate("parts", F.lit(b""), lambda out, p: F.concat(out, p["piece"])).alias("record"))
    whole = found.where("piece is null").drop("file", "start", "place", "piece")
    rest = joined.mapInArrow(lambda batches: (_rows([parse_record(r.as_py(), payload) for r in b.column(0)])
                                              for b in batches), f"{_RECORD}, payload binary")
    return whole.unionByName(rest).drop(*([] if payload else ["payload"]))


def _reached(chunks: DataFrame) -> dict:
    """Where the records of each split begin: one entry per split, at most a few hundred bytes each."""
    head = F.substring_index("value", "\r\n\r\n", 1)
    narrow = chunks.select(
        "file", "block", F.octet_length("value").cast("long").alias("length"), F.octet_length(head).cast("long").alias("head"),
        F.regexp_extract(F.concat(F.lit("\r\n"), head), r"(?i)\r\nContent-Length:\s*(\d{1,18})\s*(?:\r\n|$)", 1)
        .try_cast("long").alias("content"))
    exits = narrow.mapInArrow(_follow, "file string, block long, at long, exit long, last long, size long").checkpoint()
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = exits.where("at is null").select("file", "block", "size", F.coalesce(
        F.sum("size").over(before), F.lit(0)).alias("base")).checkpoint()
    placed = exits.join(splits.drop("size"), ["file", "block"])
    jumps = placed.where("at is not null").select(
        "file", "block", *((F.col(c) + F.col("base")).alias(c) for c in ("at", "exit", "last"))).checkpoint()
    # Only places that some split's chain leads to matter from here on: about one for each split.
    step = jumps.join(jumps.select("file", F.col("exit").alias("at")).distinct(), ["file", "at"], "left_semi").select(
        "file", "at", "exit").checkpoint()
    reached = jumps.where("at = 0").select("file", "at").checkpoint()
    first, count = jumps.where("at = 0").select("file", "at", "exit"), -1
    step = step.unionAll(first)
    while (now := reached.count()) != count:
        count = now
        ahead = reached.join(step, ["file", "at"]).select("file", F.col("exit").alias("at"))
        reached = reached.unionAll(ahead.join(jumps, ["file", "at"], "left_semi")).distinct().checkpoint()
        step = step.alias("a").join(step.alias("b"), (F.col("a.file") == F.col("b.file")) & (
            F.col("a.exit") == F.col("b.at"))).select("a.file", "a.at", "b.exit").checkpoint()
    entries = {(r["file"], r["block"]): r for r in jumps.join(reached, ["file", "at"]).collect()}
    return _owners(splits.orderBy("file", "block").collect(), entries)


def _owners(splits: list, entries: dict) -> dict:
    """For each split its place in its file, where its first record begins, and the record that reaches into it."""
    out, spread = {}, False
    file, owner, until, end = None, None, 0, 0
    for split in splits:
        if split["file"] != file:
            spread |= until > end
            file, owner, until = split["file"], None, 0
        first = split["base"] - len(MAGIC)
        inside = owner is not None and until > first
        spread |= inside
        entry = entries.get((file, split["block"]))
        out[file, split["block"]] = (first, entry and entry["at"], owner if inside else None)
        if entry:
            owner, until = entry["last"], entry["exit"]
        end = first + split["size"]
    return {"splits": out, "spread": spread or until > end}


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its size, and for each candidate where its chain of records leaves the split."""
    names = ["file", "block", "at", "exit", "last", "size"]

    def finish(split, at, after, size):
        exits, last = {}, {}
        for place, to in zip(reversed(at), reversed(after), strict=True):
            exits[place], last[place] = (exits[to], last[to]) if to in exits else (to, place)
        n = len(at)
        return pa.record_batch([
            pa.array([split[0]] * (n + 1), pa.string()), pa.array([split[1]] * (n + 1), pa.int64()),
            pa.array([*at, None], pa.int64()), pa.array([*map(exits.get, at), None], pa.int64()),
            pa.array([*map(last.get, at), None], pa.int64()), pa.array([None] * n + [size], pa.int64())], names=names)

    split, at, after, size = None, [], [], 0
    for batch in batches:
        for file, block, length, head, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if split != (file, block):
                if split:
                    yield finish(split, at, after, size)
                split, at, after, size = (file, block), [], [], 0
            start = size - len(MAGIC)
            if content is not None:
                at.append(start)
                after.append(start + len(MAGIC) + head + 4 + content + 4)
            size += length + len(MAGIC)
    if split:
        yield finish(split, at, after, size)


def _record_reader(places, with_payload: bool):
    """Reads the chunks of each split into records; parts of records that reach over splits come as pieces."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = places.value["splits"]
        # Of the record being read: where it starts, its chunks in this split, where the next record starts.
        split, at, start, parts, until = None, 0, None, [], None
        for batch in batches:
            rows, pieces = [], []
            for file, block, value in zip(*batch.columns, strict=True):
                value = value.as_py()
                if split != (key := (file.as_py(), block.as_py())):
                    if parts:
                        pieces.append((split[0], start, *_joined(parts)))
                    split, parts = key, []
                    at, until, start = splits[key]
                if at == until:
                    if parts:
                        pieces.append((split[0], start, *_joined(parts)))
                    start, parts, until = at, [], at + _record_size(value)
                if start is not None:
                    parts.append((at, value))
                at += len(MAGIC) + len(value)
                if parts and parts[0][0] == start and at >= until:
                    rows.append(parse_record(_joined(parts)[1], with_payload))
                    start, parts = None, []
            yield _rows(rows, pieces)
        if parts:
            yield _rows([], [(split[0], start, *_joined(parts))])

    return read


def _joined(parts: list[tuple[int, bytes]]) -> tuple[int, bytes]:
    return parts[0][0], b"".join(MAGIC.encode() + value for _, value in parts)


def _record_size(chunk: bytes) -> int:
    """Bytes from the start of a record to the next one, from what follows the record's first line."""
    head = chunk.partition(b"\r\n\r\n")[0]
    return len(MAGIC) + len(head) + 4 + int(_fields(head)["content-length"]) + 4


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes, with_payload: bool = True) -> tuple:
    """The row of one whole record, from its first line to the two line ends after its block."""
    head, _, rest = record[len(MAGIC) :].partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    told = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = told if revisit else hashlib.sha1(payload).hexdigest()
    size = int(_fields(http).get("content-length", 0)) if revisit else len(payload)
    name = {k: fields[k].removeprefix("<urn:page:").removesuffix(">") if k in fields else None
            for k in ("warc-record-id", "warc-refers-to")}
    return (name["warc-record-id"], fields.get("warc-type"), fields.get("warc-target-uri"), name["warc-refers-to"],
            size, digest, digest == told, payload if with_payload and not revisit else None)


def _rows(rows: list[tuple], pieces: list[tuple] | None = None) -> pa.RecordBatch:
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    names = [c.split()[0] for c in _RECORD.split(", ")] + ["payload"]
    if pieces is not None:
        rows = [(*r, None, None, None, None) for r in rows] + [(None,) * 8 + p for p in pieces]
        types += [pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names += ["file", "start", "place", "piece"]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)
