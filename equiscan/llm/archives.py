"""Web archives: pages written as WARC records, and a merged index of all captures.

Pages with equal payloads are stored once; later reading finds the others as
revisits.  Each archive's captures are a run sorted by URL key and time.  The
runs are dealt into key ranges, and every range merges its share of all runs
with a loser tree, which gives one ordered capture history.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000

CAPTURES = ("url_key string, captured_at string, page_id bigint, archive string, position bigint, record_type string, "
            "payload_digest string, payload_bytes bigint, refers_to bigint")


def url_key(url: str | None) -> str:
    """The URL without scheme, host labels reversed, so that a site's captures stand together; '' for null."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").strip().lower()
    port = f":{parts.netloc.rpartition(':')[2]}" if parts.netloc.rpartition(":")[2].isdigit() and ":" in parts.netloc else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _base32(hexes: pd.Series) -> pd.Series:
    return hexes.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode())


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one WARC 1.1 record per ``pages(page_id, url, html, captured_at)`` row to gzip files in ``path``.

    Of equal payloads of at least ``least_bytes`` the one with the largest page_id
    is stored as response; the others are revisits that refer to it.  Smaller
    ones are all responses.  Rows that repeat that page_id are responses too, as
    are rows without page_id.  A null html is an empty payload.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"), F.col("captured_at").cast("timestamp").alias("captured_at"))
    size = F.octet_length("html")
    prints = pages.where((size >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha1("html").alias("digest"))
    newest = prints.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = prints.join(newest, "digest").where("page_id <> refers_to").distinct()
    digest, b32 = F.sha1("html"), F.pandas_udf(_base32, "string")
    pages = pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(_END))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Date: "), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), b32("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)
    pages.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, headers, block) of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at {at}")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        body = end + 4
        size = int(headers["content-length"])
        yield at, headers, data[body : body + size]
        at = body + size + 4


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _captures(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            run = []
            for position, headers, block in parse_records(zlib.decompress(content.as_py(), 31)):
                head, _, payload = block.partition(b"\r\n\r\n")
                size = int(head.lower().rpartition(b"content-length:")[2])
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                if headers["warc-type"] == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"{path}: the payload at {position} is damaged")
                run.append((url_key(headers["warc-target-uri"]), headers.get("warc-date", ""), _page(headers["warc-record-id"]),
                            path.rpartition("/")[2], position, headers["warc-type"], digest, size, _page(headers.get("warc-refers-to"))))
            run.sort(key=capture_order)
            if run:
                yield _batch(run, schema)


def capture_order(row: tuple) -> tuple:
    """By URL key, time and page; captures without page_id first."""
    return row[0], row[1], row[2] is not None, row[2] or 0, row[3], row[4]


def merge_runs(runs: list[list], key) -> Iterator:
    """All items of the sorted ``runs`` in order.

    A tree of losers: each inner node keeps the run that lost the match there, so
    the next item costs one match per level on the winner's way up.
    """
    done = (1,)
    leaves = max(1, len(runs))
    at = [0] * leaves

    def head(run: int) -> tuple:
        return (0, key(runs[run][at[run]]), run) if run < len(runs) and at[run] < len(runs[run]) else done

    losers: list = [None] * leaves
    for run in range(leaves):
        winner, node = (head(run), run), (run + leaves) // 2
        while node and losers[node] is not None:
            losers[node], winner = max(losers[node], winner), min(losers[node], winner)
            node //= 2
        losers[node] = winner
    winner = losers[0]
    while winner[0] != done:
        run = winner[1]
        yield runs[run][at[run]]
        at[run] += 1
        winner, node = (head(run), run), (run + leaves) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            runs.setdefault(row[3], []).append(row)
    for run in runs.values():
        run.sort(key=capture_order)  # in order already unless the shuffle mixed it; then this costs one pass
    out = []
    for row in merge_runs(list(runs.values()), capture_order):
        out.append(row)
        if len(out) == 10_000:
            yield _batch(out, schema)
            out = []
    if out:
        yield _batch(out, schema)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The capture index of all archives in ``path``, in order of URL key, time and page_id.

    ``archive`` and ``position`` (in the uncompressed file) lead to the record.
    ``payload_bytes`` and ``payload_digest`` are of the full payload, also for revisits.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(spark.createDataFrame([], CAPTURES).schema)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    captures = files.mapInArrow(lambda batches: _captures(batches, schema), CAPTURES)
    ranges = captures.repartitionByRange("url_key", "captured_at", "page_id")
    return ranges.mapInArrow(lambda batches: _merge_range(batches, schema), CAPTURES)
