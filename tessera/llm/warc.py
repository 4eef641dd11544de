"""Web archives: pages written as WARC records with revisits, read back, and merged into capture histories.

The archives are gzip files of records, written by Spark's text writer with the record separator as line end.
Each archive read back gives a run of captures sorted by URL key and time.  Runs are cut at common key ranges,
and each range is merged by a loser tree over its runs, which puts all captures of the corpus in order.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_batches import whole_text
from tessera.session import cut_lineage, work_path
from tessera.sources.tables import read_table

BASE32_DIGITS, BASE32_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Pages carry no capture time; they count as captured one a second in the order of their ids from this second on.
FIRST_CAPTURE = 1_704_067_200
#: Payload bytes per archive file and captures per merged range, on average.
FILE_BYTES, RANGE_CAPTURES = 8 << 20, 50_000
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")
FIELDS = [field.split(" ")[0] for field in CAPTURE.split(", ")]
ARROW = pa.schema([(field.split(" ")[0], pa.int64() if field.endswith("long") else pa.string()) for field in CAPTURE.split(", ")])


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base32, as WARC digests are written."""
    digest = F.upper(F.sha1(payload))
    eighths = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*eighths), BASE32_DIGITS, BASE32_LETTERS)


def _one_line(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per page (page_id, url, html) to gzip archives under ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the largest page_id is a response and the
    others revisit it; their records carry the HTTP header only.  A null html is an empty payload, and a null
    url leaves out the target address.
    """
    payload = whole_text("html")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("size"), base32_sha1(payload).alias("digest"))
    # One row per distinct payload, read once for both the responses and the size of the files.
    responses = cut_lineage(rows.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"),
                                                       F.sum("size").alias("bytes")))
    n, total = responses.agg(F.sum("n"), F.sum("bytes")).first()
    records_per_file = max(1, FILE_BYTES * (n or 0) // max(total or 0, 1) or 1)
    rows = rows.join(responses.filter("n > 1").select("digest", "response_id"), "digest", "left")
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("response_id") > F.col("page_id"))
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    time = F.date_format(F.timestamp_seconds(F.lit(FIRST_CAPTURE) + F.coalesce("page_id", F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", time), F.coalesce(line("WARC-Target-URI", _one_line(F.col("url"))), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("response_id"), F.lit(">"))),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def url_key(url: str) -> str:
    """Sort key of an address: host parts from the last to the first, then the path and query."""
    rest = url.partition("://")[2] or url
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def read_records(archive: bytes) -> Iterator[tuple]:
    """Captures of one gzip archive, with payload size and digest taken from the payload where there is one."""
    data, at = zlib.decompress(archive, wbits=31), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = _headers(data[at:end])
        block = data[end + 4:end + 4 + int(head["content-length"])]
        at = end + 4 + len(block) + 4
        if data[at - 4:at] != b"\r\n\r\n":
            raise ValueError(f"record {head['warc-record-id']} does not end where its length says")
        http, _, payload = block.partition(b"\r\n\r\n")
        number = lambda name: int(head[name][len("<urn:page:"):-1] or -1) if name in head else None
        page_id = number("warc-record-id")
        if head["warc-type"] == "revisit":
            size, digest = int(_headers(http)["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
        else:
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (url_key(head.get("warc-target-uri", "")), head["warc-date"], None if page_id == -1 else page_id, size, digest,
               head["warc-type"], number("warc-refers-to"))


def _order(capture: tuple) -> tuple:
    """URL key, time and page; a missing page id comes first."""
    return capture[0], capture[1], -1 if capture[2] is None else capture[2]


def _table(captures: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*captures), ARROW.types)], schema=ARROW)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all archives; those of one archive follow each other in order and share ``run``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                captures = sorted(read_records(content.as_py()), key=_order)
                if captures:
                    yield _table(captures).append_column("run", pa.array([name.as_py()] * len(captures)))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt.gz").load(path).select("path", "content")
    return cut_lineage(files.mapInArrow(runs, CAPTURE + ", run string"))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each inner node keeps the loser of its match, the winner goes up.

    After a capture is given out, only the matches on its run's way to the top are played again.
    """
    k = len(runs)
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    keys = [None if head is None else _order(head) for head in heads]

    def beats(one: int, two: int) -> bool:
        return keys[two] is None or (keys[one] is not None and (keys[one], one) < (keys[two], two))

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        one, two = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (one, two) if beats(one, two) else (two, one)
    best = winners[1] if k > 1 else 0
    while k and keys[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        keys[best] = None if heads[best] is None else _order(heads[best])
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_histories(runs: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page: ``range`` orders the ranges, ``place`` the captures within.

    The borders of the ranges are drawn from an evenly hashed sample of about 50 captures per range; it affects
    the ranges' sizes only.  A range may begin and end within the captures of one URL.
    """
    n = runs.count()
    n_ranges = -(-n // RANGE_CAPTURES)
    rate = max(1, n // max(50 * n_ranges, 1))
    drawn = runs.filter(F.pmod(F.xxhash64("page_id", "url_key"), F.lit(rate)) == 0) if n_ranges > 1 else runs.limit(0)
    keys = sorted(_order(tuple(r)) for r in drawn.select("url_key", "captured_at", "page_id").collect())
    borders = [keys[i * len(keys) // n_ranges] for i in range(1, n_ranges)] if keys else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            captures = list(zip(*(batch[name].to_pylist() for name in FIELDS)))
            run = batch["run"].to_pylist()
            pieces: dict[tuple[int, str], list[tuple]] = {}
            for capture, name in zip(captures, run):
                pieces.setdefault((bisect_right(borders, _order(capture)), name), []).append(capture)
            for (place, name), piece in pieces.items():
                part = _table(piece)
                yield pa.RecordBatch.from_pydict({"range": pa.array([place], pa.int64()), "run": pa.array([name])} | {
                    field: pa.ListArray.from_arrays(pa.array([0, len(piece)], pa.int32()), part[field]) for field in FIELDS})

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        # Batches of one archive came in order, but their pieces may not; each is a sorted run of its own.
        pieces = zip(*(table[field].to_pylist() for field in FIELDS))
        merged = list(merge_runs([list(zip(*piece)) for piece in pieces]))
        result = pa.Table.from_batches([_table(merged)])
        return (result.append_column("range", pa.array([key[0].as_py()] * len(merged), pa.int64()))
                .append_column("place", pa.array(range(len(merged)), pa.int64())))

    lists = "range long, run string, " + ", ".join("{} array<{}>".format(*field.split(" ")) for field in CAPTURE.split(", "))
    return runs.mapInArrow(cut, lists).groupBy("range").applyInArrow(merge, CAPTURE + ", range long, place long")


def run_page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back and return every page's capture."""
    path = work_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return capture_histories(read_runs(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "range", "place")
