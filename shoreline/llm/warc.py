"""Write web pages to WARC archives and read archives back.

Large records are written in segments and payloads in chunked transfer framing, as crawlers do.
The reader takes any archive in which records may be split: it gathers continuation records by
the record that they continue, puts them in order, checks the total length and removes the
framing.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.common import stored, whole_text

RECORD_END = "\r\n\r\n"
DATE = "1970-01-01T00:00:00Z"
#: Characters of a page in each transfer chunk, and of a record in each segment.
CHUNK = 4096
SEGMENT = 65536
#: Pages are written in portions of about this many characters, and so many portions go into one
#: archive file. The reader holds one compressed file in memory.
PORTION = 4 << 20
FILE_PORTIONS = 128
#: Blocks that the reader hands on at once, in bytes.
BATCH = 16 << 20


def _record(fields: dict[str, object], block: str) -> str:
    fields = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": DATE} | fields
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', '', str(v))}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block.encode())}", "", block])


def records(page: dict) -> Iterator[str]:
    """The WARC records of a page, without the line ends that follow each.

    ``page`` has id, url, payload, digest, and refers_to if an equal payload is stored elsewhere.
    Parts are cut between characters, so that each is text by itself.
    """
    payload, target = page["payload"], {"WARC-Target-URI": page["url"], "Page-ID": page["id"]}
    target |= {"WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http; msgtype=response"}
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["refers_to"] is not None:
        kind = {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record(kind | target | {"Refers-To-Page-ID": page["refers_to"]}, f"{head}Content-Length: {len(payload.encode())}\r\n\r\n")
        return
    parts = (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))
    body = "".join(f"{len(part.encode()):x}\r\n{part}\r\n" for part in parts)
    message = f"{head}Transfer-Encoding: chunked\r\n\r\n{body}0\r\n\r\n"
    if len(message) <= SEGMENT:
        yield _record({"WARC-Type": "response"} | target, message)
        return
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    yield _record({"WARC-Record-ID": origin, "WARC-Type": "response"} | target | {"WARC-Segment-Number": 1}, message[:SEGMENT])
    for number, at in enumerate(range(SEGMENT, len(message), SEGMENT), 2):
        last = len(message.encode()) if at + SEGMENT >= len(message) else None
        place = {"WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": last}
        yield _record({"WARC-Type": "continuation"} | place, message[at : at + SEGMENT])


def write_pages(pages: DataFrame, path: str, smallest: int = 1000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every page to gzipped archives in a new folder.

    Of equal payloads of at least ``smallest`` bytes, that of the largest id is written as a
    response, the others as revisits of it. Rows that share this id are all responses. A null page
    is an empty payload; null ids and addresses are left out of the record.
    """
    html = whole_text(html_col)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("payload")).withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    # The groups are joined on the digest alone: adaptive execution can then split a hot one.
    length = F.octet_length("payload")
    groups = rows.where(length >= smallest).groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stored(groups.where("n > 1").drop("n"))
    found = rows.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("id").isNull() | (F.col("id") != F.col("first")), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            portion, size = [], 0
            for page in batch.to_dict("records"):
                portion.extend(records(page))
                size += len(page["payload"])
                if size > PORTION:
                    yield pd.DataFrame({"record": [RECORD_END.join(portion)]})
                    portion, size = [], 0
            if portion:
                yield pd.DataFrame({"record": [RECORD_END.join(portion)]})

    # Ids travel as text, since pandas would turn those of a column with nulls into floats.
    texts = found.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    archives = texts.mapInPandas(write, "record string").write.option("lineSep", RECORD_END).option("compression", "gzip")
    archives.option("maxRecordsPerFile", FILE_PORTIONS).text(path)


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by lower-case name, and the block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # line ends between records
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, plain or gzipped: fields, block."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content)
                rows, size = [], 0
                for fields, block in parse(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw):
                    rows.append((fields, block))
                    size += len(block)
                    if size > BATCH:
                        yield pd.DataFrame(rows, columns=["fields", "block"])
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=["fields", "block"])

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, "fields map<string,string>, block binary")


def http_payload(message: bytes) -> tuple[bytes, int]:
    """The body of an HTTP message without transfer framing, and the length that it states or has."""
    head, _, body = message.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        parts, at = [], 0
        while size := int(body[at : (end := body.index(b"\r\n", at))].partition(b";")[0], 16):
            parts.append(body[end + 2 : end + 2 + size])
            at = end + 2 + size + 2
        body, stated = b"".join(parts), None
    return body, int(stated[1]) if stated else len(body)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives in a folder, split ones put together again.

    Returns fields (header fields by lower-case name), complete, payload, payload_bytes. A record
    is incomplete if a segment is missing or the total length is wrong; its payload is then null.
    A revisit has an empty payload, but the length of the full one.
    """
    every = read_records(spark, path).where(F.element_at("fields", "warc-type").isin("response", "revisit", "continuation"))
    number = F.element_at("fields", "warc-segment-number").cast("int")
    whole = every.where(number.isNull()).select("fields", "block", F.lit(True).alias("complete"))
    origin = F.coalesce(F.element_at("fields", "warc-segment-origin-id"), F.element_at("fields", "warc-record-id"))
    total = F.element_at("fields", "warc-segment-total-length").cast("long")
    # A group holds the segments of one record.
    joined = (
        every.where(number.isNotNull())
        .groupBy(origin.alias("origin"))
        .agg(
            F.sort_array(F.collect_list(F.struct(number.alias("number"), "block"))).alias("parts"),
            F.max(total).alias("total"),
            F.max_by("fields", -number).alias("fields"),
        )
        .withColumn("block", F.aggregate("parts.block", F.lit(b""), lambda a, b: F.concat(a, b)))
        .withColumn("in_order", F.col("parts.number") == F.sequence(F.lit(1), F.size("parts")))
        .select("fields", "block", F.coalesce(F.col("in_order") & (F.octet_length("block") == F.col("total")), F.lit(False)).alias("complete"))
    )

    @F.pandas_udf("payload binary, payload_bytes long")
    def body(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([http_payload(b) if b is not None else (None, None) for b in blocks], columns=["payload", "payload_bytes"])

    pages = whole.union(joined)
    return pages.withColumn("body", body(F.when(F.col("complete"), F.col("block")))).select("fields", "complete", "body.*")
