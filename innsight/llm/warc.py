"""Web archives (WARC) written from pages and read back.

Pages with the same content are stored once: the one with the smallest id is a
``response`` record, the others are ``revisit`` records that refer to it.

A page may itself contain what looks like the start of a record. Readers
therefore look for every candidate, note where each would end, which is where
the next record would have to start, and follow these links from the start of
the file by pointer jumping. Only what the chain reaches is a record.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.shared import broadcast_if_small, stored

END = "\r\n\r\n"
START = re.compile(rb"WARC/1\.[01]\r\n")
#: Smaller contents are stored each time; a reference would not save anything.
SMALLEST_SHARED = 100


def _record(page: str, html: Column, original: Column) -> Column:
    """Header and content of a page's record; ``original`` is the id it refers to, or null."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    identity = lambda x: F.concat(F.lit("<urn:page:"), x.cast("string"), F.lit(">"))
    revisit = original.isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(field("WARC-Record-ID", identity(F.col(page))), F.lit("")),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2(html, 256))),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To", identity(original)))).otherwise(""),
        field("Payload-Length", F.octet_length(html).cast("string")),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, "0").otherwise(F.octet_length(html).cast("string"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(html))


def write_archives(pages: DataFrame, folder: str, *, records_per_file: int = 5_000) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to new files in ``folder``.

    A null html is empty content. A null page id or url leaves its field out.
    Rows that repeat a page id are written each time. A reader holds a file in
    memory, so ``records_per_file`` should follow the size of the pages.
    """
    html = F.coalesce("html", F.lit(""))
    contents = stored(pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("n"))
                      .where(f"n >= {SMALLEST_SHARED} and page_id is not null").drop("n"))
    firsts = (contents.groupBy("digest").agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
              .where("original < last").drop("last"))
    revisits = stored(contents.join(firsts, "digest").where("page_id > original")
                      .select("page_id", "original").distinct())
    (pages.select("page_id", "url", html.alias("html")).join(broadcast_if_small(revisits), "page_id", "left")
     .select(_record("page_id", F.col("html"), F.col("original")))
     .write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(folder))


def chain(offsets: np.ndarray, successors: np.ndarray, end: int) -> np.ndarray:
    """Which of the candidates (by ascending offset) the chain from offset 0 reaches.

    Doubling: after each round a pointer spans twice as many records.
    """
    n = offsets.size
    at = np.searchsorted(offsets, successors)
    found = (at < n) & (offsets[np.minimum(at, n - 1)] == successors)
    # Two stops after the candidates: the file's end, and nowhere.
    jump = np.concatenate([np.where(found, at, np.where(successors == end, n, n + 1)), [n, n + 1]])
    sound = jump[:n] != n + 1
    reached = np.zeros(n + 2, dtype=bool)
    reached[0] = n > 0 and offsets[0] == 0
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if np.array_equal(jump, jump[jump]) and np.array_equal(more, reached):
            return reached[:n] & sound
        reached, jump = more, jump[jump]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archive files in ``folder``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, and
    ``payload_bytes`` and ``payload_digest`` of the full content, for revisits
    too. A record cut off at the end of a
    file is left out; an empty folder gives no rows.
    """
    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch.path, batch.content):
                rows = []
                for m in START.finditer(data):
                    stop = data.find(b"\r\n\r\n", m.end())
                    fields = dict(line.split(b": ", 1) for line in data[m.end():max(stop, 0)].split(b"\r\n")
                                  if b": " in line)
                    length = fields.get(b"Content-Length", b"")
                    if not length.isdigit():
                        continue
                    content = data[stop + 4:stop + 4 + int(length)]
                    own = fields.get(b"WARC-Type") != b"revisit"
                    page, refers = (re.fullmatch(rb"<urn:page:(-?\d+)>", fields.get(name, b""))
                                    for name in (b"WARC-Record-ID", b"WARC-Refers-To"))
                    full = fields.get(b"Payload-Length", b"")
                    rows.append((
                        path, m.start(), stop + 8 + int(length), len(data), page and int(page[1]),
                        fields.get(b"WARC-Target-URI", b"").decode("utf-8", "replace"),
                        fields.get(b"WARC-Type", b"").decode("utf-8", "replace"), refers and int(refers[1]),
                        len(content) if own else int(full) if full.isdigit() else None,
                        hashlib.sha256(content).hexdigest() if own else
                        fields.get(b"WARC-Payload-Digest", b"").decode("utf-8", "replace").removeprefix("sha256:")))
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype(
                        {"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    schema = ("file string, offset long, successor long, file_bytes long, page_id long, url string, "
              "record_type string, refers_to long, payload_bytes long, payload_digest string")
    names = [x.split()[0] for x in schema.split(", ")]

    def reached(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("offset")
        return rows[chain(rows.offset.to_numpy(), rows.successor.to_numpy(), int(rows.file_bytes.iloc[0]))]

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return (files.mapInPandas(candidates, schema).groupBy("file").applyInPandas(reached, schema)
            .drop("file", "offset", "successor", "file_bytes"))
