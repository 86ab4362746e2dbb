"""Reading byte ranges of archive files from a remote archive, and planning the requests."""

from __future__ import annotations

import http.client
import time
from collections.abc import Callable, Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.session import ship_package

#: Replies after which a request is worth repeating.
TEMPORARY = frozenset((408, 425, 429, 500, 502, 503, 504))
TIMEOUT_SECONDS = 60
#: Ranges that start in one span of a file are read by one task.
SPAN_BYTES = 256 << 20
#: Fetched bytes are handed on together once there are this many.
HELD_BYTES = 1 << 20

#: Opens a connection to a base address; the rows to be read with it are there for stand-ins, which answer from them.
Connect = Callable[[str, pa.RecordBatch], http.client.HTTPConnection]


def connect(base: str, rows: pa.RecordBatch | None = None) -> http.client.HTTPConnection:
    """A connection to the host of an ``https://`` or ``http://`` address."""
    address = urlsplit(base)
    kind = {"https": http.client.HTTPSConnection, "http": http.client.HTTPConnection}[address.scheme]
    return kind(address.netloc, timeout=TIMEOUT_SECONDS)


class Archive:
    """One kept-alive connection to the files under a base address."""

    def __init__(self, base: str, open_connection: Callable[[], http.client.HTTPConnection], tries: int, wait: float):
        self.path, self.open, self.tries, self.wait = urlsplit(base).path.rstrip("/"), open_connection, tries, wait
        self.connection = None

    def close(self) -> None:
        if self.connection is not None:
            self.connection.close()
        self.connection = None

    def read(self, name: str, first: int, last: int) -> tuple[bytes | None, str | None]:
        """The bytes from ``first`` to ``last`` that exist, or the reason why there are none.

        The reply is judged by its head: whatever isn't the range asked for is left unread, as it may be a whole file.
        """
        for attempt in range(self.tries):
            if attempt:
                time.sleep(self.wait * 2 ** (attempt - 1))
            try:
                self.connection = self.connection or self.open()
                self.connection.request("GET", f"{self.path}/{quote(name)}", headers={"Range": f"bytes={first}-{last}"})
                reply = self.connection.getresponse()
                told = reply.getheader("Content-Range") or f"bytes {first}-"
                if reply.status == 206 and told.startswith(f"bytes {first}-"):
                    data = reply.read(last - first + 1)
                    if reply.read(1):  # more than was asked for
                        self.close()
                    return data, None
                self.close()
                error = f"status {reply.status}" if reply.status != 206 else f"another range, {told}"
                if reply.status == 200:
                    error = "the byte range was ignored"
                if reply.status not in TEMPORARY:
                    return None, error
            except (OSError, http.client.HTTPException) as e:
                self.close()
                error = f"{type(e).__name__}: {e}"
        return None, f"{error}, {self.tries} times"


def fetch(pointers: DataFrame, base: str, open_connection: Connect = connect, tries: int = 4, wait: float = 0.5) -> DataFrame:
    """Replace each pointer's remote bytes into ``record``, or say in ``failure`` why there are none.

    A file lies at ``base`` followed by its name. Pointers with ``first_byte`` and ``last_byte`` (see ``plan_requests``) take their
    part of that request; others ask for their own bytes. Pointers without a place or length aren't asked for. A column named ``answer``
    is for stand-ins and isn't returned.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(pointers.sparkSession)
    planned = "first_byte" in pointers.columns
    if planned:
        dealt = pointers.repartition("task").sortWithinPartitions("warc_filename", "first_byte", "last_byte")
    else:
        span = F.floor(F.coalesce("offset", F.lit(0)) / SPAN_BYTES)
        parts = 2 * pointers.sparkSession.sparkContext.defaultParallelism
        dealt = pointers.repartition(parts, "warc_filename", span).sortWithinPartitions("warc_filename", "offset")
    kept = [f for f in pointers.schema.fields if f.name not in ("answer", "first_byte", "last_byte", "task")]
    schema = T.StructType([*kept, T.StructField("record", T.BinaryType()), T.StructField("failure", T.StringType())])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            archive = Archive(base, lambda: open_connection(base, batch), tries, wait)
            request, reply = None, (None, None)
            found, errors, size = [], [], 0
            keys = [batch.column(c).to_pylist() for c in ("warc_filename", "offset", "length")]
            ranges = [batch.column(c).to_pylist() for c in ("first_byte", "last_byte")] if planned else [keys[1], [None] * len(batch)]
            for i, (name, offset, length, first, last) in enumerate(zip(*keys, *ranges)):
                if None in (name, offset, length) or offset < 0 or length < 1:
                    data, error = None, "fetch: no such range"
                else:
                    asked = name, first, last if planned else offset + length - 1
                    if asked != request:
                        request, reply = asked, archive.read(*asked)
                    data = reply[0] and reply[0][offset - first:offset - first + length]
                    error = None if data else f"fetch: {reply[1] or 'nothing there'}"
                found.append(data or None)
                errors.append(error)
                size += len(data or b"")
                if size >= HELD_BYTES or i + 1 == len(batch):
                    first_row = i + 1 - len(found)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(f.name).slice(first_row, len(found)) for f in kept), pa.array(found, pa.binary()), pa.array(errors, pa.string())],
                        schema=arrow)
                    found, errors, size = [], [], 0
            archive.close()

    return dealt.mapInArrow(read, schema)


# --- Planning requests ---------------------------------------------------------------

REQUESTS = "warc_filename string, offset long, length long, first_byte long, number long"


def _merge(batches: Iterator[pd.DataFrame], max_gap: int, max_span: int) -> Iterator[pd.DataFrame]:
    """Number the requests of each file; ``first_byte`` is that of the pointer's request."""
    name, first, end, number = None, 0, 0, 0
    for batch in batches:
        starts, numbers = [], []
        for file, offset, length in zip(batch["warc_filename"], batch["offset"], batch["length"]):
            last = max(end, offset + length)
            if file != name or offset - end > max_gap or last - first > max_span:
                number = 0 if file != name else number + 1
                name, first, last = file, offset, offset + length
            end = last
            starts.append(first)
            numbers.append(number)
        yield batch.assign(first_byte=starts, number=numbers)


def plan_requests(pointers: DataFrame, max_gap: int = 16384, max_span: int = 1 << 20, tasks: int = 64) -> DataFrame:
    """Distinct pointers with the request that covers them and the task that makes it.

    In each file a pointer joins the request before it if at most ``max_gap`` bytes lie between and the request then spans at most
    ``max_span`` bytes. Requests are dealt in the order of files and places, where the running total of their bytes passes
    equal parts, so that the bytes of any two tasks differ by no more than two half requests at either end. Pointers that
    name no bytes are left out.
    """
    ship_package(pointers.sparkSession)
    key = ["warc_filename", "offset", "length"]
    wanted = pointers.select(*key).where("warc_filename IS NOT NULL AND offset >= 0 AND length >= 1").distinct()
    merged = (wanted.repartition("warc_filename").sortWithinPartitions(*key)
              .mapInPandas(lambda b: _merge(b, max_gap, max_span), REQUESTS))
    request = Window.partitionBy("warc_filename", "number")
    merged = merged.withColumn("last_byte", F.max(F.col("offset") + F.col("length") - 1).over(request))
    requests = merged.groupBy("warc_filename", "number").agg((F.max("last_byte") - F.min("first_byte") + 1).alias("bytes"))
    # Running totals: of files over all (one row a file), then of requests within a file.
    files = requests.groupBy("warc_filename").agg(F.sum("bytes").alias("file_bytes"))
    before = F.sum("file_bytes").over(Window.orderBy("warc_filename")) - F.col("file_bytes")
    files = files.withColumns({"before": before, "total": F.sum("file_bytes").over(Window.partitionBy())})
    within = F.sum("bytes").over(Window.partitionBy("warc_filename").orderBy("number"))
    middle = F.col("before") + within - F.col("bytes") / 2
    dealt = requests.join(files, "warc_filename").select(
        "warc_filename", "number", F.floor(middle * tasks / F.col("total")).cast("int").alias("task"))
    return merged.join(dealt, ["warc_filename", "number"]).select(*key, "first_byte", "last_byte", "task")
