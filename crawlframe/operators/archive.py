"""Staged archive files: writing them, reading byte ranges from them, and decoding records.

Archive bytes never travel through a shuffle here. Pointer rows (a few hundred
bytes each) are hash-partitioned by archive file and an offset bucket, sorted
by offset within each task, and a ``mapInArrow`` pass reads each range with one open
handle per file. The files lie in a folder that all executors mount.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions import warc
from crawlframe.session import local_path, ship_package

# Output Arrow batches are cut at this many rows or bytes, whichever comes first.
MAX_BATCH_ROWS = 512
MAX_BATCH_BYTES = 32 * 1024 * 1024
# A task reads at most this span of one archive file; larger files are split
# over several tasks by offset bucket so one hot file cannot serialise a job.
OFFSET_BUCKET_BYTES = 256 * 1024 * 1024
READ_RETRIES = 3


def safe_relative(name: str) -> str | None:
    """A store-relative path for an archive file name, or None if it escapes the store."""
    if not name or name.startswith("/") or "\\" in name:
        return None
    parts = name.split("/")
    if any(p in ("", ".", "..") for p in parts):
        return None
    return name


class FileStore:
    """Ranged reads from archive files under a folder; one open handle per file."""

    def __init__(self, root: str, retries: int = READ_RETRIES):
        self.root = root
        self.retries = retries
        self._name = None
        self._fh = None
        self._size = None

    def _open(self, name: str):
        if name == self._name:
            return
        self.close()
        rel = safe_relative(name)
        self._name = name
        if rel is None:
            return
        path = os.path.join(self.root, rel)
        try:
            self._fh = open(path, "rb")
            self._size = os.fstat(self._fh.fileno()).st_size
        except FileNotFoundError:
            self._fh = None

    def read(self, name: str, offset: int, length: int) -> tuple[bytes | None, str | None]:
        if offset is None or length is None or offset < 0 or length < 0:
            return None, "bad range"
        for attempt in range(self.retries):
            try:
                self._open(name)
                if self._fh is None:
                    return None, "missing file"
                if offset + length > self._size:
                    return None, "short read"
                data = os.pread(self._fh.fileno(), length, offset)
                if len(data) != length:
                    return None, "short read"
                return data, None
            except OSError as e:
                self.close()
                if attempt + 1 == self.retries:
                    return None, f"read error: {e}"[:500]
                time.sleep(0.1 * (2 ** attempt))
        return None, "read error"

    def close(self):
        if self._fh is not None:
            try:
                self._fh.close()
            except OSError:
                pass
        self._fh = None
        self._name = None
        self._size = None


class _BatchWriter:
    """Accumulates output rows and cuts Arrow batches by rows and bytes."""

    def __init__(self, schema: pa.Schema):
        self.schema = schema
        self.cols = {f.name: [] for f in schema}
        self.n = 0
        self.bytes = 0

    def add(self, row: dict, size: int = 0) -> pa.RecordBatch | None:
        for k in self.cols:
            self.cols[k].append(row.get(k))
        self.n += 1
        self.bytes += size
        if self.n >= MAX_BATCH_ROWS or self.bytes >= MAX_BATCH_BYTES:
            return self.flush()
        return None

    def flush(self) -> pa.RecordBatch | None:
        if not self.n:
            return None
        batch = pa.RecordBatch.from_pydict(self.cols, schema=self.schema)
        self.cols = {f.name: [] for f in self.schema}
        self.n = 0
        self.bytes = 0
        return batch


# --- Writing the record store ------------------------------------------------

def write_store(records: DataFrame, store_dir: str) -> int:
    """Write each archive file of ``records`` under ``store_dir``; returns the bytes written.

    Every record is written at its own offset with a positional write, so
    tasks write any records of any file in any order without a shuffle, and a
    retried task rewrites the same bytes. A file is the concatenation of its
    records by offset.
    """
    ship_package(records.sparkSession)
    root = local_path(store_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for b in batches:
            names = b.column("warc_filename").to_pylist()
            offs = b.column("record_offset").to_pylist()
            recs = b.column("record").to_pylist()
            for name, off, rec in zip(names, offs, recs):
                rel = safe_relative(name or "")
                if rel is None or off is None or rec is None:
                    continue
                path = os.path.join(root, rel)
                os.makedirs(os.path.dirname(path), exist_ok=True)
                fd = os.open(path, os.O_RDWR | os.O_CREAT, 0o644)
                try:
                    os.pwrite(fd, rec, off)
                finally:
                    os.close(fd)
                written += len(rec)
        yield pa.RecordBatch.from_pydict({"written": [written]}, schema=pa.schema([("written", pa.int64())]))

    total = (records.select("warc_filename", "record_offset", "record")
             .mapInArrow(write_batches, "written long")
             .agg(F.sum("written").alias("w")).collect()[0]["w"])
    return int(total or 0)


# --- Ranged reads --------------------------------------------------------------

def by_file(pointers: DataFrame, file_col: str, offset_col: str, partitions: int) -> DataFrame:
    """Group pointer rows by archive file (and offset bucket), ordered by offset in each task.

    ``repartition`` with an explicit count is not coalesced by AQE, which
    matters because pointer rows are tiny while each one costs a read, a
    decompression and a parse.
    """
    bucket = F.floor(F.coalesce(F.col(offset_col), F.lit(0)) / F.lit(OFFSET_BUCKET_BYTES))
    return (pointers.repartition(partitions, F.col(file_col), bucket)
            .sortWithinPartitions(file_col, offset_col))


def range_fetch(pointers: DataFrame, store: str, partitions: int, *, file_col="warc_filename",
                offset_col="warc_record_offset", length_col="warc_record_length") -> DataFrame:
    """Add ``data`` (the bytes of each pointer's range) and ``error`` to pointer rows."""
    ship_package(pointers.sparkSession)
    out_schema = T.StructType(pointers.schema.fields + [T.StructField("data", T.BinaryType()),
                                                        T.StructField("error", T.StringType())])
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(out_schema)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        st = FileStore(local_path(store))
        out = _BatchWriter(arrow_schema)
        try:
            for b in batches:
                rows = b.to_pylist()
                for r in rows:
                    data, err = st.read(r[file_col], r[offset_col], r[length_col])
                    r["data"] = data if err is None else None
                    r["error"] = err
                    done = out.add(r, len(data or b""))
                    if done is not None:
                        yield done
            last = out.flush()
            if last is not None:
                yield last
        finally:
            st.close()

    return by_file(pointers, file_col, offset_col, partitions).mapInArrow(fetch, out_schema)


# --- Record decoding -----------------------------------------------------------

DECODED_DDL = ("warc_type string, target_uri string, status int, content_type string, "
               "payload binary, payload_length long, error string")


def decode_records(records: DataFrame, record_col: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Decode stored records into WARC type, HTTP status, target URI, content type and payload."""
    ship_package(records.sparkSession)
    keep = keep or [c for c in records.columns if c != record_col]
    out_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.select(*keep).schema)
    schema_ddl = out_ddl + ", " + DECODED_DDL
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow_schema = to_arrow_schema(_parse_datatype_string(schema_ddl))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _BatchWriter(arrow_schema)
        for b in batches:
            recs = b.column(record_col).to_pylist()
            kept = {k: b.column(k).to_pylist() for k in keep}
            for i, raw in enumerate(recs):
                d = warc.decode_record(raw)
                row = {k: kept[k][i] for k in keep}
                row.update({k: d[k] for k in ("warc_type", "target_uri", "status", "content_type", "payload", "error")})
                row["payload_length"] = None if d["payload"] is None else len(d["payload"])
                done = out.add(row, len(d["payload"] or b""))
                if done is not None:
                    yield done
        last = out.flush()
        if last is not None:
            yield last

    return records.select(*keep, record_col).mapInArrow(decode, schema_ddl)


def inspect_records(records: DataFrame) -> DataFrame:
    """Per stored record: lower-cased WARC type and whether the member is damaged."""
    ship_package(records.sparkSession)

    def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names = b.column("warc_filename").to_pylist()
            offs = b.column("record_offset").to_pylist()
            lens = b.column("record_length").to_pylist()
            types, damaged = [], []
            for raw in b.column("record").to_pylist():
                t, bad = warc.inspect_record(raw)
                types.append(t.lower() if t else None)
                damaged.append(bad)
            yield pa.RecordBatch.from_pydict({
                "warc_filename": names, "record_offset": offs, "record_length": lens,
                "warc_type": types, "damaged": damaged})

    return records.select("warc_filename", "record_offset", "record_length", "record").mapInArrow(
        inspect, "warc_filename string, record_offset long, record_length long, warc_type string, damaged boolean")
