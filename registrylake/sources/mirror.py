"""An own copy of a published release: archives checked against the manifest, their documents loaded
into one table."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrylake.schemas import DOCUMENT_TYPE
from registrylake.session import stored
from registrylake.sources import fs

#: Archive entries that one task reads at a time.
ENTRIES = 20_000
_CHUNK = 1 << 20
#: Bytes of an entry's header before its name.
_HEADER = 30


def check_archives(manifest: DataFrame, downloads: str) -> DataFrame:
    """``path, checksum, status, entries`` of every archive in the manifest (``zip_url``,
    ``zip_md5checksum``), looked up by file name in the folder ``downloads``: ``ok``, ``damaged`` (its MD5
    differs) or ``missing``. Each archive is one task's work and is read in small pieces."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url, checksum in zip(batch["zip_url"], batch["zip_md5checksum"]):
                uri = fs.join(downloads, url.rsplit("/", 1)[-1])
                filesystem, path = fs.resolve(uri)
                if not fs.exists(filesystem, path):
                    rows.append((uri, checksum, "missing", None))
                    continue
                digest = hashlib.md5()
                with filesystem.open_input_stream(path) as raw:
                    while chunk := raw.read(_CHUNK):
                        digest.update(chunk)
                if base64.b64encode(digest.digest()).decode() != checksum:
                    rows.append((uri, checksum, "damaged", None))
                    continue
                with filesystem.open_input_file(path) as raw, zipfile.ZipFile(raw) as archive:
                    rows.append((uri, checksum, "ok", len(archive.infolist())))
            yield pd.DataFrame(rows, columns=["path", "checksum", "status", "entries"]).astype({"entries": "Int64"})

    listed = manifest.select("zip_url", "zip_md5checksum").distinct()
    listed = listed.repartition(max(1, listed.count()))
    return listed.mapInPandas(check, "path string, checksum string, status string, entries bigint")


def entry_places(archives: DataFrame) -> DataFrame:
    """Where the entries of the archives lie, as ``path, starts, sizes, sums`` for every ``ENTRIES`` of them:
    positions of their headers, compressed sizes and checksums. Each directory is read once."""

    def directory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["path"]:
                filesystem, path = fs.resolve(uri)
                with filesystem.open_input_file(path) as raw, zipfile.ZipFile(raw) as archive:
                    entries = sorted((e.header_offset, e.compress_size, e.CRC) for e in archive.infolist())
                for at in range(0, len(entries), ENTRIES):
                    starts, sizes, sums = zip(*entries[at : at + ENTRIES])
                    yield pd.DataFrame({"path": [uri], "starts": [starts], "sizes": [sizes], "sums": [sums]})

    return archives.select("path").mapInPandas(directory, "path string, starts array<bigint>, sizes array<bigint>, sums array<bigint>")


def _unpacked(block: bytes, at: int, size: int, checksum: int) -> str:
    """Text of the entry whose header is at ``at`` in ``block``."""
    method, name, extra = struct.unpack_from("<8xH16xHH", block, at)
    first = at + _HEADER + name + extra
    data = block[first : first + size]
    if method == zipfile.ZIP_DEFLATED:
        data = zlib.decompress(data, -15)
    elif method != zipfile.ZIP_STORED:
        raise NotImplementedError(f"compression method {method}")
    if zlib.crc32(data) != checksum:
        raise zipfile.BadZipFile("an entry differs from its checksum")
    return data.decode()


def read_documents(archives: DataFrame) -> DataFrame:
    """Every entry of the archives that are ``ok``, repeated ones included, with the document's fields as
    columns. Large archives are read by several tasks, each only where its own entries lie."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, starts, sizes, sums in batch.itertuples(index=False):
                filesystem, path = fs.resolve(uri)
                with filesystem.open_input_file(path) as raw:
                    for i in range(0, len(starts), 1000):
                        part = [*zip(starts[i : i + 1000].tolist(), sizes[i : i + 1000].tolist(), sums[i : i + 1000].tolist())]
                        first, (last, size, _) = part[0][0], part[-1]
                        # A name and the extra field after a header have at most 65535 bytes each.
                        block = raw.read_at(min(last + _HEADER + 2 * 0xFFFF + size, raw.size()) - first, first)
                        yield pd.DataFrame({"json": [_unpacked(block, at - first, n, checksum) for at, n, checksum in part]})

    sound = archives.filter("status = 'ok' and entries > 0")
    found = sound.agg(F.count(F.lit(1)).alias("archives"), F.sum(F.ceil(F.col("entries") / ENTRIES)).alias("parts")).first()
    places = entry_places(sound.repartition(max(1, found["archives"]))).repartition(max(1, found["parts"] or 0))
    documents = places.mapInPandas(read, "json string")
    return documents.select(F.from_json("json", DOCUMENT_TYPE, {"mode": "FAILFAST"}).alias("doc")).select("doc.*")


def mirror_release(manifest: DataFrame, downloads: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Documents of the release, stored as one table under ``root``, and the report of its archives.

    The table's folder is named for the checksums of the archives that count. Loading them again reads
    that table; a load that was broken off leaves no complete table and is repeated in a new folder."""
    report = stored(check_archives(manifest, downloads), "archive-check")
    sums = sorted(r["checksum"] for r in report.filter("status = 'ok'").select("checksum").collect())
    release = hashlib.sha256("\n".join(sums).encode()).hexdigest()[:16]
    filesystem, base = fs.resolve(root)
    complete = [d for d in fs.list_dirs(filesystem, base) if d.startswith(release) and fs.exists(filesystem, fs.join(base, d, "_SUCCESS"))]
    table = fs.join(root, min(complete, default=f"{release}-{uuid.uuid4().hex[:8]}"))
    if not complete:
        read_documents(report).write.parquet(table)
    return manifest.sparkSession.read.schema(DOCUMENT_TYPE).parquet(table), report
