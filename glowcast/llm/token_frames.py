"""Token ids of a corpus in files from which single documents can be read.

A file is a row of independent zstandard frames, one per document, each holding
the document's ids as little-endian unsigned 32-bit integers. One more frame
holds the document ids. The file ends with the seek table of the seekable
zstandard format: compressed size, size and checksum of every frame. A reader
takes the table first and decompresses only the frames it needs; an ordinary
zstandard program can still unpack the whole file.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcast.llm.grams import slices
from glowcast.llm.scratch import file_system, new_folder, stored
from glowcast.llm.tokens import ENCODED, encoder, with_end

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
_READ = 4 << 20


def _check(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes one file; ``add`` takes documents in order."""

    def __init__(self, out):
        self.out, self.entries, self.ids, self.packer = out, [], [], zstandard.ZstdCompressor(level=1)

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), _check(data)))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(doc_id)
        self._frame(ids.astype("<u4").tobytes())

    def close(self) -> None:
        self._frame(json.dumps(self.ids).encode())
        table = np.array(self.entries, dtype=_ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), 0x80, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


class FrameReader:
    """Reads documents of one file by their place in it."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - frames * _ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(frames * _ENTRY.itemsize), dtype=_ENTRY)
        self.begins = np.concatenate([[0], np.cumsum(self.entries["packed"].astype(np.int64))])
        self.unpacker = zstandard.ZstdDecompressor()
        self.doc_ids = json.loads(next(self._frames(frames - 1, frames)))

    def _frames(self, start: int, end: int) -> Iterator[bytes]:
        """Unpacked frames; neighbours are fetched together, a few megabytes at a time."""
        while start < end:
            stop = min(end, max(start + 1, int(np.searchsorted(self.begins, self.begins[start] + _READ, "right")) - 1))
            self.source.seek(int(self.begins[start]))
            data = self.source.read(int(self.begins[stop] - self.begins[start]))
            for i in range(start, stop):
                at = int(self.begins[i] - self.begins[start])
                out = self.unpacker.decompress(data[at : at + int(self.entries["packed"][i])], max_output_size=int(self.entries["size"][i]) or 1)
                if _check(out) != self.entries["check"][i]:
                    raise ValueError(f"frame {i} is damaged")
                yield out
            start = stop

    def documents(self, places: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
        """``(doc_id, ids)`` of the documents at these places, of all by default."""
        if places is None:
            for doc_id, data in zip(self.doc_ids, self._frames(0, len(self.doc_ids)), strict=True):
                yield doc_id, np.frombuffer(data, "<u4")
        else:
            for i in places:
                yield self.doc_ids[i], np.frombuffer(next(self._frames(i, i + 1)), "<u4")


def write_frames(docs: DataFrame, tokenizer: str, end: int, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` in ascending ``doc_id`` order and write them below ``folder``.

    Returns the manifest, one row per file: ``file``, ``part`` (files in this order
    hold the documents in order), ``n_docs``, ``n_tokens`` and ``before``, the number
    of ids in earlier files. Null texts count as empty; null ``doc_id`` come first.
    Each attempt of a task writes a file of its own, and the manifest names only
    those of attempts that ended well.
    """
    folder = folder or new_folder(docs.sparkSession, "token-frames")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        path = f"{root}/part-{context.partitionId():06d}-{context.taskAttemptId()}.ids.zst"
        writer, tokens = None, 0
        for batch in batches:
            for part in slices(batch, size=ENCODED):
                writer = writer or FrameWriter(files.open_output_stream(path, compression=None))
                ids, first = with_end(*encoder(tokenizer).encode(part.column("text")), end)
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                    writer.add(doc_id, ids[a:b])
                tokens += len(ids)
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([x]) for x in (path.rsplit("/", 1)[1], context.partitionId(), len(writer.ids), tokens)], names=["file", "part", "n_docs", "n_tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = stored(ordered.mapInArrow(write, "file string, part long, n_docs long, n_tokens long"), "manifest")
    earlier = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    return manifest.select(F.concat(F.lit(folder + "/"), "file").alias("file"), "part", "n_docs", "n_tokens", earlier.alias("before"))


def read_frames(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the manifest's files.

    ``start`` counts the ids of all earlier documents.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(*(batch.column(c).to_pylist() for c in ("file", "before")), strict=True):
                folder, name = file.rsplit("/", 1)
                files, root = file_system(folder)
                with files.open_input_file(f"{root}/{name}") as source:
                    rows = []
                    for doc_id, ids in FrameReader(source).documents():
                        rows.append((doc_id, before, len(ids), zlib.crc32(ids.tobytes())))
                        before += len(ids)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    files = manifest.select("file", "before", "part").repartitionByRange(max(1, manifest.count()), "part")
    return files.select("file", "before").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
