"""Remove every passage of a given length that the corpus holds more than once.

A passage is removed when the bytes of some window of ``length`` bytes start at
another place too. Equal windows are neighbours in a suffix array. The array is
built blockwise, one suffix bucket at a time, in bounded memory:

* Buckets. Each window belongs to its anchor, the 32-byte string of the window
  with the smallest hash. Equal windows have equal anchors at equal distance,
  so suffixes are compared only within the bucket of one anchor string, and a
  bucket that occurs once in the corpus needs no sorting at all. Windows in a row
  with one anchor form a run, which is stored as one row.
* Copies. Runs with the same bytes are sorted once, with their number.
* Crowded buckets. A passage that very many texts share gives its anchor more runs than
  one task should sort. Their windows are told apart by all their bytes at once,
  as hashes that Spark counts, so no task holds such a bucket.
* Ties. The runs of a bucket are laid out with their anchors on multiples of 32.
  Suffixes that can be equal are then congruent modulo 32, where the multiples of
  32 are a difference cover. These positions are ranked first, by doubling;
  suffixes with the same first 32 bytes are ordered by the rank of the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcast.llm.grams import BYTE_VALUES, INVERSE, ODD, mix, slices, text_bytes
from glowcast.llm.scratch import stored

#: Bytes of an anchor, which is also the period of the ranked positions.
STEP = 32
#: Suffixes sorted at once: whole buckets are added up to this number.
BLOCK_SUFFIXES = 1 << 19
#: Bytes hashed at once.
SLICE = 1 << 20


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each position on; the last ones run into zeros."""
    out = BYTE_VALUES[data]
    for half in (1, 2, 4, 8, 16):
        follow = np.zeros_like(out)
        follow[:-half] = out[half:]
        out = (out * np.uint64(ODD)) ^ (follow + (out >> np.uint64(29)))
    return mix(out)


def _stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end; equal bytes have equal hashes wherever they lie."""
    powers = np.full(len(data) + 1, ODD, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    powers[0], powers[1:] = 1, INVERSE
    np.multiply.accumulate(powers, out=powers)
    return (sums[ends] - sums[starts]) * powers[starts]


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of all texts: text number, first window, number of windows, distance to the anchor, anchor hash, content hash."""
    hashes = _anchor_hashes(data)
    span = length - STEP + 1
    place_bits = np.uint64(max(1, int(len(data)).bit_length()))
    least = (hashes >> place_bits << place_bits) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width * 2 <= span:  # minimum over ``span`` positions, by doubling
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    window = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[:-1][text]
    anchor = (least[window] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    count = np.diff(np.append(first, len(anchor)))
    start, anchor, text = window[first], anchor[first], text[first]

    whole = _stretch_hashes(data, start, start + count + length - 1)
    content = mix(whole + count.astype(np.uint64)) ^ mix((anchor - start).astype(np.uint64))
    return text, start - offsets[:-1][text], count, anchor - start, hashes[anchor], content


def _all_runs(docs: DataFrame, length: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                data, offsets = text_bytes(part.column("text"))
                if len(data) >= length:
                    text, start, count, lead, key, content = _runs(data, offsets, length)
                    columns = (part.column("text_id").take(pa.array(text)), start.astype(np.int32), count.astype(np.int32), lead.astype(np.int32), key.view(np.int64), content.view(np.int64))
                    yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["text_id", "start", "windows", "lead", "anchor", "content"])

    return docs.select("text_id", "text").mapInArrow(read, "text_id long, start int, windows int, lead int, anchor long, content long")


def _rank(*keys: np.ndarray) -> np.ndarray:
    """Dense rank of the rows given by ``keys``, the first key counting most."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    for k in keys:
        new[1:] |= np.diff(k[order]) != 0
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


def repeated_windows(buckets: np.ndarray, texts: list[bytes], leads: np.ndarray, length: int) -> list[np.ndarray]:
    """For each run, which of its windows occur in another run of its bucket.

    ``leads`` are the distances from the runs' starts to their anchors.
    """
    sizes = np.array([len(t) for t in texts])
    room = -(-(sizes + STEP) // STEP) * STEP + length  # zeros keep runs apart and reads in range
    room = -(-room // STEP) * STEP
    begins = np.cumsum(room) - room + (-leads) % STEP
    data = np.zeros(int(room.sum()) + length + STEP, dtype=np.uint8)
    for begin, text in zip(begins, texts, strict=True):
        data[begin : begin + len(text)] = np.frombuffer(text, np.uint8)

    def word(at: np.ndarray) -> np.ndarray:
        """Eight bytes as a number that sorts like them."""
        out = np.zeros(len(at), dtype=np.uint64)
        for i in range(8):
            out = out << np.uint64(8) | data[at + i]
        return out

    cover = np.arange(0, len(data) - STEP + 1, STEP)
    ahead = lambda ranks, n: np.append(ranks[n:], np.zeros(min(n, len(ranks)), np.int64))
    ranks = one = _rank(*(word(cover + i) for i in range(0, STEP, 8)))
    depth = STEP
    while depth * 2 <= length - STEP:
        ranks = _rank(ranks, ahead(ranks, depth // STEP))
        depth *= 2
    while depth + STEP <= length - STEP:
        ranks = _rank(ranks, ahead(one, depth // STEP))
        depth += STEP

    counts = sizes - length + 1
    run = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[run]
    # First 32 bytes, rank of the next ranked position, and the bytes that its depth leaves over.
    keys = [buckets[run], at % STEP, *(word(at + i) for i in range(0, STEP, 8)), ranks[-(-at // STEP)], *(word(at + i) for i in range(length - 8, depth - 8, -8))]
    order = np.lexsort(keys[::-1])
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for k in keys:
        same &= k[order[1:]] == k[order[:-1]]
    found = np.zeros(len(order), dtype=bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return np.split(found, np.cumsum(counts)[:-1])


def _snippets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted runs, cut from their texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text_id, text, runs in zip(*(part.column(c).to_pylist() for c in ("text_id", "text", "runs")), strict=True):
                    if text_id != last:  # copies of a text follow each other
                        data = text.encode()
                        rows += [(r["anchor"], r["content"], r["n"], r["lead"], data[r["start"] : r["start"] + r["windows"] + length - 1]) for r in runs]
                    last = text_id
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["anchor", "content", "n", "lead", "bytes"])

    texts = docs.join(wanted, "text_id").select("text_id", "text", "runs")
    return texts.mapInArrow(read, "anchor long, content long, n long, lead int, bytes binary")


def _sorted_buckets(snippets: DataFrame, length: int) -> DataFrame:
    """``(anchor, content, first, last)``: stretches of windows of each run that occur elsewhere too."""

    def flush(part: pa.Table) -> pa.RecordBatch:
        anchors, contents, n = (part.column(c).to_numpy() for c in ("anchor", "content", "n"))
        found = repeated_windows(anchors, part.column("bytes").to_pylist(), part.column("lead").to_numpy().astype(np.int64), length)
        rows = []
        for anchor, content, copies, windows in zip(anchors, contents, n, found, strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], (windows | (copies > 1)).astype(np.int8), [0]])))
            rows += [(anchor, content, a, b - 1) for a, b in edges.reshape(-1, 2)]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["anchor", "content", "first", "last"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for part in slices(batch, "bytes", size=SLICE):
                anchors = part.column("anchor").to_numpy()
                if size >= BLOCK_SUFFIXES:
                    # The open bucket's rows stay together: cut where the last waiting bucket ends.
                    ends = np.flatnonzero(anchors != waiting[-1].column("anchor")[-1].as_py())
                    if len(ends):
                        yield flush(pa.Table.from_batches([*waiting, part.slice(0, ends[0])]))
                        part, waiting, size = part.slice(ends[0]), [], 0
                waiting.append(part)
                size += part.column("bytes").nbytes - (length - 1) * part.num_rows
        if waiting:
            yield flush(pa.Table.from_batches(waiting))

    ordered = snippets.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(read, "anchor long, content long, first long, last long")


def _counted_windows(snippets: DataFrame, length: int) -> DataFrame:
    """What ``_sorted_buckets`` returns, for buckets of any size: windows are hashed and counted one by one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "bytes", size=SLICE):
                data, offsets = text_bytes(part.column("bytes"))
                counts = np.diff(offsets) - length + 1
                run = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = offsets[run] + place
                anchor, content, n = (part.column(c).take(pa.array(run)) for c in ("anchor", "content", "n"))
                window = mix(_stretch_hashes(data, at, at + length)).view(np.int64)
                yield pa.record_batch([anchor, content, n, pa.array(place), pa.array(window)], names=["anchor", "content", "n", "place", "window"])

    windows = stored(snippets.mapInArrow(read, "anchor long, content long, n long, place long, window long"), "windows")
    again = stored(windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window"), "repeated-windows")
    places = windows.join(again, "window", "left_semi").groupBy("anchor", "content").agg(F.sort_array(F.collect_list("place")).alias("at"))
    edge = lambda step: F.filter("at", lambda x, i: F.coalesce(F.get("at", i + step) != x + step, F.lit(True)))
    return places.select("anchor", "content", F.explode(F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last"))).alias("s")).select("anchor", "content", "s.first", "s.last")


def repeated_spans(docs: DataFrame, length: int, block: int = BLOCK_SUFFIXES) -> DataFrame:
    """``(text_id, spans)``: byte ranges to remove from each text, unmerged.

    ``docs`` holds ``text_id``, equal for equal texts only, and ``text``. Buckets
    whose different runs hold more than ``block`` windows are counted instead of sorted.
    """
    runs = stored(_all_runs(docs, length), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
    # Written first: a join of two plain tables lets Spark split the rows of a common anchor.
    anchors = stored(anchors.select("anchor", (F.col("low") < F.col("high")).alias("differ")), "anchors")
    met = stored(runs.join(anchors, "anchor"), "repeated-anchors")
    copies = met.where("not differ").select("text_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    place = F.min(F.struct("text_id", "start", "windows", "lead")).alias("at")
    distinct = stored(met.where("differ").groupBy("anchor", "content").agg(F.count("*").alias("n"), place), "distinct-runs")
    crowded = stored(distinct.groupBy("anchor").agg(F.sum("at.windows").alias("size")).where(F.col("size") > block).select("anchor"), "crowded-anchors")

    def snippets(runs: DataFrame) -> DataFrame:
        wanted = runs.groupBy(F.col("at.text_id").alias("text_id")).agg(F.collect_list(F.struct("anchor", "content", "n", "at.start", "at.windows", "at.lead")).alias("runs"))
        return _snippets(docs, wanted, length)

    if crowded.isEmpty():
        found = stored(_sorted_buckets(snippets(distinct), length), "stretches")
    else:
        found = stored(_sorted_buckets(snippets(distinct.join(crowded, "anchor", "left_anti")), length), "stretches")
        found = found.union(stored(_counted_windows(snippets(distinct.join(crowded, "anchor", "left_semi")), length), "stretches"))
    begin = F.col("start") + F.col("first").cast("int")
    partly = met.where("differ").join(found, ["anchor", "content"]).select("text_id", begin.alias("start"), (F.col("start") + F.col("last").cast("int") + length).alias("end"))
    return copies.union(partly).distinct().groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _merged(spans: list[dict] | None) -> list[list[int]]:
    out: list[list[int]] = []
    for span in sorted((s["start"], s["end"]) for s in spans or []):
        if out and span[0] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], span[1])
        else:
            out.append(list(span))
    return out


def without_repeats(docs: DataFrame, length: int = 200, block: int = BLOCK_SUFFIXES) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` added.

    Texts count as UTF-8 bytes, null as empty; matches never cross texts, and all are
    judged on the input, so no copy of a repeated passage stays. Repeated rows
    count as copies of each other. ``kept`` is binary: a cut may split a character.
    Added columns replace existing ones of the same name. ``block`` is the number of
    windows that a task sorts at once; it does not change the result.
    """
    texts = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    texts = texts.withColumn("_text_id", F.xxhash64("_text", F.length("_text")))
    spans = repeated_spans(texts.select(F.col("_text_id").alias("text_id"), F.col("_text").alias("text")), length, block)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                rows = []
                for text, found in zip(part.column("_text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                    data, merged = text.encode(), _merged(found)
                    edges = [0, *(x for span in merged for x in span), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    rows.append((kept, len(data), len(data) - len(kept), len(merged)))
                types = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
                added = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.record_batch([*(part.column(c) for c in own), *added], names=[*own, *new])

    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    own = [c for c in docs.columns if c not in new]
    joined = texts.join(spans.withColumnRenamed("text_id", "_text_id"), "_text_id", "left").select(*own, "_text", "spans")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in own), "kept binary, n_bytes long, n_removed long, n_spans long"])
    return joined.mapInArrow(cut, schema)
