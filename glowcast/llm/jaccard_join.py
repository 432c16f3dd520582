"""Exact set-similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Candidates come from a pigeonhole over a partitioned universe:

* Sets fall into size bands so narrow that linked sets lie in one band or in
  neighbouring ones. For a band the threshold bounds the number ``d`` of
  shingles that only one of two linked sets has.
* The shingle universe is hashed into segments. Linked sets must agree on some
  segment, or differ there by one shingle, when the segments' tolerances add up
  to more than ``d``: an exact segment counts one, a segment that is indexed
  with all its one-deletion neighbours counts two. ``allocate`` chooses how many
  of each a band gets, weighing index entries against expected candidates.
* Segments with few shingles agree by chance. So there are some exact segments to
  spare, and a set indexes only its largest ones. Segments that agree are equally
  large, so both sets rank them alike and the first one that agrees is in both.
* Sets that share an index entry are compared with the entry's smallest member
  first, so a group of copies costs one comparison each and not one per pair.
  Sets left in different components are compared exactly too: in small groups by
  their sizes and parities first. Large groups are compared with their most typical
  member, and then through a prefix index over the shingles in which they differ from
  it, so that variants of one text that are too far apart to link are not paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcast.llm.components import connected_components
from glowcast.llm.grams import mix, shingle_sets, slices
from glowcast.llm.scratch import discard, stored

#: Cost model: chance that a shingle of one set is in an unrelated one, and index entries one comparison is worth.
SHARED, COMPARISON = 0.02, 20.0
#: Counters for how common a shingle is; they only order shingles, so that sharing one costs time and no link.
BINS = 1 << 17
#: Share of different sets from which on all documents are indexed: entries can take about twice the room of their texts.
FEW_COPIES = 2 / 3
#: Sets that met at one hub are compared pair by pair, on their parities, if they are no more than this,
#: which bounds the comparisons of each set.
COMPARED = 32
#: Columns that hold, for 256 classes of shingles, whether a set has an odd number of them.
PARITY = ("odd0", "odd1", "odd2", "odd3")


def size_bands(largest: int, share: tuple[int, int]) -> np.ndarray:
    """Upper size of each band; sizes within one factor ``share`` of each other are at most one band apart."""
    num, den = share
    tops = [0]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, (tops[-1] + 1) * den // num))
    return np.array(tops, dtype=np.int64)


def allocate(top: int, share: tuple[int, int], documents: int) -> tuple[int, int]:
    """Number of exact and of one-deletion segments for sets of up to ``top`` shingles, by least expected cost."""
    num, den = share
    need = 2 * top * (den - num) // (den + num) + 1

    def cost(fuzzy: int) -> float:
        exact = max(0, need - 2 * fuzzy)
        each = top / (exact + fuzzy)
        met = exact * SHARED**each + fuzzy * (each + 1) * SHARED ** max(0.0, each - 1)
        return exact + fuzzy * (each + 1) + COMPARISON * documents * met

    fuzzy = min(range((need + 1) // 2 + 1), key=cost)
    return max(0, need - 2 * fuzzy), fuzzy


def spare(exact: int) -> int:
    """Exact segments that a set has beyond those that it indexes."""
    return (exact + 1) // 3 if exact > 1 else 0


def index_entries(sets: list[np.ndarray], share: tuple[int, int], documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of all sets in a row, and each entry's set number."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    tops = size_bands(int(sizes.max(initial=0)) * 2 + 2, share)
    band = np.searchsorted(tops, sizes)
    plans = {int(b): allocate(int(tops[b]), share, documents) for k in (0, 1) for b in np.unique(band[sizes > 0] + k)}
    entries, owners = [], []
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    place = mix(items ^ np.uint64(0x5851F42D4C957F2D))
    item_set = np.repeat(np.arange(len(sets)), sizes)
    for above in (0, 1):  # as the larger or equal partner, and as the smaller one of the next band
        exact = np.array([plans[int(b)][0] if n else 0 for b, n in zip(band + above, sizes, strict=True)], dtype=np.int64)
        fuzzy = np.array([plans[int(b)][1] if n else 0 for b, n in zip(band + above, sizes, strict=True)], dtype=np.int64)
        whole = exact + np.array([spare(int(e)) for e in exact], dtype=np.int64)
        count = whole + fuzzy
        first = np.concatenate([[0], np.cumsum(count)])
        number = (place % np.maximum(count, 1)[item_set].astype(np.uint64)).astype(np.int64)
        segment = first[item_set] + number
        # A segment's value is the sum of its items, so taking one out is a subtraction.
        low = np.bincount(segment, weights=(items & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=first[-1])
        high = np.bincount(segment, weights=(items >> np.uint64(32)).astype(np.float64), minlength=first[-1])
        value = low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))
        owner = np.repeat(np.arange(len(sets)), count)
        salt = mix(((band + above)[owner] << 32).astype(np.uint64) + (np.arange(first[-1]) - first[owner]).astype(np.uint64))
        place_in_set = np.arange(first[-1]) - first[owner]
        size = np.where(place_in_set < whole[owner], np.bincount(segment, minlength=first[-1]), len(items) + 1)
        kept = np.lexsort((place_in_set, -size, owner))[place_in_set < (exact + fuzzy)[owner]]
        entries.append(mix(value ^ salt)[kept])
        owners.append(owner[kept])
        loose = number >= whole[item_set]
        entries.append(mix((value[segment[loose]] - items[loose]) ^ salt[segment[loose]]))
        owners.append(item_set[loose])
    return np.concatenate(entries), np.concatenate(owners)


#: What tells a document from all others with another text, also where ids repeat or are null.
KEY = ("doc_id", "text_key")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def _of_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(set_id, text)`` of the documents that ``wanted`` names by ``set_id`` and key, repeated rows once."""
    # As one value the key matches null ids too, and repeated rows are dropped where the join has put them.
    named = wanted.select("set_id", F.struct(*KEY).alias("named"))
    return _keyed(docs).join(named, F.struct(*KEY) == F.col("named")).dropDuplicates(["named"]).select("set_id", "text")


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """64-bit identity of each set."""
    return np.array([mix(s + np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    """Per document: its key, set size and 64-bit set identity (null for an empty set)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), n)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                yield pa.record_batch([*(part.column(k) for k in KEY), pa.array(sizes), pa.array(_set_ids(sets), mask=sizes == 0)], names=[*KEY, "n_shingles", "set_id"])

    return _keyed(docs).mapInArrow(sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, set_id long")


def _index(docs: DataFrame, n: int, share: tuple[int, int], documents: int) -> DataFrame:
    """``(set_id, entry)`` for all index entries of the sets of ``docs``.

    Copies of a set that lie close together are indexed once, so a large group of them fills no task.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s for s in shingle_sets(part.column("text"), n) if len(s)]
                ids, firsts = np.unique(_set_ids(sets), return_index=True)
                found, owners = index_entries([sets[i] for i in firsts], share, documents)
                yield pa.record_batch([pa.array(ids[owners]), pa.array(found.view(np.int64))], names=["set_id", "entry"])

    return docs.select("text").mapInArrow(entries, "set_id long, entry long")


def _sets(texts: DataFrame, n: int) -> DataFrame:
    """``(set_id, items, size)`` and the parities of the sets of these ``(set_id, text)`` rows."""

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), n)
                sizes = np.array([len(s) for s in sets])
                flat = np.concatenate(sets)
                kind = np.repeat(np.arange(len(sets)) * 256, sizes) + (mix(flat) >> np.uint64(56)).astype(np.int64)
                odd = (np.bincount(kind, minlength=len(sets) * 256) & 1).astype(np.uint8).reshape(-1, 256)
                bits = np.packbits(odd, axis=1).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat.view(np.int64)))
                columns = [part.column("set_id"), lists, pa.array(sizes, pa.int32()), *(pa.array(np.ascontiguousarray(b)) for b in bits.T)]
                yield pa.record_batch(columns, names=["set_id", "items", "size", *PARITY])

    return texts.mapInArrow(items, "set_id long, items array<long>, size int, " + ", ".join(f"{p} long" for p in PARITY))


def _near(x: str, y: str, share: tuple[int, int]) -> Column:
    """Whether two sets can reach the threshold: each class whose parity differs holds a shingle that only one has."""
    apart = sum((F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in PARITY), F.lit(0))
    return apart * sum(share) <= (share[1] - share[0]) * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def _links(pairs: DataFrame, sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The pairs ``(a, b)`` that reach the threshold; shingles are fetched only for those whose parities allow it."""
    x, y = (sets.select("set_id", "size", *PARITY).alias(c) for c in "xy")
    near = pairs.join(x, F.col("a") == F.col("x.set_id")).join(y, F.col("b") == F.col("y.set_id")).where(_near("x", "y", share)).select("a", "b")
    left, right = (sets.select(F.col("set_id").alias(c), F.col("items").alias(f"{c}_items")) for c in "ab")
    common = F.size(F.array_intersect("a_items", "b_items"))
    linked = common * sum(share) >= share[0] * (F.size("a_items") + F.size("b_items"))
    return near.join(left, "a").join(right, "b").where(linked).select("a", "b")


def _frequencies(sets: DataFrame) -> np.ndarray:
    """About how many sets hold an item: counts by hash, ``BINS`` in all."""
    counts = sets.select(F.explode("items").alias("item")).groupBy(F.pmod("item", F.lit(BINS)).alias("bin")).count().toArrow()
    out = np.zeros(BINS, dtype=np.int64)
    out[counts["bin"].to_numpy()] = counts["count"].to_numpy()
    return out


def _prefixes(frequencies: np.ndarray, share: tuple[int, int]):
    """For each set, how many shingles only it or only its hub has, and the first of these in the hub's order.

    Those that the hub lacks come first, rare ones before common ones: copies of one
    text rarely got the same new shingles, but often lack the same old ones. Of the
    old ones, those that most sets have come first.
    """
    num, den = share

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, prefixes = [], []
            for i in range(batch.num_rows):
                items, hub = (np.sort(batch.column(c)[i].values.to_numpy()) for c in ("items", "hub_items"))
                differ = np.setxor1d(items, hub, assume_unique=True)
                often = frequencies[differ % BINS]
                lacked = hub[np.minimum(np.searchsorted(hub, differ), len(hub) - 1)] == differ
                order = np.lexsort((differ, np.where(lacked, -often, often), lacked))
                apart.append(len(differ))
                prefixes.append(differ[order[: len(items) * (den - num) // num + 1]])
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*prefixes, np.zeros(0, np.int64)])))
            yield pa.record_batch([*(batch.column(c) for c in ("set_id", "hub", "root", "size")), pa.array(apart, pa.int32()), lists], names=["set_id", "hub", "root", "size", "apart", "prefix"])

    return prefix


def similar_documents(docs: DataFrame, n: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``share`` is the similarity threshold as a fraction. ``component_id`` is the
    smallest ``doc_id`` reachable over links. Null and wordless texts have no
    shingles and link with nothing; a null ``doc_id`` takes part but never names
    a component unless its component has no other. Repeated rows stay repeated.
    """
    sketches = stored(_sketches(docs, n), "sketches")
    # One document stands for all that have the same set.
    firsts = sketches.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct(*KEY)).alias("k")).select("set_id", "k.*")
    documents, different = sketches.agg(F.count("*"), F.approx_count_distinct("set_id")).first()
    # Sorting out the copies first shuffles all texts, which only pays where there are many.
    texts = docs if different >= FEW_COPIES * documents else _of_documents(docs, firsts)
    # Index entries can take far more room than the texts, so they go into one shuffle and nowhere else.
    entries = _index(texts, n, share, documents)
    members = entries.withColumn("hub", F.first("set_id").over(Window.partitionBy("entry").orderBy("set_id")))
    pairs = stored(members.where("set_id != hub").select("set_id", "hub").distinct(), "pairs")

    named = pairs.select("set_id").union(pairs.select("hub")).distinct()
    sets = stored(_sets(_of_documents(docs, firsts.join(named, "set_id", "left_semi")), n), "sets")

    # One comparison per set joins most copies; only what is still apart is compared further.
    met = pairs.select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    links = stored(_links(met.groupBy("a").agg(F.min("b").alias("b")), sets, share), "links")
    roots = connected_components(links)
    discard(links)
    frequencies = _frequencies(sets)
    crowds = stored(_crowds(pairs, sets, frequencies), "crowds")
    centred = crowds.select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    for candidates in (
        lambda: _apart(met.union(centred).distinct(), roots),
        lambda: _pairs_in_small_groups(pairs, sets, roots, share).union(_pairs_in_crowds(crowds, sets, roots, frequencies, share)).distinct(),
    ):
        more = stored(_links(candidates(), sets, share), "links")
        if not more.isEmpty():
            # Known components stand for their links, so few steps are left.
            last, roots = roots, connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
            discard(last)
        discard(more)
    discard(pairs, sets, crowds)

    rooted = sketches.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def _rooted(rows: DataFrame, roots: DataFrame, node: str, root: str) -> DataFrame:
    """``rows`` with the component of the set in column ``node``."""
    named = roots.select(F.col("node").alias(node), F.col("root").alias(root))
    return rows.join(named, node, "left").withColumn(root, F.coalesce(root, node))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    return _rooted(_rooted(pairs, roots, "a", "a_root"), roots, "b", "b_root").where("a_root != b_root").select("a", "b")


def _split(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """``(hub, set_id, root, met)`` of the hubs whose ``met`` sets lie in different components."""
    placed = _rooted(pairs, roots, "set_id", "root")
    split = placed.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("met")).where("low < high")
    return placed.join(split.select("hub", "met"), "hub").select("hub", "set_id", "root", "met")


def _still_apart() -> Column:
    """Whether ``x`` and ``y`` met at one hub and lie in different components; each pair counts once."""
    return (F.col("x.hub") == F.col("y.hub")) & (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.root") != F.col("y.root"))


def _pairs_in_small_groups(pairs: DataFrame, sets: DataFrame, roots: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Pairs ``(a, b)`` that met at one hub with few others, are still apart and may reach the threshold."""
    members = stored(_split(pairs, roots).where(F.col("met") <= COMPARED).join(sets.drop("items"), "set_id"), "members")
    near = _still_apart() & _near("x", "y", share)
    return members.alias("x").join(members.alias("y"), near).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))


def _crowds(pairs: DataFrame, sets: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``(set_id, hub)`` of the sets that met at hubs with many others, where the most typical of them is the new hub.

    The shingles of a typical set are common ones. Variants of one text so get the variant with the
    fewest changes, and mostly the same one at all hubs where they met, which makes one group of them.
    """

    def typical(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [float(frequencies[x.values.to_numpy() % BINS].mean()) for x in batch.column("items")]
            yield pa.record_batch([batch.column("set_id"), pa.array(means, pa.float64())], names=["set_id", "typical"])

    many = pairs.groupBy("hub").count().where(F.col("count") > COMPARED).select("hub")
    met = pairs.select("set_id", "hub").join(many, "hub").select("set_id", "hub").union(many.select(F.col("hub").alias("set_id"), "hub"))
    means = sets.select("set_id", "items").mapInArrow(typical, "set_id long, typical double")
    centres = met.join(means, "set_id").groupBy("hub").agg(F.max(F.struct("typical", "set_id"))["set_id"].alias("centre"))
    return met.join(centres, "hub").select("set_id", F.col("centre").alias("hub")).distinct()


def _pairs_in_crowds(crowds: DataFrame, sets: DataFrame, roots: DataFrame, frequencies: np.ndarray, share: tuple[int, int]) -> DataFrame:
    """Pairs ``(a, b)`` of one crowd that are still apart and may reach the threshold.

    Sets that together differ from their hub by no more than linked sets may from each
    other are both linked to it, and so not apart. Any others that reach the threshold
    differ from the hub by some of the same shingles. One of these is then within both
    prefixes, in any common order, and the place of the first bounds how many there are.
    """
    # Both joins take the same two columns of the sets, so these are shuffled once.
    own, hubs = (sets.select(F.col("set_id").alias(f"{c}_id"), F.col("items").alias(f"{c}_items")) for c in ("own", "hub"))
    met = _split(crowds, roots).join(own, F.col("set_id") == F.col("own_id")).join(hubs, F.col("hub") == F.col("hub_id"))
    met = met.select("set_id", "hub", "root", F.size("own_items").alias("size"), F.col("own_items").alias("items"), "hub_items")
    prefixes = stored(met.mapInArrow(_prefixes(frequencies, share), "set_id long, hub long, root long, size int, apart int, prefix array<long>"), "prefixes")

    keys = prefixes.select("hub", "set_id", "root", "size", "apart", F.posexplode("prefix").alias("place", "item"))
    a, b = keys.alias("x"), keys.alias("y")
    shared = F.least(F.col("x.apart") - F.col("x.place"), F.col("y.apart") - F.col("y.place"))
    reachable = (F.col("x.apart") + F.col("y.apart") - 2 * shared) * sum(share) <= (share[1] - share[0]) * (F.col("x.size") + F.col("y.size"))
    return a.join(b, _still_apart() & (F.col("x.item") == F.col("y.item")) & reachable).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
