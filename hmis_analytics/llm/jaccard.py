"""Near-duplicate texts: an exact Jaccard join of word shingles by parity sketches.

A text's sketch is a bit vector, cut into as many blocks as half its size band
allows shingles. Each shingle flips one bit of one block, so two flips cancel
and the Hamming distance of two sketches never exceeds the symmetric
difference of their shingle sets. A block is kept as the XOR of its set bits'
codes. For similar texts the difference is at most a fixed share of their
sizes, so by the pigeonhole principle they agree in one of any so many filled
blocks, and a text with more unmatched blocks than that has no partner. The
rest meet over their rarest blocks only, form candidate clusters, and are
verified on their shingle sets.

Where chance leaves a text too few filled blocks for that argument, it is also
entered with a block for every single shingle; so no similar pair is missed.

Nothing is dropped to escape large groups. Texts with equal shingle sets are
one class from the start. A block shared by many texts reaches its reducer once
per slice of input. Clusters are compared in blocks, so no task holds more
than two blocks.

Defined results: a text without words has an empty set and links with
nothing; one shorter than a shingle is one shingle; NULL counts as empty;
repeated rows are linked as equal texts; a NULL id takes part like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from hmis_analytics.llm.components import connected_components
from hmis_analytics.llm.frames import counted, slices, with_fields
from hmis_analytics.llm.words import NOT_SPACE, mix, words
from hmis_analytics.session import ensure_checkpoint_dir

#: Links need this many hundredths of the union in common.
THRESHOLD = 75
SHINGLE = 5
#: Texts of a candidate cluster that are compared at once with as many others.
BLOCK = 1000

_HASH = np.uint64((1 << 52) - 1)
#: Sketches of a text: in its own size band, in the band below, and with a block for each shingle.
OWN, BELOW, SINGLE = 0, 1, 2
_SKETCH = np.uint64(3)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 52-bit shingles of up to 4096 texts, sorted, and the first one of each text."""
    found = words(column, NOT_SPACE)
    n, rows = len(found.prints), found.rows
    parts = []
    scale = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(size)]
    if n >= size:
        whole = np.flatnonzero(rows[: n - size + 1] == rows[size - 1 :])
        parts.append((rows[whole], sum(found.prints[whole + k] * scale[k] for k in range(size))))
    count = np.diff(found.first)
    for k in range(1, size):  # texts shorter than a shingle
        short = np.flatnonzero(count == k)
        parts.append((short, sum((found.prints[found.first[short] + j] * scale[j] for j in range(k)), np.zeros(len(short), "u8"))))
    owner = np.concatenate([p[0] for p in parts]).astype("u8")
    shingle = mix(np.concatenate([p[1] for p in parts])) & _HASH
    keyed = np.unique((owner << np.uint64(52)) | shingle)
    first = np.searchsorted(keyed, np.arange(len(column), dtype="u8") << np.uint64(52))
    return keyed & _HASH, np.append(first, len(keyed))


def _set_prints(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each set, with room for a sketch number in its two lowest bits; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(mix(sets + np.uint64(1)))])
    size = np.diff(first)
    return np.where(size > 0, mix(sums[first[1:]] - sums[first[:-1]] + size.astype("u8")) & ~_SKETCH, np.uint64(0)).view("i8")


def _most_differing(size: np.ndarray, partner: np.ndarray) -> np.ndarray:
    """Largest symmetric difference of similar sets with these sizes."""
    return (size + partner) * (100 - THRESHOLD) // (100 + THRESHOLD)


def parity_blocks(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Filled blocks of the sketches of each set: (block, set, sketch), and how many each set has OWN and BELOW.

    A band holds sizes from one power of four up to the next. A set whose
    similar sets may lie in the band below has a sketch there too.
    """
    size = np.diff(first)
    floor = np.int64(1) << ((np.frexp(np.maximum(size, 1))[1].astype("i8") - 1) // 2 * 2)
    below = (floor > 1) & (-(-size * THRESHOLD // 100) < floor)
    rows = np.repeat(np.arange(len(size)), size)
    found, filled = [], []
    for sketch, wanted, width in ((OWN, size > 0, floor * 2), (BELOW, below, floor // 2)):
        take = wanted[rows]
        bits, owner = sets[take], rows[take]
        wide = width[owner].astype("u8")
        # Sets are sorted, so the bits of a block follow each other.
        block = (bits >> np.uint64(20)) * wide >> np.uint64(32)
        begins = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (owner[1:] != owner[:-1]))[: len(bits)])
        parity = np.bitwise_xor.reduceat(mix(bits + np.uint64(1)), begins) if len(begins) else bits
        owner = owner[begins]
        found.append((mix(parity + mix(block[begins] + (wide[begins] << np.uint64(32)))), owner, np.full(len(owner), sketch)))
        filled.append(np.bincount(owner, minlength=len(size)))
    few = filled[OWN] <= _most_differing(size, size * 100 // THRESHOLD)
    few = (few | below & (filled[BELOW] <= _most_differing(size, size)))[rows]
    found.append((mix(sets[few]), rows[few], np.full(int(few.sum()), SINGLE)))
    blocks, owner, sketch = (np.concatenate(x) for x in zip(*found, strict=True))
    return blocks, owner, sketch, np.stack(filled)


def _small(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text_col):
        for at in range(0, batch.num_rows, 4096):
            yield batch.slice(at, 4096)


def shingle_classes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_shingles``, the filled blocks of the sketches, and ``_class``, equal for equal shingle sets; the text is left out."""

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = []
        for part in _small(iter([batch]), text_col):
            sets, first = shingle_sets(part.column(text_col))
            parts.append(np.stack([np.diff(first), _set_prints(sets, first), *parity_blocks(sets, first)[3]]))
        return [pa.array(x, pa.int64()) for x in (np.concatenate(parts, axis=1) if parts else np.zeros((4, 0), "i8"))]

    names = ("n_shingles", "_class", "_own_blocks", "_below_blocks")
    return with_fields(docs, dict.fromkeys(names, LongType()), add, text_col).drop(text_col)


#: One row per packet of texts and bucket: blocks of sketches, and which class of the packet each belongs to.
_PACKED = StructType(
    [StructField("bucket", LongType())]
    + [StructField(name, BinaryType()) for name in ("low", "high", "which", "classes", "known_blocks", "known_units")]
)
#: A unit is one sketch of one class: the class plus the sketch's number.
_SHARED = StructType([StructField("unit", LongType()), StructField("block", LongType())])
#: Layout of ``which``: 12 bits of class, two of sketch, and whether several units of the slice have the block.
_SPLIT, _CLASS_BITS = np.uint16(1 << 15), 12
#: A bucket's blocks are told apart by this many of their own bits; more data means more buckets.
_IN_BUCKET = np.uint64((1 << 40) - 1)


def _dealt(column: pa.Array, buckets: int, before: int) -> tuple[np.ndarray, list[list[bytes]]]:
    """The classes of a slice of texts, and for each bucket its low, high, which, known_blocks and known_units."""
    sets, first = shingle_sets(column)
    prints = _set_prints(sets, first)
    blocks, owner, sketch, _ = parity_blocks(sets, first)
    classes, own = np.unique(prints, return_index=True)
    place = np.full(len(prints), -1)
    place[own[classes != 0]] = np.flatnonzero(classes != 0)
    take = place[owner] >= 0
    blocks, which = blocks[take], place[owner[take]] + before | sketch[take] << _CLASS_BITS
    bucket = blocks % np.uint64(buckets)
    blocks = blocks // np.uint64(buckets) & _IN_BUCKET
    order = np.lexsort((blocks, bucket))
    blocks, which, bucket = blocks[order], which[order], bucket[order]
    again = np.append(False, (blocks[1:] == blocks[:-1]) & (bucket[1:] == bucket[:-1]))[: len(blocks)]
    shared = np.append(again[1:], False)[: len(blocks)] & ~again
    known = blocks[again] * np.uint64(buckets) + bucket[again]
    units = classes[(which[again] & (1 << _CLASS_BITS) - 1) - before] | which[again] >> _CLASS_BITS
    which = which.astype("u2") | np.where(shared, _SPLIT, np.uint16(0))
    blocks, which, bucket = blocks[~again], which[~again], bucket[~again]
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype="u8"))
    apart = np.linspace(0, len(known), buckets + 1).astype(int)
    low, high = blocks.astype("u4"), (blocks >> np.uint64(32)).astype("u1")
    near = [slice(*x) for x in zip(cuts, cuts[1:], strict=False)]
    far = [slice(*x) for x in zip(apart, apart[1:], strict=False)]
    return classes, [
        [low[a].tobytes(), high[a].tobytes(), which[a].tobytes(), known[b].tobytes(), units[b].tobytes()]
        for a, b in zip(near, far, strict=True)
    ]


def _sketch_blocks(docs: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """Filled blocks of all sketches, dealt into buckets and packed for up to 4096 texts at once.

    A block that several units of a slice have is sent to its bucket once,
    marked as shared; for the other units it is known to be shared and
    travels apart, spread over all buckets.
    """

    def packet(classes: list[np.ndarray], dealt: list[list[list[bytes]]]) -> pa.RecordBatch:
        joined = [[b"".join(x) for x in zip(*(part[b] for part in dealt), strict=True)] for b in range(buckets)]
        low, high, which, known, units = zip(*joined, strict=True)
        columns = (low, high, which, [np.concatenate(classes).tobytes()] * buckets, known, units)
        return pa.RecordBatch.from_arrays(
            [pa.array(range(buckets), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], _PACKED.names
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: list[np.ndarray] = []
        dealt: list[list[list[bytes]]] = []
        for batch in _small(batches, text_col):
            before = sum(map(len, classes))
            if before + batch.num_rows > 1 << _CLASS_BITS:
                yield packet(classes, dealt)
                classes, dealt, before = [], [], 0
            own, parts = _dealt(batch.column(text_col), buckets, before)
            classes.append(own)
            dealt.append(parts)
        if classes:
            yield packet(classes, dealt)

    return docs.select(text_col).mapInArrow(run, _PACKED)


def shared_blocks(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(unit, block) of every filled block that at least two units have, at times repeated for a class with copies in many slices."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[dict]] = {}

        def out(units: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(units), pa.array(blocks.astype("i8"))], _SHARED.names)

        for batch in batches:
            for row in batch.to_pylist():
                if row["known_blocks"]:
                    yield out(np.frombuffer(row.pop("known_units"), "i8"), np.frombuffer(row.pop("known_blocks"), "u8"))
                held.setdefault(row["bucket"], []).append(row)
        for bucket in list(held):
            rows = held.pop(bucket)
            blocks = np.empty(sum(len(r["high"]) for r in rows), "u8")
            units, split, at = np.empty(len(blocks), "i8"), np.empty(len(blocks), bool), 0
            while rows:  # unpacked one by one, to hold each block once
                row = rows.pop()
                own = slice(at, at := at + len(row["high"]))
                which = np.frombuffer(row["which"], "u2")
                blocks[own] = np.frombuffer(row["high"], "u1")
                blocks[own] = blocks[own] << np.uint64(32) | np.frombuffer(row["low"], "u4")
                split[own] = which >= _SPLIT
                which = which & ~_SPLIT
                units[own] = np.frombuffer(row["classes"], "i8")[which & (1 << _CLASS_BITS) - 1] | which >> _CLASS_BITS
            order = np.argsort(blocks)
            blocks, units, split = blocks[order], units[order], split[order]
            del order
            begins = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))[: len(blocks)]
            if len(begins):
                many = np.minimum.reduceat(units, begins) != np.maximum.reduceat(units, begins)
                many |= np.logical_or.reduceat(split, begins)
                take = np.repeat(many, np.diff(np.append(begins, len(blocks))))
                blocks, units = blocks[take], units[take]
                order = np.lexsort((units, blocks))
                blocks, units = blocks[order], units[order]
                new = np.append(True, (blocks[1:] != blocks[:-1]) | (units[1:] != units[:-1]))[: len(blocks)]
                yield out(units[new], blocks[new] * np.uint64(buckets) + np.uint64(bucket))

    packed = _sketch_blocks(docs, text_col, buckets).repartition(buckets, "bucket")
    return packed.mapInArrow(run, _SHARED)


def _units(classes: DataFrame) -> DataFrame:
    """(unit, _class, filled, allowed): the filled blocks of each sketch, and how many of them a similar text may lack."""
    n = F.col("n_shingles")
    larger = F.floor((n + F.floor(n * 100 / THRESHOLD)) * (100 - THRESHOLD) / (100 + THRESHOLD))
    smaller = F.floor(2 * n * (100 - THRESHOLD) / (100 + THRESHOLD))  # in the band below, all are smaller
    sketches = [(OWN, F.col("_own_blocks"), larger), (BELOW, F.col("_below_blocks"), smaller), (SINGLE, n, larger)]
    rows = [
        F.struct((F.col("_class") + F.lit(k)).alias("unit"), filled.alias("filled"), allowed.alias("allowed"))
        for k, filled, allowed in sketches
    ]
    return classes.select("_class", F.inline(F.array(*rows)))


def near_blocks(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """(unit, block, _class, filled, allowed), once each, of the units that share enough blocks to have a similar one."""
    known = shared.groupBy("unit").agg(F.count("*").alias("known")).join(_units(classes), "unit")
    near = known.where(F.col("filled") - F.col("known") <= F.col("allowed")).drop("known")
    # The join has dealt the rows by unit already, so they are made distinct in place.
    return shared.join(near, "unit").distinct()


def candidate_pairs(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that connect all classes that may be similar.

    ``classes`` has the columns of ``shingle_classes``. Of a unit's filled
    blocks at most ``allowed`` may differ, so similar units agree in one of
    their ``allowed + 1`` rarest blocks; unshared ones are the rarest.
    """
    own = near_blocks(shared, classes).checkpoint()
    spread = own.groupBy("block").agg(F.count("*").alias("df")).where("df > 1")
    rarest = (
        own.join(spread, "block")
        .groupBy("unit", "_class", "filled", "allowed")  # one text's own blocks
        .agg(F.array_sort(F.collect_list(F.struct("df", "block"))).alias("blocks"))
        .withColumn("take", F.col("allowed") + 1 - (F.col("filled") - F.size("blocks")))
        .where("take > 0")
        .select("_class", F.explode(F.slice("blocks", F.lit(1), F.col("take").cast("int"))).alias("b"))
        .select("_class", F.col("b.block").alias("block"))
    )
    hubs = rarest.groupBy("block").agg(F.min("_class").alias("hub"), F.max("_class").alias("most")).where("hub < most")
    return rarest.join(hubs, "block").where("_class <> hub").select(F.col("_class").alias("a"), F.col("hub").alias("b")).distinct()


_LINKS = StructType([StructField("a", LongType()), StructField("b", LongType())])


def _links(group: pa.Table) -> pa.Table:
    """Links that connect what is similar among the sets of one or two blocks."""
    ids, side = group["_class"].to_numpy(), group["side"].to_numpy()
    sets = [np.frombuffer(s, "u8") for s in group["shingles"].to_pylist()]
    size = np.array([len(s) for s in sets], "f8")
    rows = np.repeat(np.arange(len(sets)), size.astype("i8"))
    _, which, many = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, which = rows[many[which] > 1], which[many[which] > 1]
    _, which = np.unique(which, return_inverse=True)
    order = np.argsort(which, kind="stable")
    rows, which = rows[order], which[order]
    common = np.zeros((len(sets), len(sets)), "f4")
    for start in range(0, int(which[-1]) + 1 if len(which) else 0, 4096):
        part = slice(*np.searchsorted(which, [start, start + 4096]))
        flags = np.zeros((len(sets), 4096), "f4")
        flags[rows[part], which[part] - start] = 1
        common += flags @ flags.T
    union = size[:, None] + size[None, :] - common
    linked = 100 * common >= THRESHOLD * union
    if side.min() != side.max():  # pairs within a block are another group's work
        linked &= side[:, None] != side[None, :]
    left, found = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        reached = np.array([root]) if left[root] else np.zeros(0, "i8")
        left[root] = False
        while len(reached):
            reached = np.flatnonzero(linked[reached].any(0) & left)
            left[reached] = False
            found += [(ids[x], ids[root]) for x in reached]
    return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})


def _verified(docs: DataFrame, text_col: str, classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links among the classes of each candidate cluster, by their whole shingle sets."""
    wanted = classes.join(clusters.select(F.col("id").alias("_class")), "_class", "left_semi").select(F.col("doc_id").alias("_id"))
    texts = docs.join(counted(wanted), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select(text_col)

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        prints, packed = [], []
        for part in _small(iter([batch]), text_col):
            sets, first = shingle_sets(part.column(text_col))
            prints.append(_set_prints(sets, first))
            packed += [sets[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
        return [pa.array(np.concatenate(prints) if prints else [], pa.int64()), pa.array(packed, pa.binary())]

    sets = with_fields(texts, {"_class": LongType(), "shingles": BinaryType()}, add, text_col).drop(text_col)
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (
        sets.dropDuplicates(["_class"])
        .join(clusters.withColumnRenamed("id", "_class").join(blocks, "component"), "_class")
        .withColumn("side", F.pmod(F.xxhash64("_class"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("side", "other"))
        .withColumn("j", F.greatest("side", "other"))
    )
    return (
        placed.select("component", "i", "j", "_class", "side", "shingles")
        .groupBy("component", "i", "j")
        .applyInArrow(_links, _LINKS)
    )


def near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", text_col)
    own = shingle_classes(docs, text_col).checkpoint()
    same = [F.first(c).alias(c) for c in ("n_shingles", "_own_blocks", "_below_blocks")]
    classes = own.where("_class <> 0").groupBy("_class").agg(F.min("doc_id").alias("doc_id"), *same)
    pairs = candidate_pairs(shared_blocks(docs, text_col), classes)
    links = _verified(docs, text_col, classes, connected_components(pairs))
    joined = connected_components(links)
    least = joined.join(classes, F.col("id") == F.col("_class")).groupBy("component").agg(F.min("doc_id").alias("least"))
    roots = classes.join(joined.join(least, "component"), F.col("id") == F.col("_class"), "left").select(
        "_class", F.coalesce("least", "doc_id").alias("component_id")
    )
    return own.join(roots, "_class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
