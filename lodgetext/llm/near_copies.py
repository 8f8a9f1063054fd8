"""Near copies: a Jaccard join on word shingles with Bayesian pruning of candidates."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgetext.llm.staging import staged
from lodgetext.llm.words import Words, joined, mix, slices, whole_runs
from lodgetext.operators.embeddings import connected_components
from lodgetext.session import ship_library

BANDS, BAND_SIZE = 30, 5    # a pair at similarity 0.8 shares no band once in 150,000 times
STEP = 15                   # MinHash values compared between two looks at the posterior
TOLERANCE = 1e-6            # a pair is dropped when it is less likely than this to be similar
TIGHT = 15                  # differing MinHash values up to which a text goes with another one's group
BUCKET = 4096               # texts of one band that are grouped at once
BLOCK = 1024                # texts of a group that one task holds and compares with the others
BLOCK_BYTES = 1 << 25       # their shingles, should the texts be long
_CHUNK = 1 << 15

_FACTORS = mix(np.arange(1, BANDS * BAND_SIZE + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(threshold: float, tolerance: float, hashes: int, step: int) -> list[tuple[int, int]]:
    """For each number of compared values, the matches a pair needs to stay in the race.

    With a uniform prior, the similarity after m matches of n is Beta(m+1, n-m+1)
    distributed; its tail beyond the threshold is a binomial sum.
    """
    def posterior(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return [(n, next(m for m in range(n + 1) if m == n or posterior(m, n) >= tolerance))
            for n in range(step, hashes + 1, step)]


def _shingles(words: Words, size: int) -> list[np.ndarray]:
    """Each text's set of shingles as sorted hashes; a shorter text is one shingle, an empty one none."""
    hashes = words.sequences(size)
    out = []
    for a, b in zip(words.texts, words.texts[1:]):
        if b - a >= size:
            out.append(np.unique(hashes[a:b - size + 1]))
        else:
            short = words.hashes[a:b]
            out.append(joined(short[:1], short.sum(keepdims=True)) if b > a else short)
    return out


def _minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values per set, which must not be empty."""
    out = np.empty((len(sets), len(_FACTORS)), np.uint64)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= _CHUNK):
            size += len(sets[last])
            last += 1
        values = np.concatenate(sets[first:last])
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[first:last - 1]])]).astype(np.int64)
        product = np.empty_like(values)
        for k, factor in enumerate(_FACTORS):
            np.multiply(values, factor, out=product)
            out[first:last, k] = np.minimum.reduceat(product, starts)
        first = last
    return out


def _find_bands(size: int):
    """Per text with words: its bands and the low bits of its MinHash values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            for some in slices(batch, "text"):
                sets = _shingles(Words(some.column("text")), size)
                full = [k for k, s in enumerate(sets) if len(s)]
                if not full:
                    continue
                hashes = _minhashes([sets[k] for k in full])
                values = hashes.reshape(len(full), BANDS, BAND_SIZE)
                bands = np.broadcast_to(numbers, (len(full), BANDS))
                for k in range(BAND_SIZE):
                    bands = joined(bands, values[:, :, k])
                offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [some.column("id").take(pa.array(full)),
                     pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64))),
                     pa.array([h.tobytes() for h in hashes.astype(np.uint16)], pa.binary())],
                    ["id", "bands", "hashes"])

    return run


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_buffer(), kind) for x in column])


def _merge_candidates(hashes: np.ndarray, label: np.ndarray, most: int) -> np.ndarray:
    """Labels that are equal for any two texts with at most ``most`` different MinHash values.

    Number of different values is a distance.  So whatever is that close to a text within TIGHT
    of a pivot lies within ``most`` + TIGHT of the pivot: all these get one label, the texts
    within TIGHT are done, and the next pivot is taken from the rest.
    """
    rest = np.arange(len(hashes))
    while len(rest) and (label[rest] != label[rest[0]]).any():
        distance = (hashes[rest] != hashes[rest[0]]).sum(1)
        merged = np.unique(label[rest[distance <= most + TIGHT]])
        label = np.where(np.isin(label, merged), merged[0], label)
        rest = rest[distance > TIGHT]
    return label


def _group_buckets(most: int):
    """Links each text of a bucket, or of a part of it, to one of those it may be similar to.

    Two parts of a large bucket return links between their groups only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_runs(batches, "bucket"):
            hashes, second = _matrix(table["hashes"].combine_chunks(), np.uint16), table["second"].to_numpy()
            label = np.arange(len(hashes))
            shown = np.ones(len(hashes), bool)
            for a, b in pairwise(borders):
                if second[a] != second[b - 1]:
                    cut = a + int(np.searchsorted(second[a:b], True))
                    for c, d in ((a, cut), (cut, b)):
                        label[c:d] = _merge_candidates(hashes[c:d], label[c:d], most)
                    shown[a:b] = label[a:b] == np.arange(a, b)
                label[a:b] = _merge_candidates(hashes[a:b], label[a:b], most)
            src = np.flatnonzero(shown & (label != np.arange(len(label))))
            ids = table["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(src)), ids.take(pa.array(label[src]))], ["src", "dst"])

    return run


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                sets = _shingles(Words(some.column("text")), size)
                values = (_minhashes(sets) >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [some.column("group"), some.column("id"), some.column("copies"),
                     pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array([v.tobytes() for v in values], pa.binary())],
                    ["group", "id", "copies", "shingles", "minhashes"])

    return run


def _surviving_pairs(left: np.ndarray, right: np.ndarray, minhashes: np.ndarray, threshold: float):
    """Pairs that the posterior keeps after all MinHash values, compared a few at a time."""
    matches = np.zeros(len(left), np.int32)
    for n, least in least_matches(threshold, TOLERANCE, minhashes.shape[1], STEP):
        for k in range(n - STEP, n):
            column = minhashes[:, k]
            matches += column[left] == column[right]
        stays = matches >= least
        left, right, matches = left[stays], right[stays], matches[stays]
    return left, right


def _similar_pairs(left: np.ndarray, right: np.ndarray, sets: list[np.ndarray], threshold: float):
    """Exact check of the given pairs; all pairs of one text are counted together."""
    if not len(left):
        return left, right
    sizes = np.array([len(s) for s in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    marked = np.zeros(max(int(c.max()) for c in codes) + 1, np.int64)
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    similar = np.empty(len(left), bool)
    for a, b in zip(*(lambda at: (at, [*at[1:], len(left)]))(np.flatnonzero(np.diff(left, prepend=-1)))):
        own, others = left[a], right[a:b]
        marked[codes[own]] = 1
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        common = np.add.reduceat(marked[np.concatenate([codes[k] for k in others])], starts)
        similar[a:b] = common / (sizes[own] + sizes[others] - common) >= threshold
        marked[codes[own]] = 0
    return left[similar], right[similar]


def _closed(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first member of each text's class, from links between texts."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if (new == label).all():
            return label
        label = new


class _Block:
    """Some texts of a group, the links found so far and, per text, one text to be joined with."""

    def __init__(self, rows: pa.Table, threshold: float):
        self.threshold, self.rows = threshold, rows
        self.sets, self.minhashes, self.copies, self.classes = self._read(rows)
        size = len(self.sets)
        left, right = self._similar(*np.triu_indices(size, 1), self.sets, self.minhashes)
        self.links = np.zeros(size)
        self.links += np.bincount(left, self.copies[right], size)
        self.links += np.bincount(right, self.copies[left], size)
        self.first = _closed(size, left, right)
        self.beyond: dict = {}

    @staticmethod
    def _read(rows: pa.Table):
        return ([np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]], _matrix(rows["minhashes"], np.uint32),
                rows["copies"].to_numpy(), np.array([*rows["class"].to_pylist(), None], object)[:-1])

    def _similar(self, left, right, sets, minhashes):
        return _similar_pairs(*_surviving_pairs(left, right, minhashes, self.threshold), sets, self.threshold)

    def compare(self, rows: pa.Table):
        """Counts links with texts of other blocks; keeps the least text of another class per own text."""
        sets, minhashes, copies, classes = self._read(rows)
        size = len(self.sets)
        left, right = (x.reshape(-1) for x in np.meshgrid(np.arange(size), size + np.arange(len(sets)), indexing="ij"))
        left, right = self._similar(left, right, self.sets + sets, np.concatenate([self.minhashes, minhashes]))
        right = right - size
        self.links += np.bincount(left, copies[right], size)
        apart = (classes[right] != self.classes[left]) | np.equal(classes[right], None)
        ids = sorted(zip(rows["id"].to_pylist(), range(len(sets))))
        place = np.empty(len(sets), np.int64)
        place[[k for _, k in ids]] = np.arange(len(sets))
        least = np.full(size, len(sets))
        np.minimum.at(least, left[apart], place[right[apart]])
        for i in np.flatnonzero(least < len(sets)).tolist():
            new = ids[least[i]][0]
            self.beyond[i] = min(self.beyond.get(i, new), new)

    def found(self) -> pa.RecordBatch:
        seen = np.flatnonzero(self.links)
        ids = self.rows["id"].combine_chunks()
        beyond = [self.beyond.get(i) for i in seen.tolist()]
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(seen)), pa.array(self.links[seen].astype(np.int64)),
             ids.take(pa.array(self.first[seen])), pa.array(beyond, ids.type)], ["id", "links", "first", "beyond"])


def _link_blocks(threshold: float):
    """Reads block after block: first its own texts, which are held, then the rest of the group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, own, block = None, [], None
        for batch in batches:
            names, others = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "other"))
            borders = np.flatnonzero((names[1:] != names[:-1]) | (others[1:] != others[:-1])) + 1
            for a, b in pairwise([0, *borders.tolist(), len(batch)] if len(batch) else []):
                if names[a] != name:
                    if own:
                        yield (block or _Block(pa.Table.from_batches(own).combine_chunks(), threshold)).found()
                    name, own, block = names[a], [], None
                if not others[a]:
                    own.append(batch.slice(a, b - a))
                    continue
                block = block or _Block(pa.Table.from_batches(own).combine_chunks(), threshold)
                for at in range(a, b, BLOCK):
                    block.compare(pa.Table.from_batches([batch.slice(at, min(BLOCK, b - at))]))
        if own:
            yield (block or _Block(pa.Table.from_batches(own).combine_chunks(), threshold)).found()

    return run


def _candidate_groups(rows: DataFrame, originals: DataFrame, shingle: int, threshold: float, kind: str) -> DataFrame:
    """``id`` and ``group`` of all texts that may be similar to another one, which has the same group."""
    sketched = staged(rows.mapInArrow(_find_bands(shingle), f"id {kind}, bands array<long>, hashes binary")
                      .join(originals.select("id"), "id", "left_semi"))
    bands = sketched.select("id", F.explode("bands").alias("band"))
    shared = staged(bands.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"))
    placed = staged(bands.join(shared, "band").select("id", "band", F.ceil(F.col("texts") / BUCKET).alias("parts")))
    part = F.pmod(F.xxhash64("id"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    buckets = (placed.join(sketched.select("id", "hashes"), "id").select("id", "band", "hashes", part.alias("part"), other)
               .select("id", "hashes", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"),
                       (F.col("part") > F.col("other")).alias("second")))
    hashes = BANDS * BAND_SIZE
    most = hashes - least_matches(threshold, TOLERANCE, hashes, STEP)[-1][1]
    links = staged(buckets.repartition("bucket").sortWithinPartitions("bucket", "second", "id")
                   .mapInArrow(_group_buckets(most), f"src {kind}, dst {kind}"))
    # A text's links from several buckets become one, and links between their targets.
    stars = links.groupBy("src").agg(F.min("dst").alias("dst"), F.collect_set("dst").alias("all"))
    links = stars.select("src", "dst").unionByName(
        stars.select(F.explode("all").alias("src"), "dst").where("src != dst")).distinct()
    return connected_components(staged(links)).select(F.col("v").alias("id"), F.col("label").alias("group"))


def _linked_classes(sketches: DataFrame, threshold: float, kind: str) -> DataFrame:
    """``id``, ``links`` and ``class_id`` of the texts that are similar to another one of their group."""
    blocks = staged(sketches.groupBy("group").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK, F.sum(F.length("shingles")) / BLOCK_BYTES)).alias("blocks")))
    rows = staged(sketches.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")))
    classes, edges, counts = None, None, None
    while True:
        known = rows.join(classes, "id", "left") if classes else rows.withColumn("class", F.lit(None).cast(kind))
        every = known.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        found = staged(every.select(F.xxhash64("group", "at").alias("block"), (F.col("own") != F.col("at")).alias("other"),
                                    "id", "copies", "shingles", "minhashes", "class")
                       .repartition("block").sortWithinPartitions("block", "other")
                       .mapInArrow(_link_blocks(threshold), f"id {kind}, links long, first {kind}, beyond {kind}"))
        counts = counts or found.select("id", "links")
        new = found.select(F.col("id").alias("src"), F.explode(F.array("first", "beyond")).alias("dst")).where("dst IS NOT NULL")
        edges = staged(edges.unionByName(new).distinct() if edges else new)
        classes = staged(connected_components(edges).select(F.col("v").alias("id"), F.col("label").alias("class")))
        # Each text names one text beyond its block.  Where a group still has several classes, more
        # links between them may exist: only these groups are compared again.
        apart = staged(rows.where("blocks > 1").select("id", "group").join(classes, "id").groupBy("group")
                       .agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b").select("group"))
        if not found.where("beyond IS NOT NULL").take(1) or not apart.take(1):
            return counts.join(classes, "id").withColumnRenamed("class", "class_id")
        rows = staged(rows.join(apart, "group", "left_semi"))


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Links whole texts whose sets of word shingles have a Jaccard similarity of ``threshold``.

    Words are lower-case runs between white space.  Equal texts are compared once, through
    the smallest id (``copy_of``).  Texts that share a band of MinHash values are candidates.
    Those whose values differ too much to reach the threshold are kept apart, and the others
    form groups, which are compared in blocks of bounded size.  A pair's MinHash values are
    compared a few at a time, and it is dropped as soon as the posterior probability of
    reaching the threshold falls below a tolerance; what is left is checked on the full sets.
    Blocks return one row per text and not its pairs, so a large group of near copies gives
    links in proportion to its size.

    One row per input row: ``id``, ``copy_of``, ``class_id`` (the smallest id that links
    lead to) and ``links``, the number of other rows that are equal or similar to it.  A text
    of fewer words than a shingle is one shingle.  Texts without words, null included, are
    linked only to equal ones.  Rows without an id have no class and no links.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.lower(F.coalesce(text_col, F.lit(""))).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    texts = staged(rows.select("id", F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("key2")))
    shared = staged(texts.groupBy("key", "key2").agg(F.min("id").alias("copy_of"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1"))
    members = staged(texts.join(shared, ["key", "key2"], "left").select(
        "id", F.coalesce("copy_of", "id").alias("copy_of"), F.coalesce("copies", F.lit(1)).alias("copies")))
    originals = members.where("id = copy_of").select("id", "copies").distinct()

    groups = staged(_candidate_groups(rows, originals, shingle, threshold, kind).join(originals, "id"))
    sketches = staged(rows.join(groups, "id").dropDuplicates(["id"]).select("group", "id", "copies", "text")
                      .mapInArrow(_sketch(shingle), f"group {kind}, id {kind}, copies long, shingles binary, minhashes binary"))
    linked = staged(_linked_classes(sketches, threshold, kind).withColumnRenamed("id", "copy_of"))
    found = members.join(linked, "copy_of", "left").select(
        "id", "copy_of", F.coalesce("class_id", "copy_of").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    none = F.lit(None).cast(kind)
    return found.unionByName(docs.where(F.col(id_col).isNull()).select(
        none.alias("id"), none.alias("copy_of"), none.alias("class_id"), F.lit(0).cast("long").alias("links")))
