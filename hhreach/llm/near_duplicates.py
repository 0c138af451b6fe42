"""Near-duplicate documents by b-bit MinHash.

Documents are compared by the sets of their five-word runs.  Rows with equal sets form
a class, and only one representative of each class takes part in the search, so a text
that was copied a million times costs as much as one.

Representatives whose minima agree in a whole band share a bucket.  In a first pass
each representative is checked against one smaller member of its buckets, the one it
meets most often; that settles large groups with one check per member.  In a second
pass, buckets that still hold several groups compare their members by the packed low
bits of their minima, which gives families of texts that may be linked, and the full sets
within each family are compared.  Both comparisons run on blocks of bounded size and pass
on a few links that join what belongs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.llm import words
from hhreach.llm.graph import components
from hhreach.sources.sinks import cut_lineage

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= SIMILARITY_PERCENT * union.
SIMILARITY_PERCENT = 75
#: At a similarity of 0.75, 40 bands of 5 minima miss a pair once in 50,000.
BANDS = 40
BAND_ROWS = 5
#: The two low bits of 128 minima are kept, 32 minima to a 64-bit word.
LOW_BITS = 2
PACKED_WORDS = 4
#: Pairs are checked from this estimate on: 4.5 standard deviations below the threshold.
ESTIMATE_FLOOR = 0.54
#: Members of a bucket or family on either side of one comparison.
BLOCK_MEMBERS = 100
#: Shared shingles that are counted at once when full sets are compared.
COUNTED_SHINGLES = 20_000

_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = ("doc_id long, n_shingles long, digest binary, bands array<long>, "
           + ", ".join(f"low{k} long" for k in range(PACKED_WORDS)))


def sketch_sets(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the minima of each non-empty set of shingles.

    ``ends`` holds the first shingle of each set, and one entry more; no set is empty.
    """
    sets = len(ends) - 1
    keys = np.zeros((sets, BANDS), np.uint64)
    packed = np.zeros((sets, PACKED_WORDS), np.uint64)
    per_word = 64 // LOW_BITS
    for k, multiplier in enumerate(_MULTIPLIERS):
        minima = words.mix(np.minimum.reduceat(hashes * multiplier, ends[:-1]))
        band = k // BAND_ROWS
        keys[:, band] = words.mix(keys[:, band] + minima + np.uint64(band))
        if k < PACKED_WORDS * per_word:
            low = minima & np.uint64(2**LOW_BITS - 1)
            packed[:, k // per_word] |= low << np.uint64(LOW_BITS * (k % per_word))
    return keys, packed


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in words.slices(whole, "text"):
            hashes, rows = words.word_hashes(batch.column("text"), words.SPACED)
            hashes, ends = words.shingles(hashes, rows, SHINGLE_WORDS)
            sizes = np.zeros(batch.num_rows, np.int64)
            digests: list[bytes | None] = [None] * batch.num_rows
            for i in np.flatnonzero(np.diff(ends)):
                ordered = np.sort(hashes[ends[i]:ends[i + 1]])
                distinct = ordered[np.append(True, ordered[1:] != ordered[:-1])]
                sizes[i] = len(distinct)
                digests[i] = blake2b(distinct.tobytes(), digest_size=16).digest()
            full = np.flatnonzero(np.diff(ends))
            bands = np.zeros((batch.num_rows, BANDS), np.uint64)
            packed = np.zeros((batch.num_rows, PACKED_WORDS), np.uint64)
            if len(full):
                bands[full], packed[full] = sketch_sets(hashes, np.append(ends[full], ends[-1]))
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1).view(np.int64))),
                 *(pa.array(packed[:, k].view(np.int64).copy()) for k in range(PACKED_WORDS))],
                names=["doc_id", "n_shingles", "digest", "bands",
                       *(f"low{k}" for k in range(PACKED_WORDS))])


def _linked(left: np.ndarray, right: np.ndarray) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= SIMILARITY_PERCENT * (len(left) + len(right) - shared)


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both texts, keep those whose full sets are similar enough."""
    for whole in batches:
        for batch in words.slices(whole, "text_a"):
            sides = []
            for name in ("text_a", "text_b"):
                hashes, rows = words.word_hashes(batch.column(name), words.SPACED)
                sides.append(words.shingles(hashes, rows, SHINGLE_WORDS))
            (left, a), (right, b) = sides
            keep = [_linked(np.unique(left[a[i]:a[i + 1]]), np.unique(right[b[i]:b[i + 1]]))
                    for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) whose documents are similar by their full sets, written to the checkpoint folder."""
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return cut_lineage(both.mapInArrow(_check_batches, "a long, b long"))


def _deal(members: DataFrame, key: str) -> DataFrame:
    """Cut the members (id, component, ...) of each ``key`` into pairs of blocks that are to be compared.

    Members of one component need no comparison, so those of the largest component of a key
    only meet the others.  Adds ``block``, ``first`` and ``second``; a member appears once for
    each pair of blocks that it belongs to.
    """
    parts = members.groupBy(key, "component").agg(F.count("*").alias("n"))
    sizes = (parts.groupBy(key).agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("n_main"),
                                    F.sum("n").alias("n"))
                  .where("n > n_main")
                  .select(key, "main", F.ceil(F.col("n_main") / BLOCK_MEMBERS).cast("int").alias("main_blocks"),
                          F.ceil((F.col("n") - F.col("n_main")) / BLOCK_MEMBERS).cast("int").alias("other_blocks")))
    is_main = F.col("component") == F.col("main")
    others = F.when(is_main, F.col("other_blocks")).otherwise(F.col("other_blocks") + F.col("main_blocks"))
    return (members.join(sizes, key)
                   .withColumn("block", F.when(is_main, F.col("other_blocks") + F.pmod(F.xxhash64("id"), "main_blocks"))
                                         .otherwise(F.pmod(F.xxhash64("id"), "other_blocks")).cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
                   .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
                   .drop("main", "main_blocks", "other_blocks", "other"))


def _joined(table: pa.Table, similar: np.ndarray) -> pa.Table:
    """Links (a, b) that join each row to the smallest id reachable over similar rows."""
    blocks, groups = table["block"].to_numpy(), table["component"].to_numpy()
    ids = table["id"].to_numpy()
    crossing = blocks[:, None] != blocks if table["first"][0] != table["second"][0] else True
    similar = similar & (groups[:, None] != groups) & crossing
    smallest = ids.copy()
    while True:
        reached = np.minimum(smallest, np.where(similar, smallest, np.iinfo(np.int64).max).min(axis=1))
        if (reached == smallest).all():
            break
        smallest = reached
    linked = smallest != ids
    return pa.table({"a": ids[linked], "b": smallest[linked]})


def _likely_links(table: pa.Table) -> pa.Table:
    """Join rows whose similarity, estimated from the low bits of their minima, may reach the threshold."""
    differing = 0
    for k in range(PACKED_WORDS):
        low = table[f"low{k}"].to_numpy().view(np.uint64)
        # Two low bits differ if either of them does; the even bits then count the minima that differ.
        changed = low[:, None] ^ low
        differing = differing + np.bitwise_count((changed | changed >> np.uint64(1)) & np.uint64(0x5555555555555555)).astype(int)
    chance = 2.0**-LOW_BITS
    agreeing = 1 - differing / (PACKED_WORDS * 64 // LOW_BITS)
    return _joined(table, (agreeing - chance) / (1 - chance) >= ESTIMATE_FLOOR)


def _exact_links(table: pa.Table) -> pa.Table:
    """Join rows whose full sets are similar enough."""
    hashes, rows = words.word_hashes(table["text"].combine_chunks(), words.SPACED)
    hashes, ends = words.shingles(hashes, rows, SHINGLE_WORDS)
    sets = [np.unique(hashes[a:b]) for a, b in zip(ends, ends[1:])]
    sizes = np.array([len(own) for own in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[counts[codes] > 1]
    _, codes = np.unique(codes[counts[codes] > 1], return_inverse=True)
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    shared = np.zeros((len(sets),) * 2)
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, COUNTED_SHINGLES):
        a, b = np.searchsorted(codes, [start, start + COUNTED_SHINGLES])
        held = np.zeros((len(sets), COUNTED_SHINGLES), np.float32)
        held[owners[a:b], codes[a:b] - start] = 1
        shared += held @ held.T
    return _joined(table, 100 * shared >= SIMILARITY_PERCENT * (sizes[:, None] + sizes - shared))


def _links_between(groups: DataFrame, members: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that join different ``groups`` (node, component) whose members share a bucket."""
    groups = groups.withColumnRenamed("node", "id")
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    likely = cut_lineage(_deal(placed, "bucket").join(sketches, "id").groupBy("bucket", "first", "second")
                         .applyInArrow(_likely_links, "a long, b long").distinct())
    families = components(likely).select(F.col("node").alias("id"), F.col("component").alias("family"))
    related = families.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return cut_lineage(_deal(related, "family").join(texts, "id").groupBy("family", "first", "second")
                       .applyInArrow(_exact_links, "a long, b long").distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group the near copies among ``documents`` (doc_id, text).

    Returns for each row ``doc_id``, ``n_shingles`` (distinct five-word runs),
    ``component_id`` (smallest doc_id of its group) and ``kept`` (doc_id is that one).

    Case is ignored for ASCII letters.  A text of fewer than five words counts as one
    run.  Null texts and texts without words have no runs and stand alone.  Rows that
    repeat a doc_id share its group.  A row without a doc_id joins the group of an
    equal text and is not kept; without one it stands alone, has no component_id and
    is kept.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = cut_lineage(documents.mapInArrow(_sketch_batches, _SKETCH))
    lows = [F.first(f"low{k}").alias(f"low{k}") for k in range(PACKED_WORDS)]
    classes = rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))

    # A representative carries its class's sketch; equal sets have equal sketches.
    chosen = rows.join(classes, [rows["digest"] == classes["digest"], rows["doc_id"] == classes["id"]], "left_semi")
    exploded = chosen.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")).distinct()
    shared = (exploded.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
                      .where("hub < last").select("bucket", "hub"))
    members = cut_lineage(exploded.join(shared, "bucket"))

    candidates = members.select("id").distinct()
    texts = cut_lineage(documents.withColumnRenamed("doc_id", "id").join(candidates, "id", "left_semi"))
    nearest = (members.where("id > hub").groupBy("id", "hub").count()
                      .groupBy("id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("b"))
                      .select(F.col("id").alias("a"), "b"))
    groups = components(_confirm(nearest, texts))

    sketches = chosen.groupBy(F.col("doc_id").alias("id")).agg(*lows)
    across = _links_between(groups, members.select("bucket", "id"), sketches, texts)
    if not across.isEmpty():
        groups = components(across.unionByName(
            groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    placed = (classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
                     .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (rows.select("doc_id", "n_shingles", "digest").join(placed, "digest", "left")
                .withColumn("component_id", F.coalesce("component_id", "doc_id"))
                .select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
                         .alias("kept")))
