"""Exact Jaccard join of documents over five-word shingles, by PartEnum signatures.

Two documents link when their shingle sets share at least 75 percent of their
union. Sets are put into bands by size. In each band the shingle domain is cut
into fixed parts. Similar sets differ in few shingles, hence in few parts, so
they agree on all the others, and a signature is one part with its content.
Enumerating more parts than can differ makes sure that similar sets share one.

Of its parts a set signs only as many as can differ, plus one, those with most
shingles first. Since every set ranks parts alike, the first part on which two
similar sets agree is among the signed parts of both. Signatures of several
shingles are rarely shared by chance, or for a common passage.

Documents that share a signature are compared by small sketches, which reject no
similar pair, and what is left by whole sets. Large groups are compared in
blocks, and each comparison returns a spanning forest of the links it found
instead of all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.llm.common import DOCUMENT_COLUMNS, bounded, stored
from cohortspark.llm.components import connected
from cohortspark.llm.hashing import HashedTexts, mix

SHINGLE = 5
#: Documents of a group that one task compares with as many others.
BLOCK = 1000


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text's whole sequence counts as one shingle."""
    hashed = HashedTexts(texts, fold=True)
    _, text, runs = hashed.runs(SHINGLE)
    sets = [np.unique(s) for s in np.split(runs, np.searchsorted(text, np.arange(1, len(texts))))]
    for i in np.flatnonzero((hashed.n_words() < SHINGLE) & (hashed.n_words() > 0)):
        whole = np.full(1, hashed.n_words()[i], np.uint64)
        for word in hashed.words[hashed.word_starts[i]:hashed.word_starts[i + 1]]:
            whole = mix(whole + word)
        sets[i] = whole
    return sets


def most_different(a, b):
    """How many shingles can belong to just one of two similar sets of sizes ``a`` and ``b``."""
    return (a + b) // 7


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of one set, in its own band and, if it can be similar to larger sets there, in the next."""
    n = len(shingles)
    if not n:
        return np.zeros(0, np.int64)
    own = (n - 1).bit_length()
    found = []
    for band in (own, own + 1):
        largest = min(1 << band, n * 4 // 3)
        if band > own and largest <= 1 << own:
            break
        parts = max(32, (2 << band) // 5)
        part = (mix(shingles + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
        content = np.zeros(parts, np.uint64)
        np.add.at(content, part, mix(shingles))
        held = np.bincount(part, minlength=parts)
        filled = np.flatnonzero(held)
        signed = most_different(n, largest) + 1
        marks = mix(content[filled] + mix(np.uint64(band << 32) + filled.astype(np.uint64)))
        if len(filled) < signed:  # then all its parts can differ: such sets meet under one signature
            marks = np.append(marks, mix(np.array([band], np.uint64)))
        found.append(marks[np.lexsort((marks, -held[filled]))[:signed]] if len(filled) >= signed else marks)
    return np.concatenate(found).view(np.int64)


def sketch(shingles: np.ndarray) -> bytes:
    """For each of the sketch's bits, whether an odd number of shingles fall on it.

    Two sketches differ in no more bits than the sets differ in shingles. There
    are four bits or more to a shingle; a longer sketch folds into a shorter one.
    """
    bits = max(1024, 4 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _sets(docs: DataFrame, schema: str, columns: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """The columns of ``docs`` but text, and what ``columns`` makes of the texts' shingle sets."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            made = columns(shingle_sets([t or "" for t in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *made], names=names)

    added = T.StructType.fromDDL(schema)
    names = [*kept, *added.names]
    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), *added]))


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *(v.view(np.int64) for v in values)])))


def _described(sets: list[np.ndarray]) -> list[pa.Array]:
    digest = lambda salt: pa.array([int(mix(s + np.uint64(salt)).sum().view(np.int64)) for s in sets], pa.int64())
    return [pa.array([len(s) for s in sets], pa.int64()), digest(1), digest(2), pa.array(map(sketch, sets), pa.binary())]


def _blocks(members: DataFrame, group: str) -> DataFrame:
    """Give each row of ``members`` the pairs of blocks of its group that it takes part in."""
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda b: (b != own) | (blocks == 1))
    return (members.join(sizes, group)
            .withColumn("_other", F.explode(others))
            .withColumn("pair", F.least(own, "_other").cast("long") * (1 << 31) + F.greatest(own, "_other")).drop("_n", "_other"))


def _links(members: DataFrame, group: str, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare the members of each group; returns edges (a, b) that connect what ``compare`` finds linked.

    ``compare`` gets the rows of one pair of blocks and returns a square matrix of links.
    """
    keys = [group, "pair"]

    def forest(rows: pa.Table) -> pa.RecordBatch | None:
        linked, docs = compare(rows), rows.column("doc_id").to_numpy()
        least, before = np.arange(len(docs)), None
        order = np.argsort(docs)
        linked = linked[np.ix_(order, order)]
        np.fill_diagonal(linked, True)
        while before is None or (least != before).any():
            before = least
            least = np.where(linked, least[None, :], len(docs)).min(axis=1)
        docs = docs[order]
        tied = least != np.arange(len(docs))
        return pa.RecordBatch.from_arrays([pa.array(docs[tied]), pa.array(docs[least[tied]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy() for k in keys]
            cuts = np.flatnonzero((columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                key = columns[0][start], columns[1][start]
                if key != last and held:
                    yield forest(pa.Table.from_batches(held))
                    held = []
                last = key
                held.append(batch.slice(start, end - start))
        if held:
            yield forest(pa.Table.from_batches(held))

    blocked = _blocks(members, group)
    return blocked.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a bigint, b bigint").distinct()


def _maybe_similar(rows: pa.Table) -> np.ndarray:
    """Pairs whose sizes and sketches allow them to be similar."""
    n = rows.column("n_shingles").to_numpy()
    sketches = [np.frombuffer(s, np.uint8) for s in rows.column("sketch").to_pylist()]
    width = min(map(len, sketches))
    folded = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width)) for s in sketches])
    differ = np.zeros((len(n), len(n)), np.float32)
    for at in range(0, width, 512):
        bits = np.unpackbits(folded[:, at:at + 512], axis=1).astype(np.float32)
        ones = bits.sum(axis=1)
        differ += ones[:, None] + ones[None, :] - 2 * bits @ bits.T
    return (differ <= most_different(n[:, None], n[None, :])) & (4 * np.minimum.outer(n, n) >= 3 * np.maximum.outer(n, n))


def _similar(rows: pa.Table) -> np.ndarray:
    """Pairs whose shared shingles are at least 75 percent of their union."""
    lists = rows.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    shared = np.bincount(column) > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sizes), len(sizes)), np.float32)
    for at in range(0, int(shared.sum()), 4096):
        some = slice(*np.searchsorted(column, [at, at + 4096]))
        holds = np.zeros((len(sizes), 4096), np.float32)
        holds[row[some], column[some] - at] = 1
        both += holds @ holds.T
    return 100 * both >= 75 * (sizes[:, None] + sizes[None, :] - both)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Words are lower-cased from A to Z only. A text with fewer than five words has
    one shingle, all its words; null texts and texts without words have none and
    link with nothing. Documents with equal sets are linked and compared as one.
    Rows that repeat a doc_id come back as often, and are one document to links.
    Rows without a doc_id link with nothing; an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(_sets(texts, "n_shingles bigint, digest bigint, digest2 bigint, sketch binary", _described), "sets")
    sets = ["digest", "digest2", "n_shingles"]
    first = stored(signed.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("first")), "distinct-sets")
    firsts = stored(signed.where("n_shingles > 0").select("doc_id", *sets).join(first, sets).select("doc_id", "first"), "copies")
    copies = firsts.where("doc_id != first").distinct()
    # A doc_id with several texts is compared as long as one of them is no copy.
    settled = firsts.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("first")).alias("settled")).where("settled")

    # Signatures are many and used once, so they are made on the way to the shuffle instead of being stored.
    same = Window.partitionBy("signature")
    shared = stored(_sets(texts, "signatures array<bigint>", lambda found: [_lists([signatures(s) for s in found])])
                    .select("doc_id", F.explode("signatures").alias("signature"))
                    .select("doc_id", F.min("doc_id").over(same).alias("head"), F.max("doc_id").over(same).alias("_last"))
                    .where("head != _last").select("doc_id", "head").distinct(), "signature-groups")
    members = (shared.join(settled, "doc_id", "left_anti")
               .join(signed.select("doc_id", "n_shingles", "sketch"), "doc_id"))
    near = stored(connected(_links(members, "head", _maybe_similar)), "near-groups")

    whole = _sets(texts.join(near.withColumnRenamed("node", "doc_id"), "doc_id"), "shingles array<bigint>",
                  lambda found: [_lists(found)])
    links = _links(whole, "component", _similar)
    groups = connected(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return (signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def without_similar(docs: DataFrame) -> DataFrame:
    """The documents, with their own columns, less all but the first of each linked group.

    Rows whose doc_id is null or repeated are told apart by their content. They
    come last in their groups, and of equal ones one stays.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    unclear = stored(docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
                     .where("_rows > 1 or _id is null"), "unclear-ids")
    content = F.xxhash64(*DOCUMENT_COLUMNS).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = (docs.join(unclear, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
             .withColumn("_row", F.when(F.col("_rows").isNotNull(), content).otherwise(F.col("doc_id").cast("long"))))
    others = stored(similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text"))
                    .where("doc_id != component_id").select(F.col("doc_id").alias("_row")).distinct(), "near-copies")
    kept = keyed.join(others, "_row", "left_anti")
    return (kept.where("_rows is null").select(*DOCUMENT_COLUMNS)
            .unionByName(kept.where("_rows is not null").dropDuplicates(["_row"]).select(*DOCUMENT_COLUMNS)))
