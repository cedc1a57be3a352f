"""Near-duplicate documents by an exact Jaccard join of word shingles (PartEnum).

Two sets of similar size that are similar enough differ in at most ``k`` elements.  If the
domain of shingles is cut into more than ``k / 2`` groups of three parts, such sets agree in
two whole parts of some group, so the content of every two parts is a signature.  Sets are
compared within bands of sizes; each set gives signatures for its own band and the next.

Documents that share signatures, directly or through others, form clusters.  All links lie
inside clusters, where they are found exactly by comparing the sets in blocks of bounded
size.  Equal sets count as one throughout, and no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .text import stored

CUTS = 8
BLOCK = 1000
COLUMNS = 4096

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """64-bit hashes by word, the same on every machine."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = out = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return out


class Shingler:
    """Turns texts into sorted sets of shingle hashes."""

    def __init__(self, width: int):
        self.width, self.known = width, _WordHashes()

    def __call__(self, text: str | None) -> np.ndarray:
        # Bytes are lower-cased for A-Z only and split at ASCII white space.
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        h = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(h))
        out = np.full(len(h) - width + 1, width, dtype=np.uint64)
        for i in range(width):
            out = out * _M1 + h[i : len(h) - width + 1 + i]
        return np.unique(mixed(out))


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key for a whole set."""
    return int((mixed(shingles, 1).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def size_bands(longest: int, least: int, of: int) -> list[int]:
    """Upper ends of the bands: linked sets lie in the same band or in adjacent ones."""
    ends = [1]
    while ends[-1] < longest:
        ends.append((ends[-1] + 1) * of // least)
    return [*ends, (ends[-1] + 1) * of // least]


def signatures(shingles: np.ndarray, least: int, of: int) -> np.ndarray:
    """Keys of which two sets share at least one if their similarity is ``least / of`` or more.

    The domain is cut into groups of three parts.  There are so many groups that at least
    ``spare + 1`` of them hold one difference or none, and in each of these two parts agree.
    Two parts that hold too little are no signature, or one common shingle would tie
    documents together.  A set with more than ``spare`` groups in which that happens adds the
    signatures of another cut, and so on.
    """
    ends = size_bands(len(shingles), least, of)
    own = int(np.searchsorted(ends, len(shingles)))
    out = []
    for band in (own, own + 1):
        k = (of - least) * 2 * ends[band] // (of + least)
        if k == 0:
            continue  # only equal sets link
        spare = 2 + k // 20
        groups = k // 2 + 1 + spare
        # Two parts hold six shingles or so at 85 %, fewer at lower thresholds.
        enough = 2 if ends[band] > 9 * groups else 1
        for cut in range(CUTS):
            x = mixed(shingles, 2 + cut)
            part = ((x >> np.uint64(32)) % np.uint64(3 * groups)).astype(np.int64)
            values = ((x & np.uint64(0xFFFFFFFF)).astype(float), ((x * _M2) >> np.uint64(32)).astype(float), None)
            low, high, count = (np.bincount(part, v, 3 * groups).reshape(groups, 3) for v in values)
            low, high, count = (v.sum(axis=1, keepdims=True) - v for v in (low, high, count))
            strong = count >= enough
            at = np.flatnonzero(strong).astype(np.uint64) + (np.uint64(band * CUTS + cut) << np.uint64(40))
            out.append(mixed(low[strong].astype(np.uint64) * _M1 + high[strong].astype(np.uint64)) + mixed(at))
            if (~strong).any(axis=1).sum() <= spare:
                break
        else:
            # Sets that are too thin in every cut meet here.
            out.append(mixed(np.array([band], dtype=np.uint64), 99))
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, dtype=np.int64)


def links(sets: list[np.ndarray], side: np.ndarray, least: int, of: int) -> np.ndarray:
    """Which sets link, as a matrix; with two sides, only links between them."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), size)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((n, COLUMNS), dtype=np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        both += holds @ holds.T
    common = both.astype(np.int64)
    linked = of * common >= least * (size[:, None] + size[None] - common)
    if side.any() and not side.all():
        linked &= side[:, None] != side[None]
    np.fill_diagonal(linked, False)
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each set's component."""
    root = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(reach, root[None], len(root)).min(axis=1)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def shingle_classes(
    docs: DataFrame, width: int, least: int, of: int = 100, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of
    ``least / of`` or more, directly or through others.

    Returns one row per document: id, ``n_shingles``, ``component_id`` (the smallest id in
    its group) and ``n_links`` (documents that it links with).  A text with fewer words has
    one shingle of all its words.  Null texts, texts without words and rows without an id
    link with nothing.  Repeated rows form a group.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for part in parts:
            sets = [shingler(t) for t in part["text"]]
            yield pd.DataFrame({"id": part["id"], "n": [len(s) for s in sets], "key": [set_key(s) for s in sets]})

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(width), set()
        for part in parts:
            keys, found = [], []
            for t in part["text"]:
                shingles = shingler(t)
                key = set_key(shingles)
                if len(shingles) and key not in seen:
                    seen.add(key)
                    found.append(signatures(shingles, least, of))
                    keys.append(np.full(len(found[-1]), key))
                if sum(map(len, found[-1:])) and len(found) >= 2000:
                    yield pd.DataFrame({"sig": np.concatenate(found), "key": np.concatenate(keys)})
                    keys, found = [], []
            if found:
                yield pd.DataFrame({"sig": np.concatenate(found), "key": np.concatenate(keys)})

    described = stored(source.mapInPandas(describe, f"id {kind}, n long, key long"), "sets")
    worded = described.where("n > 0 AND id IS NOT NULL")
    classes = worded.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))

    signed = source.mapInPandas(sign, "sig long, key long")
    met = signed.withColumn("least", F.min("key").over(Window.partitionBy("sig"))).where("key <> least")
    clusters = stored(connected_components(met.select(F.col("key").alias("a"), F.col("least").alias("b"))), "clusters")

    # Clusters are cut into blocks; each pair of blocks is compared in one group.  Small
    # clusters share groups.
    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    packs = (clusters.count() // (BLOCK // 2)) + 1
    members = (
        clusters.join(sizes, "root")
        .withColumnRenamed("node", "key")
        .join(classes, "key")
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    )
    texts = source.join(members, F.col("id") == F.col("first"))
    placed = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "root", "copies", "text",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("upper"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(packs)))
        .otherwise(F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")))
        .alias("pack"),
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        shingler, out = Shingler(width), []
        for _, part in group.groupby(["root", "low", "high"], sort=False):
            sets = {}
            for i, (key, text) in enumerate(zip(part["key"], part["text"])):
                # An id that stands for several texts brings all of them.
                if key not in sets and set_key(shingles := shingler(text)) == key:
                    sets[key] = (i, shingles)
            part = part.iloc[[i for i, _ in sets.values()]]
            key, copies = part["key"].to_numpy(), part["copies"].to_numpy()
            linked = links([s for _, s in sets.values()], part["upper"].to_numpy(), least, of)
            out.append(pd.DataFrame({"a": key, "b": key[_roots(linked)], "n_links": linked @ copies}))
        return pd.concat(out)

    compared = stored(placed.groupBy("pack").applyInPandas(compare, "a long, b long, n_links long"), "links")
    groups = connected_components(compared.select("a", "b"))
    known = (
        classes.join(groups, F.col("key") == F.col("node"), "left")
        .join(compared.groupBy(F.col("a").alias("key")).agg(F.sum("n_links").alias("others")), "key", "left")
        .select("key", "first", "copies", F.coalesce("root", "key").alias("root"), F.coalesce("others", F.lit(0)).alias("others"))
    )
    firsts = known.groupBy("root").agg(F.min("first").alias("component"))
    named = known.join(firsts, "root").select("key", "component", (F.col("others") + F.col("copies") - 1).alias("n_links"))
    joined = worded.join(named, "key").select("id", "n", "component", "n_links")
    empty = described.where("n = 0 OR id IS NULL").select("id", "n", F.col("id").alias("component"), F.lit(0).cast("long").alias("n_links"))
    return joined.unionAll(empty).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), "n_links"
    )
