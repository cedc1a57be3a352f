"""Benchmark decontamination by approximate matching of characters.

A passage is any run of ``m`` characters of a benchmark text.  By the q-gram lemma, a
document region within ``k`` edits of it shares at least ``m + 1 - q (k + 1)`` q-grams
with it, on diagonals that lie at most ``k`` apart.  Shared q-grams are counted in
overlapping bands of diagonals; where a stretch of a band reaches the bound, all passages
that can account for it are verified by an alignment limited to the edits allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
PASSAGE = 100
EDIT_SHARE = 0.06
TABLE_BITS = 22
BATCH_CHARS = 2_000_000
# Repetitions of up to so many characters are cut to this length and one period.
PERIOD, REPEATED = 12, 24


def without_repetition(codes: np.ndarray) -> np.ndarray:
    """The places of ``codes`` left when stretches that repeat up to ``PERIOD`` characters over
    and over, such as dashed lines, are cut to a few repetitions.

    In such a stretch every q-gram equals all others, so whole stretches would be compared
    with each other at every offset.  Whole periods go, so the text continues in step.
    """
    keep = np.arange(len(codes))
    for period in range(1, PERIOD + 1):
        now = codes[keep]
        same = np.concatenate([[False], now[period:] == now[:-period], [False]]) if len(now) > period else np.zeros(1, bool)
        # A long stretch shows at four samples in a row; most texts have none.
        at = same[::6]
        if not (at[:-3] & at[1:-2] & at[2:-1] & at[3:]).any():
            continue
        turns = np.flatnonzero(same[1:] != same[:-1])
        begin, size = turns[::2], turns[1::2] - turns[::2]
        long = size > REPEATED
        if long.any():
            cut = np.zeros(len(now) + 1, dtype=np.int64)
            excess = (size[long] - REPEATED) // period * period
            cut[begin[long]] += 1
            cut[begin[long] + excess] -= 1
            keep = keep[np.cumsum(cut[:-1]) == 0]
    return keep


def normalized(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with single spaces and without long repetitions, and where each
    stands in ``text``."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13)) | (codes == 160)
    keep = np.flatnonzero(~(space & np.concatenate([[True], space[:-1]]))) if len(codes) else np.zeros(0, np.int64)
    codes = np.where(space, np.uint32(32), codes)[keep]
    left = without_repetition(codes)
    return codes[left], keep[left]


def grams(codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of all runs of twelve code points."""
    h = codes.astype(np.uint64) + np.uint64(1)
    two = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    four = two[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + two[2:]
    eight = four[:-4] * np.uint64(0x165667B19E3779F9) + four[4:]
    out = eight[:-4] * np.uint64(0xD6E8FEB86659FD93) + four[8:]
    return out ^ (out >> np.uint64(29))


@dataclass
class Index:
    """One block of benchmark texts, joined, and the places of their q-grams."""

    item: np.ndarray
    codes: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    length: np.ndarray
    edits: np.ndarray
    bound: np.ndarray
    hashes: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    table: np.ndarray


def build_index(items: list[tuple[int, str]]) -> Index | None:
    """Index (position, text) pairs; texts shorter than a q-gram are left out."""
    names, codes = [], []
    for number, text in items:
        whole, _ = normalized(text)
        if len(whole) and whole[-1] == 32:
            whole = whole[:-1]
        if len(whole) >= Q:
            names.append(number)
            codes.append(whole)
    if not codes:
        return None
    size = np.array([len(c) for c in codes])
    length = np.minimum(size, PASSAGE)
    edits = np.minimum((length * EDIT_SHARE).astype(int), length // Q - 1)
    found = [grams(c) for c in codes]
    hashes = np.concatenate(found)
    order = np.argsort(hashes, kind="stable")
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    table[hashes >> np.uint64(64 - TABLE_BITS)] = True
    return Index(
        np.array(names), np.concatenate(codes), np.cumsum(size) - size, size, length, edits,
        length + 1 - Q * (edits + 1), hashes[order],
        np.repeat(np.arange(len(codes)), [len(f) for f in found])[order],
        np.concatenate([np.arange(len(f)) for f in found])[order], table,
    )


def dense(at: np.ndarray, least: int, reach: int) -> np.ndarray:
    """The sorted positions that belong to a run of ``least`` within ``reach``."""
    if len(at) < least:
        return at[:0]
    begins = np.flatnonzero(at[least - 1 :] - at[: len(at) - least + 1] <= reach)
    mark = np.zeros(len(at) + 1, dtype=np.int64)
    np.add.at(mark, begins, 1)
    np.add.at(mark, begins + least, -1)
    return at[np.cumsum(mark[:-1]) > 0]


def aligned(text: np.ndarray, first: np.ndarray, cost: np.ndarray, probes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each probe and a stretch of the text, and where the stretch ends.

    The stretch begins up to ``len(cost)`` characters from ``first``, at the given cost
    for each.  One row of the band is computed at a time for all candidates.
    """
    slide = np.arange(len(cost))
    cost = np.tile(cost.astype(np.int32), (len(first), 1))
    best, end = lengths.copy(), first.copy()
    for i in range(probes.shape[1]):
        at = np.clip(first[:, None] + i + slide, 0, len(text) - 1)
        step = cost + (text[at] != probes[:, i, None])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - slide, axis=1) + slide
        done = np.flatnonzero(lengths == i + 1)
        if len(done):
            d = cost[done].argmin(axis=1)
            best[done], end[done] = cost[done, d], first[done] + i + 1 + d
    return best, end


def candidates(owner: np.ndarray, at: np.ndarray, offset: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text of the block, start of the passage in it, place in the document) of all
    passages that share enough q-grams, given by their places in both, with the document."""
    longest, k = int(index.size.max()), int(index.edits.max()) + 1
    diagonal = at - offset + longest
    # Bands are 2k wide and overlap by k, so k edits never leave at least one of them.
    band = np.concatenate([diagonal // k, diagonal // k - 1]) + 1 + (np.tile(owner, 2) << 40)
    order = np.lexsort((np.tile(at, 2), band))
    band, hit = band[order], order % len(at)
    of = owner[hit]
    last = np.arange(len(hit)) + np.maximum(index.bound[of], 1) - 1
    fits = np.flatnonzero(last < len(hit))
    last = last[fits]
    reach = (index.length - Q + index.edits)[of[fits]]
    full = (band[last] == band[fits]) & (at[hit[last]] - at[hit[fits]] <= reach)
    i, j = hit[fits[full]], hit[last[full]]
    if not len(i):
        return i, i, i
    # A passage whose first shared q-gram is i also holds j, give or take the band's width.
    of, room = owner[i], (index.size - index.length)[owner[i]]
    low = np.clip(offset[j] + Q - index.length[of] - 2 * k, 0, room)
    high = np.minimum(offset[i], room)
    some = low <= high
    of, low, high, i = of[some], low[some], high[some], i[some]
    # Join the ranges of starts on each diagonal, so that each passage is tried once.
    line = np.unique((of << 40) + diagonal[i], return_inverse=True)[1] * (2 * longest + 2)
    order = np.argsort(line + low, kind="stable")
    low, high, i = (line + low)[order], (line + high)[order], i[order]
    upto = np.maximum.accumulate(high)
    begins = np.flatnonzero(np.concatenate([[True], low[1:] > upto[:-1]]))
    n = upto[np.append(begins[1:], len(i)) - 1] - low[begins] + 1
    i, start = np.repeat(i[begins], n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start += np.repeat(low[begins] % (2 * longest + 2), n)
    return owner[i], start, start + at[i] - offset[i]


def matches(text: np.ndarray, index: Index) -> list[tuple[int, int, int, int]]:
    """(item, start, end, edits) of all regions of ``text`` close to a passage."""
    if len(text) < Q:
        return []
    h = grams(text)
    at = np.flatnonzero(index.table[h >> np.uint64(64 - TABLE_BITS)])
    low, high = (np.searchsorted(index.hashes, h[at], side) for side in ("left", "right"))
    at, low, high = at[high > low], low[high > low], high[high > low]
    near = np.isin(at, dense(at, max(int(index.bound.min()), 1), PASSAGE + int(index.edits.max())), assume_unique=True)
    at, low, n = at[near], low[near], (high - low)[near]
    if not len(at):
        return []
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    owner, start, first = candidates(index.owner[place], np.repeat(at, n), index.offset[place], index)
    k = int(index.edits.max())
    slide, steps, out = np.arange(2 * k + 1), np.arange(PASSAGE), []
    for part in np.array_split(np.arange(len(owner)), len(owner) // 20_000 + 1):
        of, begin = owner[part], (index.begin[owner[part]] + start[part])[:, None]
        lengths = index.length[of]
        probes = index.codes[np.minimum(begin + steps, len(index.codes) - 1)]
        edits, end = aligned(text, first[part] - k, 0 * slide, probes, lengths)
        good = edits <= index.edits[of]
        of, begin, lengths, edits, end = of[good], begin[good], lengths[good], edits[good], end[good]
        # The same alignment backwards from the end finds the start.
        probes = index.codes[np.maximum(begin + lengths[:, None] - 1 - steps, 0)]
        _, back = aligned(text[::-1], len(text) - end - k, np.abs(slide - k), probes, lengths)
        out += zip(index.item[of].tolist(), (len(text) - back).tolist(), end.tolist(), edits.tolist())
    return out


def merged(found: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Join overlapping regions of one item in one text; edits are those of the closest passage."""
    out: list[tuple[int, int, int, int, int]] = []
    for number, item, start, end, edits in sorted(found):
        if out and out[-1][:2] == (number, item) and start <= out[-1][3]:
            out[-1] = (number, item, out[-1][2], max(end, out[-1][3]), min(edits, out[-1][4]))
        else:
            out.append((number, item, start, end, edits))
    return out


def search(texts: list[str | None], index: Index) -> Iterator[tuple[int, int, int, int, int]]:
    """(text number, item, start, end, edits) for each region of each text.

    Texts are searched many at a time, joined by more characters that no benchmark has than
    edits are allowed, so that no region spans two texts; one may reach into the gap.
    """
    group, size = [], 0
    for number, text in enumerate(texts):
        if text:
            group.append((number, *normalized(text)))
            size += len(text)
        if group and (size >= BATCH_CHARS or number == len(texts) - 1):
            gap = np.zeros(int(index.edits.max()) + 1, dtype=np.uint32)
            joined = np.concatenate([gap] + [x for _, codes, _ in group for x in (codes, gap)])
            starts = np.cumsum([len(gap)] + [len(codes) + len(gap) for _, codes, _ in group])
            found = []
            for item, start, end, edits in matches(joined, index):
                j = int(np.searchsorted(starts, (start + end) // 2, "right")) - 1
                found.append((j, item, max(start - int(starts[j]), 0), min(end - int(starts[j]), len(group[j][1])), edits))
            for j, item, a, b, edits in merged(found):
                number_, _, where = group[j]
                yield number_, item, int(where[a]), int(where[b - 1]) + 1, edits
            group, size = [], 0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Find where documents repeat a passage of a benchmark text.

    Returns (document id, item id, start, end, edits) for each region, with positions in
    the original text; case, the amount of white space and the length of stretches that repeat
    a few characters (dashed lines) don't count as edits.  A passage is any 100 characters of an
    item, or the whole item if that is shorter, within 6 % edits.  Items under twelve characters
    are too short to tell a leak from chance and are not searched.  Documents
    are read once for each ``block_chars`` characters of benchmark, which bounds what a
    task holds.  Null or empty texts match nothing; repeated rows are reported each.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, start int, end int, edits int"
    source = docs.select(F.col(id_col), F.col(text).alias("_text"))

    def scan(items: list[tuple]) -> DataFrame | None:
        index, names = build_index([(i, t) for i, (_, t) in enumerate(items)]), [n for n, _ in items]
        if index is None:
            return None

        def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                ids = part.iloc[:, 0].tolist()
                rows = [(ids[i], names[item], a, b, e) for i, item, a, b, e in search(part["_text"].tolist(), index)]
                yield pd.DataFrame(rows, columns=[id_col, item_col, "start", "end", "edits"])

        return source.mapInPandas(run, schema)

    found, block, size = None, [], 0
    rows = benchmark.where(F.col(item_text).isNotNull()).select(item_col, item_text)
    for row in [*rows.toLocalIterator(), None]:
        if row is not None:
            block.append((row[0], row[1]))
            size += len(row[1])
        if block and (row is None or size >= block_chars):
            more = scan(block)
            found = more if found is None else found.unionAll(more) if more is not None else found
            block, size = [], 0
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)
