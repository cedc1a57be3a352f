"""Spelling variants: words one letter apart, found in a trie of letter counts.

Each word becomes a vector that counts its letters by group.  Words that differ by one
inserted, deleted or replaced letter have vectors in which at most one count is one higher
and at most one is one lower.  The vectors form a trie with one level for each letter
group; a depth-first search for a word may once take a child with one letter fewer (the
deficit) and once, further down, one with one letter more (the surplus).  The words at the
leaves reached are then compared letter by letter.

Spark deals out the subtrees that start after the first levels.  A word looks only for
words that come before it in this order of spending, so each pair is found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join_bounded
from .text import stored

# One level for each letter, frequent ones first; other letters share the last levels.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
OTHERS = 6
# Letters whose counts name a subtree.
PREFIX = 4
# A subtree with more words, or more words looking into it, is searched in slices.
ENTRIES, SEEKERS = 100_000, 400_000
# Search states advanced, and letters compared, at once.
BLOCK = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, with A-Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def count_words(docs: DataFrame, words: Column, shortest: int = 7, least: int = 2) -> DataFrame:
    """word and n, the number of its occurrences in all lists ``words``, for words of
    ``shortest`` letters or more with at least ``least`` occurrences."""
    long_enough = F.filter(words, lambda w: F.char_length(w) >= shortest)
    return (
        docs.select(F.explode(long_enough).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least)
    )


class Words:
    """Words as one array of code points, with their letter counts by group."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        self.length = np.array([len(w) for w in words], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        group = len(LETTERS) + np.arange(256) % OTHERS
        group[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
        width = len(LETTERS) + OTHERS
        of = group[np.minimum(self.codes, 255)] + width * np.repeat(np.arange(len(words)), self.length)
        self.counts = np.bincount(of, minlength=width * len(words)).reshape(-1, width)


class Trie:
    """A trie over count vectors, held as one sorted list of nodes for each level."""

    def __init__(self, counts: np.ndarray):
        # Room for counts above all of these: they are cut to a value that no child has.
        self.most = int(counts.max(initial=0)) + 2
        self.wide = self.most + 2
        self.order = np.arange(len(counts))
        small = counts.astype(np.uint16 if self.wide < 65_536 else np.int64)
        for level in reversed(range(counts.shape[1])):
            self.order = self.order[np.argsort(small[self.order, level], kind="stable")]
        node, fresh = np.zeros(len(counts), dtype=np.int64), np.zeros(len(counts), dtype=bool)
        fresh[:1] = True
        self.levels = []
        for level in range(counts.shape[1]):
            column = counts[self.order, level]
            fresh[1:] |= column[1:] != column[:-1]
            self.levels.append((node * self.wide + column)[fresh])
            node = np.cumsum(fresh) - 1
        self.first = np.append(np.flatnonzero(fresh), len(counts))

    def search(self, counts: np.ndarray, spent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row of ``counts``, leaf) for the leaves that each row reaches.

        ``spent`` tells what a row has spent before it entered: nothing (0), the deficit (1)
        or both (2).  Rows descend in blocks; the latest block goes first, down to the leaves.
        """
        counts, rows = np.minimum(counts, self.most), np.arange(len(counts))
        stack = [(0, rows, np.zeros(len(counts), dtype=np.int64), spent)]
        while stack:
            level, row, node, spent = stack.pop()
            if level == len(self.levels):
                yield row, node
                continue
            if len(row) > BLOCK:
                half = len(row) // 2
                stack += [(level, row[half:], node[half:], spent[half:]), (level, row[:half], node[:half], spent[:half])]
                continue
            wanted, known = node * self.wide + counts[row, level], self.levels[level]
            found = []
            for may, step in ((spent >= 0, 0), ((spent == 0) & (counts[row, level] > 0), -1), (spent == 1, 1)):
                some = np.flatnonzero(may)
                child = np.searchsorted(known, wanted[some] + step)
                hit = known[np.minimum(child, len(known) - 1)] == wanted[some] + step
                found.append((row[some[hit]], child[hit], spent[some[hit]] + abs(step)))
            stack.append((level + 1, *(np.concatenate(parts) for parts in zip(*found))))


def one_apart(words: Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word ``a`` becomes ``b`` by replacing or deleting exactly one letter."""
    out = np.zeros(len(a), dtype=bool)
    shorter = words.length[a] - words.length[b]
    kind = np.where((shorter == 0) | (shorter == 1), 2 * words.length[a] + shorter, -1)
    order = np.argsort(kind, kind="stable")
    kinds, begins = np.unique(kind[order], return_index=True)
    for k, rows in zip(kinds, np.split(order, begins[1:])):
        if k < 0:
            continue
        length, less = int(k) // 2, int(k) % 2
        at = np.arange(length)
        for part in np.array_split(rows, len(rows) * length // (8 * BLOCK) + 1):
            x = words.codes[words.start[a[part], None] + at]
            y = words.codes[words.start[b[part], None] + at[: length - less]]
            if less:
                head = np.logical_and.accumulate(x[:, :-1] == y, axis=1).sum(axis=1)
                tail = np.logical_and.accumulate((x[:, 1:] == y)[:, ::-1], axis=1).sum(axis=1)
                out[part] = head + tail >= length - 1
            else:
                out[part] = (x != y).sum(axis=1) == 1
    return out


def search_subtree(part: pd.DataFrame) -> pd.DataFrame:
    """Match the words that look into a subtree (``spent`` 0 to 2) with those in it
    (``spent`` -1); per word its near words here and the most frequent of them."""
    names, n = part["word"].tolist(), part["n"].to_numpy()
    words, spent = Words(names), part["spent"].to_numpy()
    entries, seekers = np.flatnonzero(spent < 0), np.flatnonzero(spent >= 0)
    # The most frequent word ranks first; of equally frequent ones, the first by code points.
    ranked = np.array(sorted(range(len(names)), key=lambda i: (-n[i], names[i])), dtype=np.int64)
    rank = np.empty_like(ranked)
    rank[ranked] = np.arange(len(ranked))
    near, best = np.zeros(len(names), dtype=np.int64), np.full(len(names), len(names))
    if len(entries) and len(seekers):
        trie = Trie(words.counts[entries][:, PREFIX:])
        for row, leaf in trie.search(words.counts[seekers][:, PREFIX:], spent[seekers]):
            size = trie.first[leaf + 1] - trie.first[leaf]
            upto = np.cumsum(size)
            for some in np.split(np.arange(len(row)), np.flatnonzero(np.diff(upto // (4 * BLOCK))) + 1):
                total = size[some].sum()
                place = np.arange(total) + np.repeat(trie.first[leaf[some]] - np.cumsum(size[some]) + size[some], size[some])
                a, b = seekers[np.repeat(row[some], size[some])], entries[trie.order[place]]
                good = one_apart(words, a, b)
                a, b = a[good], b[good]
                # Words with equal counts find each other from both sides.
                twice = (words.counts[a] == words.counts[b]).all(axis=1)
                np.add.at(near, a, 1)
                np.minimum.at(best, a, rank[b])
                a, b = a[~twice], b[~twice]
                np.add.at(near, b, 1)
                np.minimum.at(best, b, rank[a])
    some = np.flatnonzero(near)
    top = ranked[best[some]]
    text = lambda rows: pd.Series([names[i] for i in rows], dtype=object)
    return pd.DataFrame({"word": text(some), "n_near": near[some], "other_n": n[top], "other": text(top)})


def near_words(counts: DataFrame) -> DataFrame:
    """For each word with near words: word, n_near, and the most frequent of them (of equally
    frequent ones the first in code-point order) as ``form`` with ``form_n``."""
    letters = [F.char_length("word") - F.char_length(F.replace("word", F.lit(c))) for c in LETTERS[:PREFIX]]

    def subtree(spent: int, fewer: int = -1, more: int = -1) -> Column:
        steps = [c - int(i == fewer) + int(i == more) for i, c in enumerate(letters)]
        return F.struct(F.array(*steps).alias("subtree"), F.lit(spent).alias("spent"))

    visits = [subtree(-1), subtree(0), *[subtree(1, i) for i in range(PREFIX)]]
    visits += [subtree(2, i, j) for i in range(PREFIX) for j in range(i + 1, PREFIX)]
    sent = counts.select("word", "n", F.inline(F.array(*visits))).where(F.array_min("subtree") >= 0)
    inside = F.col("spent") < 0
    sizes = stored(
        sent.groupBy("subtree")
        .agg(
            F.ceil(F.count_if(inside) / ENTRIES).cast("int").alias("parts"),
            F.ceil(F.count_if(~inside) / SEEKERS).cast("int").alias("turns"),
        )
        .where("parts > 0"),
        "subtrees",
    )
    # Every part of a subtree meets every turn of the words that look into it.
    own = lambda slices: F.array(F.pmod(F.xxhash64("word"), slices).cast("int"))
    every = lambda slices: F.sequence(F.lit(0), slices - 1)
    dealt = (
        join_bounded(sent, sizes, "subtree", "inner", sizes.count())
        .withColumn("part", F.explode(F.when(inside, own(F.col("parts"))).otherwise(every(F.col("parts")))))
        .withColumn("turn", F.explode(F.when(inside, every(F.col("turns"))).otherwise(own(F.col("turns")))))
    )
    found = dealt.select("subtree", "part", "turn", "word", "n", "spent").groupBy("subtree", "part", "turn").applyInPandas(
        search_subtree, "word string, n_near long, other_n long, other string"
    )
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("top"))
        .select("word", "n_near", F.col("top.other").alias("form"), (-F.col("top.n")).alias("form_n"))
    )


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Trace rare spellings to frequent ones.

    ``counts`` has each word once, with its number of occurrences ``n``.  Words are near if
    they differ by exactly one inserted, deleted or replaced letter.  The ``form`` of a word is
    its most frequent near word, if that is ``ratio`` times as frequent or more, else null; its
    ``root`` is the word at which the chain of forms ends.  Also returns ``n_near``, the number
    of near words, and ``form_n``, the form's occurrences.  An empty table gives an empty one.
    """
    counts = stored(counts.where("word IS NOT NULL").select("word", "n"), "word-counts")
    frequent = F.col("form_n") >= ratio * F.col("n")
    judged = stored(
        counts.join(near_words(counts), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Each form is more frequent than its word, so chains are short; every pass halves them.
    roots = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots"
        )
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
