"""Toxicity classifier over bags of subwords.

A span of a few words is the average of the vectors of its words and of their character
n-grams, followed by a linear softmax; vectors and softmax are trained together.  An
unseen misspelling shares most n-grams with the word that it hides, and so its vectors.
A document is as toxic as its worst span.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .learning import adam, calibration, labelled_sample, sigmoid

BUCKETS = 1 << 17
DIM = 8
SPAN = 4
GRAMS = (3, 4, 5)
MAX_WORD = 40


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams; letters only, in lower case.
    A very long word is read in pieces."""
    bare = word.lower()
    if not bare.isalnum():
        bare = "".join(c for c in bare if c.isalnum())
    found = []
    for i in range(0, len(bare), MAX_WORD):
        marked = f"<{bare[i : i + MAX_WORD]}>"
        ascii_only = marked.isascii()
        if ascii_only:
            marked = marked.encode()
        grams = [marked, *[marked[j : j + n] for n in GRAMS if n < len(marked) for j in range(len(marked) - n + 1)]]
        found += grams if ascii_only else [g.encode("utf-8", "replace") for g in grams]
    return [zlib.crc32(g) & (BUCKETS - 1) for g in found]


class _Words(dict):
    """Subword buckets by word, computed once."""

    def __missing__(self, word):
        self[word] = out = np.array(subwords(word), dtype=np.int32)
        return out


def _spans(texts: list[str | None], known: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All spans of the texts: their buckets in a row, where each starts, its document."""
    parts, sizes, owner = [], [], []
    for d, text in enumerate(texts):
        words = (text or "").split()
        for i in range(0, len(words), SPAN):
            bag = [known[w] for w in words[i : i + SPAN]]
            size = sum(map(len, bag))
            if size:
                parts += bag
                sizes.append(size)
                owner.append(d)
    sizes = np.array(sizes, dtype=np.int64)
    return (np.concatenate(parts) if parts else np.zeros(0, np.int32)), np.cumsum(sizes) - sizes, np.array(owner, dtype=np.int64)


def train(texts: list[str | None], labels: np.ndarray, rounds: int = 4, seed: int = 7) -> np.ndarray:
    """Fit vectors and softmax; returns each bucket's pull towards toxic, and the bias last.

    Only documents are labelled, so each round learns from the spans of toxic documents
    that look worst so far, against the worst and some random spans of the others.
    """
    rng = np.random.default_rng(seed)
    buckets, starts, owner = _spans(texts, _Words())
    ends = np.append(starts[1:], len(buckets))
    toxic = labels[owner] == 1
    # A bucket seen in a single document says nothing about other documents.
    documents = np.zeros(BUCKETS, dtype=np.int32)
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    for a, b in zip(starts[firsts], np.append(starts[firsts[1:]], len(buckets))):
        documents[np.unique(buckets[a:b])] += 1
    common = documents >= 3
    params = {
        "vectors": rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32),
        "softmax": rng.normal(0, 0.3, DIM).astype(np.float32),
        "bias": np.zeros(1, dtype=np.float32),
    }
    params["vectors"][~common] = 0

    def picked(k: int) -> np.ndarray:
        if k == 0:
            return np.concatenate([np.flatnonzero(toxic), rng.choice(np.flatnonzero(~toxic), min(int(toxic.sum()), int((~toxic).sum())), replace=False)])
        worst = np.lexsort((-_span_scores(_pulls(params), buckets, starts), owner))
        rank = np.arange(len(worst)) - np.searchsorted(owner[worst], owner[worst])
        return np.concatenate([worst[rank < 2], rng.choice(np.flatnonzero(~toxic), min(4 * len(set(owner)), int((~toxic).sum())), replace=False)])

    def gradients():
        for k in range(rounds):
            for _ in range(2):
                use = rng.permutation(picked(k))
                for at in np.array_split(use, max(1, len(use) // 1024)):
                    yield batch(at)

    def batch(at: np.ndarray) -> dict[str, np.ndarray]:
        sizes = ends[at] - starts[at]
        first = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(at)), sizes)
        index = buckets[np.arange(sizes.sum()) - first[row] + starts[at][row]]
        mean = np.add.reduceat(params["vectors"][index], first) / sizes[:, None]
        y = toxic[at]
        weight = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1))
        off = ((sigmoid(mean @ params["softmax"] + params["bias"][0]) - y) * weight).astype(np.float32)
        # All subwords of a span get the same gradient but for a factor, so one sum per bucket is enough.
        pull = np.bincount(index, (off / sizes)[row], minlength=BUCKETS).astype(np.float32) * common
        return {"vectors": pull[:, None] * params["softmax"][None], "softmax": off @ mean, "bias": np.array([off.sum()], dtype=np.float32)}

    if toxic.any() and not toxic.all():
        adam(params, gradients(), rate=0.03)
    return _pulls(params)


def _pulls(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.append(params["vectors"] @ params["softmax"], params["bias"]).astype(np.float32)


def _span_scores(pulls: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0)
    return np.add.reduceat(pulls[buckets], starts) / np.diff(np.append(starts, len(buckets))) + pulls[-1]


class Scorer:
    """Raw toxicity of texts: the log odds of their worst span."""

    def __init__(self, pulls: np.ndarray):
        self.pulls = pulls

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        pulls, known = self.pulls, {}
        worst = np.full(len(texts), -20.0)
        for d, text in enumerate(texts):
            words = (text or "").split()
            for w in set(words).difference(known):
                found = subwords(w)
                known[w] = (float(pulls[found].sum()), len(found))
            if words:
                each = np.array([known[w] for w in words])
                cuts = np.arange(0, len(words), SPAN)
                sums = np.add.reduceat(each, cuts)
                full = sums[:, 1] > 0
                if full.any():
                    worst[d] = (sums[full, 0] / sums[full, 1]).max() + pulls[-1]
            if len(known) > 1_000_000:
                known = {}
        return worst


def toxicity_scorer(docs: DataFrame, labels: DataFrame, per_class: int = 1500, id_col: str = "doc_id", text: str = "text"):
    """Train on at most ``per_class`` labelled texts of each class (``toxic`` 0 or 1) and
    return a function from a text column to its score from 0 to 1.

    Null texts and texts without letters or digits get the lowest score; repeated texts
    score alike.  Without labels of both classes every text gets the same score.
    """
    sample, totals = labelled_sample(docs, labels, "toxic", per_class, id_col, text)
    rows = sample.select("text", "label").toPandas()
    texts, y = rows["text"].tolist(), rows["label"].to_numpy(dtype=int)
    raw = Scorer(train(texts, y))
    calibrated = calibration(raw(texts), y, totals)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(calibrated(raw(column.tolist())), dtype=float)

    return score
