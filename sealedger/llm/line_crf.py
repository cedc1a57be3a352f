"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line and its two neighbours; the
chain ties the labels of adjacent lines.  Forward-backward marginals, weighted by line
length, give the quality of the document.  The model is trained on a bounded sample in
which the lines of a document carry its label.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .learning import adam, calibration, labelled_sample, sigmoid

SYMBOLS = b"#*$%&|<>{}[]~^_=\\/"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?"
DIGITS = b"0123456789"
ENDS = (".", "!", "?", '"', ":", "…")
N_OWN = 12


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and length of each line with a word; an empty text has one empty line."""
    rows, lengths, seen = [], [], set()
    for line in (text or "").split("\n"):
        words = line.split()
        if not words:
            continue
        raw = line.encode("utf-8", "replace")
        n, size = len(words), len(raw)
        share = lambda chars: (size - len(raw.translate(None, chars))) / size
        rows.append((
            1.0,
            np.log1p(n) / 5,
            min(size / n, 40) / 10,
            min(1.0, 5 * share(SYMBOLS)),
            share(UPPER),
            min(1.0, 5 * share(MARKS)),
            share(DIGITS),
            1 - len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n,
            float(line in seen),
            float(line.rstrip().endswith(ENDS)),
            float(n < 4),
        ))
        lengths.append(size)
        seen.add(line)
    if not rows:
        return np.zeros((1, N_OWN)), np.ones(1)
    return np.array(rows), np.array(lengths, dtype=float)


def _with_neighbours(own: np.ndarray) -> np.ndarray:
    """Add the features of the line before and the line after; zeros at the ends."""
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


def _marginals(good: np.ndarray, starts: np.ndarray, counts: np.ndarray, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected label pairs, over many chains at once.

    ``good`` is each line's evidence for good, in log odds; chain k has ``counts[k]``
    lines from ``starts[k]``.  Chains are sorted by falling length, so that the i-th
    lines of all chains that are long enough form one slice.
    """
    order = np.argsort(-counts, kind="stable")
    starts, counts = starts[order], counts[order]
    score = np.stack([np.zeros_like(good), good], axis=1)
    alpha, beta = np.zeros_like(score), np.zeros_like(score)
    longest = int(counts[0])
    active = np.searchsorted(-counts, -np.arange(longest), side="left")
    alpha[starts] = score[starts]
    for i in range(1, longest):
        at = starts[: active[i]] + i
        before = alpha[at - 1]
        alpha[at] = score[at] + np.logaddexp(before[:, :1] + pull[0], before[:, 1:] + pull[1])
    for i in range(longest - 2, -1, -1):
        at = starts[: active[i + 1]] + i
        after = beta[at + 1] + score[at + 1]
        beta[at] = np.logaddexp(after[:, :1] + pull[:, 0], after[:, 1:] + pull[:, 1])
    both = alpha + beta
    p = sigmoid(both[:, 1] - both[:, 0])
    inner = np.ones(len(good), dtype=bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs = np.zeros((2, 2))
    if len(at):
        joint = alpha[at - 1][:, :, None] + pull[None] + (score[at] + beta[at])[:, None, :]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        pairs = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return p, pairs


def _chains(features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = np.array([len(f) for f in features])
    return np.vstack([_with_neighbours(f) for f in features]), np.cumsum(counts) - counts, counts


def train(texts: list[str | None], labels: np.ndarray, steps: int = 300) -> dict[str, np.ndarray]:
    """Fit line weights and label transitions by maximum likelihood over all lines."""
    x, starts, counts = _chains([line_features(t)[0] for t in texts])
    y = np.repeat(labels, counts).astype(float)
    balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((labels == 0).sum(), 1))
    line_weight = np.repeat(balance / counts, counts)
    params = {"w": np.zeros(x.shape[1]), "pull": np.zeros((2, 2))}
    inner = counts - 1
    seen = np.diag([inner[labels == 0].sum(), inner[labels == 1].sum()]).astype(float)

    def gradients():
        for _ in range(steps):
            p, pairs = _marginals(x @ params["w"], starts, counts, params["pull"])
            # The transitions are held back, or constant labels would make them infinite.
            yield {
                "w": x.T @ (line_weight * (p - y)) + 1e-4 * params["w"],
                "pull": (pairs - seen) / max(len(y), 1) + 0.05 * params["pull"],
            }

    adam(params, gradients(), rate=0.1)
    return params


def raw_quality(texts: list[str | None], params: dict[str, np.ndarray]) -> np.ndarray:
    """Log odds of the length-weighted mean marginal of each text."""
    if not texts:
        return np.zeros(0)
    found = [line_features(t) for t in texts]
    x, starts, counts = _chains([f for f, _ in found])
    p, _ = _marginals(x @ params["w"], starts, counts, params["pull"])
    length = np.concatenate([n for _, n in found])
    mean = np.clip(np.add.reduceat(p * length, starts) / np.add.reduceat(length, starts), 1e-6, 1 - 1e-6)
    return np.log(mean / (1 - mean))


def quality_scorer(docs: DataFrame, labels: DataFrame, per_class: int = 1500, id_col: str = "doc_id", text: str = "text"):
    """Train on at most ``per_class`` labelled texts of each class (``quality`` 0 or 1) and
    return a function from a text column to its score from 0 to 1.

    Null and empty texts are scored as one empty line; repeated texts score alike.
    Without labels of both classes every text gets the same score.
    """
    sample, totals = labelled_sample(docs, labels, "quality", per_class, id_col, text)
    rows = sample.select("text", "label").toPandas()
    texts, y = rows["text"].tolist(), rows["label"].to_numpy(dtype=int)
    params = train(texts, y) if len(set(y.tolist())) == 2 else {"w": np.zeros(3 * N_OWN), "pull": np.zeros((2, 2))}
    calibrated = calibration(raw_quality(texts, params), y, totals)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        parts = [column.iloc[i : i + 500].tolist() for i in range(0, len(column), 500)]
        return pd.Series(np.concatenate([calibrated(raw_quality(p, params)) for p in parts]) if parts else [], dtype=float)

    return score
