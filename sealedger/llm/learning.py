"""Training helpers: labelled samples, a stochastic optimiser and calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, tuple[int, int]]:
    """Up to ``per_class`` texts of each class (0 and 1), picked by a hash of their id,
    as (id, label, text); with how many labels of each class there are."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    # At most 2 * per_class narrow rows are broadcast.
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return texts.join(chosen, "id"), (counts.get(0, 0), counts.get(1, 0))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def adam(params: dict[str, np.ndarray], gradients: Iterator[dict[str, np.ndarray]], rate: float) -> None:
    """Descend in place along the gradients that the iterator yields."""
    m = {k: np.zeros_like(v) for k, v in params.items()}
    s = {k: np.zeros_like(v) for k, v in params.items()}
    for t, grads in enumerate(gradients, 1):
        for k, g in grads.items():
            m[k] += 0.1 * (g - m[k])
            s[k] += 0.001 * (g * g - s[k])
            params[k] -= rate * (m[k] / (1 - 0.9**t)) / (np.sqrt(s[k] / (1 - 0.999**t)) + 1e-8)


def calibration(raw: np.ndarray, labels: np.ndarray, totals: tuple[int, int]) -> Callable[[np.ndarray], np.ndarray]:
    """A rising logistic curve from raw scores to the probability of label 1, with the
    classes weighted as often as they occur among all labels."""
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return lambda x: np.full(len(x), share)
    seen = np.bincount(labels, minlength=2)
    w = np.where(labels == 1, totals[1] / seen[1], totals[0] / seen[0])
    w = w / w.sum()
    centre, spread = float(raw.mean()), float(raw.std() or 1.0)
    z = (raw - centre) / spread
    a, b = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(a * z + b)
        v = w * p * (1 - p)
        g = np.array([(w * (p - labels) * z).sum() + 1e-3 * a, (w * (p - labels)).sum() + 1e-6 * b])
        h = np.array([[(v * z * z).sum() + 1e-3, (v * z).sum()], [(v * z).sum(), v.sum() + 1e-6]])
        step = np.linalg.solve(h, g)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    a = max(a, 1e-3)
    return lambda x: sigmoid(a * (np.asarray(x) - centre) / spread + b)
