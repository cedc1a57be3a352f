import random

import pandas as pd
from pyspark.sql import functions as F

from sealedger.llm import spelling
from sealedger.llm.spelling import count_words, letter_runs, search_subtree, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(counts, ratio=10):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b)) for a in near if near[a]}
    form = {a: b for a, b in best.items() if counts[b] >= ratio * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {a: (form.get(a), root(a), counts[a], len(near[a]), counts.get(form.get(a))) for a in counts}


def made_up_words(rng, n):
    words = {"".join(rng.choice("etaoxyzé") for _ in range(rng.randint(3, 7))) for _ in range(n)}
    return {w: rng.choice([2, 3, 20, 35, 400]) for w in words | {"x" * 300, "x" * 301, "ÿ", "ü"}}


def test_variants_like_brute_force(spark, monkeypatch):
    counts = made_up_words(random.Random(3), 700)
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = brute(counts)
    assert {r.word: tuple(r)[1:] for r in spelling_variants(df).collect()} == expected
    # The same when every subtree is searched in slices.
    monkeypatch.setattr(spelling, "ENTRIES", 5)
    monkeypatch.setattr(spelling, "SEEKERS", 7)
    assert {r.word: tuple(r)[1:] for r in spelling_variants(df).collect()} == expected


def test_small_blocks_find_the_same(monkeypatch):
    words = [w for w in made_up_words(random.Random(4), 400)]
    rows = [(w, 2, s) for w in words for s in (-1, 0)]
    part = pd.DataFrame(rows, columns=["word", "n", "spent"])
    whole = search_subtree(part)
    monkeypatch.setattr(spelling, "BLOCK", 11)
    assert search_subtree(part).equals(whole)


def test_counted_words(spark):
    texts = ["Tändrör, tändrör!", "TÄNDRÖR Àbcdefg àbcdefg", None, "", "abc abc", "harbour", "harbour"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = count_words(df, letter_runs(F.col("text")))
    assert {tuple(r) for r in found.collect()} == {("tändrör", 2), ("harbour", 2)}
    assert spelling_variants(found.limit(0)).isEmpty()
