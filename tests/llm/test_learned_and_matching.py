import random
import time
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from sealedger.llm.decontamination import build_index, find_leaks, search
from sealedger.llm.line_crf import _marginals, quality_scorer, raw_quality, train
from sealedger.llm.main_text import extract_main_text
from sealedger.llm.shingle_join import Shingler, shingle_classes
from sealedger.llm.toxicity import toxicity_scorer

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "ne", "vo", "pli") for c in ("", "s", "na")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def held_out_accuracy(spark, scorer, label, good, bad):
    rng = random.Random(5)
    rows = [(i, bad(rng) if i % 3 == 0 else good(rng), int(i % 3 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, f"doc_id int, text string, {label} int")
    score = scorer(df.select("doc_id", "text"), df.where("doc_id < 300").select("doc_id", label))
    odd = spark.createDataFrame([(None,), ("",), ("\n",), ("x" * 100_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())
    found = df.where("doc_id >= 300").select(label, score("text").alias("s")).collect()
    return sum((r.s >= 0.5) == bool(r[0]) for r in found) / len(found)


def test_quality_of_held_out_texts(spark):
    good = lambda rng: "\n".join(prose(rng, 20).capitalize() for _ in range(4))
    bad = lambda rng: "\n".join("### " + prose(rng, 8).upper() + " $$$ !!!" for _ in range(4))
    flipped = lambda docs, labels: quality_scorer(docs, labels)
    assert held_out_accuracy(spark, flipped, "quality", bad, good) > 0.95


def test_marginals_like_brute_force():
    rng = np.random.default_rng(0)
    good, pull = rng.normal(size=4), rng.normal(size=(2, 2))
    weights = {}
    for n in range(16):
        y = [n >> i & 1 for i in range(4)]
        weights[tuple(y)] = np.exp(sum(g * v for g, v in zip(good, y)) + sum(pull[a, b] for a, b in zip(y, y[1:])))
    expected = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(4)]
    assert np.allclose(_marginals(good, np.array([0]), np.array([4]), pull)[0], expected)


def test_quality_is_learned_from_late_lines():
    start = ["the same line in every text"] * 200
    good, bad = ("\n".join(start + [line] * 100) for line in ("A calm line of prose.", "### $$$ !!!"))
    found = raw_quality([good, bad], train([good, bad] * 5, np.array([1, 0] * 5), steps=50))
    assert found[0] > found[1] + 0.1


def test_toxicity_of_misspelt_words(spark):
    # Invented insults; those of the held-out texts are misspelt.
    good = lambda rng: prose(rng, 40)
    bad = lambda rng: prose(rng, 20) + " you " + rng.choice(["grumblewort", "snotgoblin"]) + " " + prose(rng, 20)
    assert held_out_accuracy(spark, toxicity_scorer, "toxic", good, bad) > 0.95
    rng = random.Random(6)
    train = spark.createDataFrame([(i, bad(rng) if i % 3 == 0 else good(rng), int(i % 3 == 0)) for i in range(300)], "doc_id int, text string, toxic int")
    score = toxicity_scorer(train, train.select("doc_id", "toxic"))
    rows = spark.createDataFrame([(prose(rng, 30) + " you grumbblewort",), (prose(rng, 30),)], "text string").select(score("text").alias("s")).collect()
    assert rows[0].s > 0.5 > rows[1].s


def test_near_duplicates_like_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "a", "A", "a b", "a  b"]
    for base in range(12):
        words = [rng.choice(WORDS) for _ in range(rng.choice([6, 20, 60, 300]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 3, 12])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [set(Shingler(4)(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    linked = [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            linked[i] += 1
            linked[j] += 1
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = shingle_classes(df, 4, 85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.n_links) for r in out] == [(len(s), r, n) for s, r, n in zip(sets, root, linked)]


def test_leaks_within_a_few_edits(spark):
    rng = random.Random(2)
    item = prose(rng, 30)
    near = item.upper().replace("  ", " ")[:40] + "zz" + item[42:]
    docs = spark.createDataFrame(
        [(1, prose(rng, 50) + " " + item + " " + prose(rng, 9)), (2, near), (3, prose(rng, 90)), (4, None), (5, ""), (6, item[:30])],
        "doc_id long, text string",
    )
    bench = spark.createDataFrame([("q1", item), ("q2", None), ("q3", "short")], "item_id string, text string")
    rows = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, "q1"), (2, "q1")}
    text = docs.where("doc_id = 1").first().text
    hit = next(r for r in rows if r.doc_id == 1)
    assert text[hit.start : hit.end] == item and hit.edits == 0
    assert find_leaks(docs, bench.limit(0)).isEmpty()


def test_leaks_of_any_passage_of_an_item():
    rng = random.Random(3)
    item = prose(rng, 60)
    index = build_index([(0, item)])
    cuts = range(len(item) - 100)
    exact = [prose(rng, 20) + "#" + item[i : i + 100] + "#" + prose(rng, 20) for i in cuts]
    assert {n for n, *_ in search(exact, index)} == set(cuts)
    # Six characters replaced, all close together.
    edited = ["#" + item[i : i + 40] + "######" + item[i + 46 : i + 100] + "#" for i in cuts]
    assert {n for n, *_ in search(edited, index)} == set(cuts)
    assert not list(search([item[i : i + 80] for i in cuts], index))


def test_leaks_in_each_of_adjacent_texts():
    rng = random.Random(4)
    item = prose(rng, 30)
    # The item without a few characters near its start, as often as there are texts.
    for lost in range(7):
        texts = [item[:3] + item[3 + lost :]] * 5
        found = list(search(texts, build_index([(0, item)])))
        assert [(n, a, b) for n, _, a, b, _ in found] == [(n, 0, len(texts[0])) for n in range(5)]


def test_main_text_without_furniture(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>One\n  two<p>Short."
        "<aside>Subscribe now</aside><p>The last paragraph has a few more words than the others.</p></article>"
        "<section id='comments'><p>First comment by a reader of this page</p></section><footer>&copy; 2020</footer>"
    )
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id int, html string").withColumn("text", F.lit("old"))
    out = extract_main_text(df).orderBy("page_id").collect()
    assert out[0].text == "A & B\nOne two\nShort.\nThe last paragraph has a few more words than the others."
    assert out[0].n_chars == len(out[0].text)
    assert [r.text for r in out[1:3]] == ["", ""]


def test_main_text_of_pages_without_head_end_tag(spark):
    body = "<article><p>The whole article of this page has a few more words than its title.</p></article>"
    heads = ["<head><meta charset=utf-8><title>T</title><style>p {}</style>", "<head><title>T</title><link rel=x><body>", "<head><title>T</title></head><body>"]
    df = spark.createDataFrame([("<html>" + head + body,) for head in heads], "html string")
    assert {r.text for r in extract_main_text(df).collect()} == {"The whole article of this page has a few more words than its title."}


ARTICLE = "<p>" + "The ship left the harbour in the morning and came back by the end of the day with its whole crew. " * 2 + "</p>"
MENU = "<nav><a href=1>Home</a> <a href=2>About us</a></nav>"
PAGES = {
    f'<body class="post right-sidebar">{MENU}{ARTICLE}<div class="sidebar">Other news of the day</div></body>': 1,
    f'<body>{MENU}<div class="no-sidebar">{ARTICLE}</div><footer>Rights are reserved</footer></body>': 1,
    f'{MENU}<article class="post share">{ARTICLE}</article>': 1,
    f"<form>{MENU}{ARTICLE}</form>": 1,
    f"<datalist><option>one<option>two</datalist>{ARTICLE}": 1,
    f'<article>{ARTICLE}</article><div class="comments"><article class="comment">{ARTICLE}{ARTICLE}</article></div>': 1,
    f'<main>{ARTICLE}</main><div class="notice">{ARTICLE}{ARTICLE}</div>': 1,
    f"{ARTICLE}<a href=3><h3>Next story</h3><p>read all about it</p></a>": 1,
    "<h1>A title</h1>": 1,
    "<h1>A title</h1><p>A short note.</p>": 2,
    "<p>five<p/>six</p>": 2,
}


def test_layouts_named_like_furniture_keep_their_article(spark):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(PAGES)], "page_id int, html string")
    texts = [r.text for r in extract_main_text(df).orderBy("page_id").collect()]
    assert [len(t.split("\n")) if t else 0 for t in texts] == list(PAGES.values())


def test_dashed_lines_are_searched_quickly():
    rng = random.Random(8)
    item = prose(rng, 30) + "\n" + "-" * 200 + "\n" + prose(rng, 30)
    index = build_index([(0, item), (1, "=-" * 300)])
    began = time.monotonic()
    assert not [f for f in search(["-" * 1_000_000, "ab " * 300_000], index)]
    assert time.monotonic() - began < 20
    text = prose(rng, 20) + item.replace("-" * 200, "-" * 5000) + prose(rng, 20)
    ((_, _, start, end, _),) = search([text], index)
    assert abs(start - text.index(item[:50])) <= 8 and abs(end - text.index(item[-50:]) - 50) <= 8


def edits_within(text, passage):
    """Fewest edits between the passage and any stretch of the text, by plain dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_like_a_plain_edit_distance_search():
    rng = random.Random(9)
    items = [prose(rng, 9)[:60] for _ in range(4)]
    index = build_index(list(enumerate(items)))
    for edits in range(7):
        for number, item in enumerate(items):
            copy = list(item)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = rng.choice(["", "q", copy[at] + "q"])
            text = prose(rng, 5) + " " + "".join(copy) + " " + prose(rng, 5)
            found = {i for _, i, _, _, _ in search([text], index)}
            assert found == {i for i, x in enumerate(items) if edits_within(text.lower(), x.lower()) <= int(index.edits[i])}
