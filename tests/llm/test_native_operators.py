import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sealedger.llm.line_templates import drop_recurring_lines
from sealedger.llm.pseudonyms import ROUNDS, pseudonymize, session_keys, store_key
from sealedger.llm.quality_rules import WINDOW, apply_rules
from sealedger.llm.source_mix import mix
from sealedger.llm.url_rules import judge_urls
from sealedger.session import fresh_path

# Texts made up for the tests: null, empty, white space only, repeated rows, one long word.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "x" * 50_000), (5, "a b"), (5, "a b"), (None, "no id here")]
SCHEMA = "doc_id long, text string"


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def repeated(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(w[i : i + WINDOW]) for i in range(len(w) - WINDOW + 1)]
    seen = Counter(windows)
    return len({i + k for i, g in enumerate(windows) if seen[g] > 1 for k in range(WINDOW)})


def test_rules_count_repeated_windows_like_brute_force(spark):
    texts = ["a b c d e f a b c d e", "x " * 12, "one two three four five six", "a b c d e\na b c d e f a b c d e f", *[t for _, t in ODD]]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    rows = apply_rules(df).collect()
    assert [r.n_repeat_words for r in sorted(rows)] == [repeated(t) for t in texts]
    assert {r.n_words for r in rows if not r.text} == {0}
    assert apply_rules(df.limit(0)).isEmpty()


def test_rules_tell_prose_from_symbols(spark):
    prose = "The ship left the harbour in the morning and it was back by the end of the day."
    df = spark.createDataFrame([(1, prose), (2, "buy### now$$$ win%%% big&&& cash*** fast### free$$$ gift%%% click&&& here***")], SCHEMA)
    assert [bool(r.failed_rules) for r in apply_rules(df).orderBy("doc_id").collect()] == [False, True]


def test_rules_find_stop_words_at_sentence_ends_and_starts(spark):
    df = spark.createDataFrame([(1, "At harbours ships unload crates, sailors rest, gulls circle (on) «De, Él."), (2, "attic often beat sand")], SCHEMA).withColumn("lang", F.lit("en"))
    rows = apply_rules(df).orderBy("doc_id").collect()
    assert [r.n_stop_words for r in rows] == [3, 0]
    assert not rows[0].failed_rules


def test_templates_drop_recurring_lines_but_the_first(spark):
    line = "Posted by user {} on this board, all rights are reserved by the owner of it"
    docs = [(i, "\n".join(["unique text number " + "abcdefgh"[i]] * (i + 1) + [line.format(i * 7)])) for i in range(5)]
    df = spark.createDataFrame(docs + ODD, SCHEMA).withColumn("_row", F.lit("own column"))
    out = {r.doc_id: r for r in drop_recurring_lines(df).collect() if r.doc_id is not None and r.doc_id < 5 and (r.text or "").startswith("unique")}
    assert "Posted" in out[0].text
    assert all("Posted" not in out[i].text and out[i].n_dropped_lines == 1 for i in (1, 2, 3, 4))
    assert drop_recurring_lines(df).count() == df.count()
    assert drop_recurring_lines(df.limit(0)).isEmpty()


def test_templates_recur_in_documents_of_equal_length(spark):
    notice = "all rights to this text are reserved by the owner of the board on which it was posted first"
    df = spark.createDataFrame([(i, f"{w} was here before\n{notice}") for i, w in enumerate(["one", "two", "six"])], SCHEMA)
    assert [notice in r.text for r in drop_recurring_lines(df).orderBy("doc_id").collect()] == [True, False, False]


def test_copies_of_one_document_are_not_boilerplate(spark):
    text = "a line that all the copies share\nand another one that they share"
    df = spark.createDataFrame([(i, text) for i in range(6)], SCHEMA)
    assert {r.text for r in drop_recurring_lines(df).collect()} == {text}


def key_table(spark, key):
    path = fresh_path(spark, "keys")
    store_key(spark, path, key)
    return spark.read.parquet(path)


def test_pseudonyms_keep_format_and_links(spark):
    # Invented personal data.
    text = "Card 4539578763621486, mail jo.doe7@mail.example.com, host 10.20.30.40, born 1980-02-29, call +1 (017) 555-7713."
    df = spark.createDataFrame([(11, text), (12, "again 4539578763621486"), (13, "order 1234567890123456 on 2021-02-30"), *ODD], SCHEMA)
    rows = pseudonymize(df, key_table(spark, "key")).collect()
    new = {r.doc_id: r for r in rows}
    card = re.search(r"\d{16}", new[11].text)[0]
    assert card != "4539578763621486" and luhn(card) and card in new[12].text
    assert new[11].n_pseudonyms == 5
    for old in ("jo.doe7", "10.20.30.40", "1980-02-29", "555-7713"):
        assert old not in new[11].text
    assert re.search(r"born \d{4}-\d\d-\d\d, call \+1 \(\d{3}\) \d{3}-\d{4}\.$", new[11].text)
    assert new[13].text == "order 1234567890123456 on 2021-02-30"
    assert Counter(r.text for r in rows if r.doc_id not in (11, 12, 13)) == Counter(t for _, t in ODD)
    other = pseudonymize(df, key_table(spark, "another key")).where("doc_id = 12").first().text
    assert other != new[12].text


def restored(value, key, kind):
    """Undo the permutation of a value's characters, as its holder can who knows the key."""
    cut = len(value) // 2
    # Each turn swaps the halves, so after an even number they have their first lengths.
    a, b = value[:cut], value[cut:]
    for turn in range(ROUNDS, 0, -1):
        noise = hashlib.sha512(f"{key}|{kind}|{turn}|{a}".encode()).hexdigest()
        back = ""
        for i, c in enumerate(b):
            step = int(noise[i % 64 * 2 : i % 64 * 2 + 2], 16)
            first, size = (48, 10) if c.isdigit() else (97, 26) if c.islower() else (65, 26)
            back += chr(first + (ord(c) - first - step) % size) if c.isalnum() else c
        a, b = back, a
    return a + b


def test_the_key_gives_the_original_back_and_stands_in_no_plan(spark):
    # Invented numbers.
    texts = ["+4791234567", "+1 (017) 555-7713", "555-123-4567", "3782 822463 10005", "+35812345678"]
    df = spark.createDataFrame([(t, "mine", "too") for t in texts], "text string, _hits string, _new string")
    keys = key_table(spark, "a key made up for this test")
    out = pseudonymize(df, keys)
    new = [r.text for r in out.collect()]
    assert out.columns == ["_hits", "_new", "text", "n_pseudonyms"] or set(out.columns) == {*df.columns, "n_pseudonyms"}
    assert new[0].startswith("+47") and new[1].startswith("+1 (") and new[4].startswith("+358")
    assert all(a != b and re.sub("[0-9]", "0", a) == re.sub("[0-9]", "0", b) for a, b in zip(texts, new))
    assert luhn(re.sub("[^0-9]", "", new[3]))
    for text, pseudonym, code in ((texts[0], new[0], 3), (texts[2], new[2], 0), (texts[4], new[4], 4)):
        assert restored(pseudonym[code:], "a key made up for this test", "phone") == text[code:]
    assert "made up for this" not in out._jdf.queryExecution().toString()
    assert session_keys(spark).first() == session_keys(spark).first() and len(session_keys(spark).first().key) == 64


def test_other_languages_pass_the_quality_rules(spark):
    texts = [
        ("no", "Skipet forlot havna tidlig om morgenen, men kom tilbake før kvelden med hele mannskapet ombord og full last."),
        ("ru", "Корабль вышел из гавани рано утром, но вернулся до вечера со всей командой на борту и полным грузом рыбы."),
        (None, "Statek opuścił port wcześnie rano, ale wrócił przed wieczorem z całą załogą na pokładzie oraz pełnym ładunkiem."),
        ("en", "ship harbour morning evening crew board cargo fish water wind mast sail deck rope anchor"),
    ]
    df = spark.createDataFrame(texts, "lang string, text string")
    failed = {r.lang: r.failed_rules for r in apply_rules(df).collect()}
    assert failed == {"no": [], "ru": [], None: [], "en": ["stop_words_ratio"]}


def test_names_vary_in_short_lines(spark):
    line = "Posted on the board of the port by {} today"
    names = ["Anna", "Bo", "Carl", "Dora", "Eva"]
    df = spark.createDataFrame([(i, f"text {n.lower()} of its own\n{line.format(n)}") for i, n in enumerate(names)], SCHEMA)
    assert ["Posted" in r.text for r in drop_recurring_lines(df).orderBy("doc_id").collect()] == [True] + [False] * 4


def test_url_slices_are_dealt_apart(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id int, url string")
    plan = judge_urls(pages, spark.createDataFrame([("com/", "allow")], "rule string, verdict string"))._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(domain#\d+, slice#\d+", plan)


def test_url_rules_like_brute_force(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("example.com/en/a", "allow"), ("www.example.com/en/", "allow"), ("net/x/", "block")]
    urls = [
        "http://example.com/en/b", "https://m.example.com/en/abc?q=1", "http://WWW.Example.com/en/x#y", "http://com", "http://com/",
        "http://notexample.com/en/", "ftp://a.net/x/y", "http://a.net/xy", "no scheme", "", None, "http://a.net/x/y", "http:///p", "http://" + "a." * 500 + "com/z",
    ]

    def brute(url):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fit = [(len(r), r, v) for r, v in rules for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        return (host, path, *(max(fit)[1:] if fit else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    out = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in out] == [brute(u) for u in urls]


@pytest.mark.parametrize("extra", [[], [(900, None, None), (901, None, "a b c")]])
def test_mix_meets_targets(spark, extra):
    docs = [(i, "abc"[i % 3], "w " * (5 + i * 7 % 40)) for i in range(600)] + extra
    df = spark.createDataFrame(docs, "doc_id int, source string, text string")
    rows = mix(df, (3, 1, 2), 1.5).collect()
    assert len(rows) == len(docs)
    total = sum(r.size for r in rows)
    by = {s: [r for r in rows if r.source == s] for s in {r.source for r in rows}}
    for part in by.values():
        assert abs(sum(r.taken for r in part) - part[0].target) <= max(0.02 * part[0].target, 3)
        assert all(r.taken <= 2 * r.size for r in part)
    assert sum(p[0].target for p in by.values()) == pytest.approx(1.5 * total)
    assert Counter(rows) == Counter(mix(df, (3, 1, 2), 1.5).collect())


def test_mix_targets_like_brute_force(spark):
    # One source holds most words, others are too small for their weight, and one has none.
    words = {"B": 900, "a": 40, "b": 3000, "c": 7, "é": 0, None: 250}
    docs = [(i, s, "w " * size) for s, n in words.items() for i, size in enumerate([n // 7] * 6 + [n - n // 7 * 6])]
    got = mix(spark.createDataFrame(docs, "doc_id int, source string, text string"), (3, 1, 2), 1.5).collect()

    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(words)}
    target, left, free = {}, 1.5 * sum(words.values()), set(words)
    while over := {s for s in free if left * weight[s] / sum(weight[t] for t in free) >= 2 * words[s]}:
        target |= {s: 2 * words[s] for s in over}
        left, free = left - sum(2 * words[s] for s in over), free - over
    target |= {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
    assert {r.source: r.target for r in got} == pytest.approx(target)
    for s in words:
        # The source is met as nearly as whole copies of its documents allow.
        assert abs(sum(r.taken for r in got if r.source == s) - target[s]) <= max(r.size for r in got if r.source == s) / 2 + 1


def test_mix_of_nothing(spark):
    assert mix(spark.createDataFrame([], "doc_id int, source string, text string"), (1,), 1.0).isEmpty()
