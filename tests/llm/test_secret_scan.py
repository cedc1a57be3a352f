import re

import pytest

from sealedger.llm.secret_scan import BASE_RULES, RULES, SecretRule, find_secrets, trigram_query

# All credentials here are made up for the tests.
TEXTS = [
    "token=secret=abcdef token : abcdef",
    "secret=token : abcdef",
    "TOKEN='abcdefg and PassWord: \"hunter-2.2\"",
    "\U0001f600é api_key: \"a.b/c=d-\" AKIA" + "A" * 16 + " x" + "0a" * 12,
    "apikey" + " " * 50_000 + "=12345678",
    "a" * 100_000,
    "secret" * 10_000,
    "passwd=12345 passwd=123456\ntoken=abcdef",
    "AKIA" + "B" * 15 + " AKIAAKIA" + "C" * 12,
    None,
    "",
    "",
]


def plain(text, rules):
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.mark.parametrize("rules", [RULES, BASE_RULES[2:], BASE_RULES[:1]])
def test_spans_like_a_plain_search(spark, rules):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, secrets string")
    rows = find_secrets(df, rules).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.secrets] for r in rows] == [plain(t, rules) for t in TEXTS]
    assert find_secrets(df.limit(0), rules).isEmpty()


def test_named_tokens(spark):
    tokens = {
        "github": "ghp_" + "a1B2" * 9,
        "slack": "xoxb-" + "12ab" * 4,
        "google": "AIza" + "aB3_-" * 7,
        "stripe": "sk_live_" + "aB12" * 5,
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "jwt": "eyJ" + "a1" * 8 + ".eyJ" + "b2" * 9 + ".c3_-",
    }
    df = spark.createDataFrame([(kind, f"see {token} here") for kind, token in tokens.items()], "kind string, text string")
    for row in find_secrets(df).collect():
        assert (row.kind, 4, 4 + len(tokens[row.kind])) in [tuple(s) for s in row.secrets]


def test_trigram_queries():
    assert trigram_query("(?i)ab(cd|x?)ef") == [{"abc", "bcd", "cde", "def"}, {"abe", "bef"}, {"abx", "bxe", "xef"}]
    assert trigram_query("[0-9]+abc+d") == [{"abc"}]
    assert trigram_query("abc|[a-z]{9}") == []
    assert trigram_query("abc|ab*c") == []


def test_rules_need_different_kinds(spark):
    with pytest.raises(ValueError):
        find_secrets(spark.createDataFrame([("a",)], "text string"), [SecretRule("x", "abc"), SecretRule("x", "abd")])
