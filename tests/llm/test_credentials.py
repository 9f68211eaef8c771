import hashlib
import random
import re
import string
import time

from pyspark.sql import functions as F

from dockyard.llm import credentials as cr

# All credentials below are made up for the test.
KEY = "AKIA" + "ABCDEFGH12345678"
TOKEN = "wJalrXUtnFEMI0K7MDENG1bPxRfiCYEXAMPLEKEY"


def plain_base(text):
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text, re.I | re.A):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    for place, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(k, s, e) for s, _, k, e in sorted(found)]


def spans(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in cr.credentials(docs, **options).collect()}
    assert len(got) == len(texts)
    return [got[i] for i in range(len(texts))]


def test_certain_kinds_equal_brute_force(spark):
    rng = random.Random(1)
    parts = ["token", "Secret", "API_KEY", "apikey", ":", "=", " ", '"', "'", "abcdef", "xy", KEY, "AKIA", "AKIAAKIA1", "0123456789abcdef", "é", "😀", "\n", "=="]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(500)] + [None, "", "secret=token=abcdefgh"]
    for text, found in zip(texts, spans(spark, texts)):
        assert [s for s in found if s[0] in cr.BASE] == plain_base(text or ""), repr(text)


def test_weak_parts_need_what_completes_them(spark):
    url, login = "https://db.example.com/x", "user=alice"
    far = " word" * 100
    texts = [TOKEN, url, login, f"{KEY} {TOKEN}", f"{KEY}{far} {TOKEN}", f"{url} {login} {TOKEN}", f"{url} {TOKEN}", f"{login}{far} {url} {login} secret: abcdef"]
    kinds = [[s[0] for s in found] for found in spans(spark, texts)]
    assert kinds == [[], [], [], ["access", "random"], ["access"], ["endpoint", "login", "random"], [], ["endpoint", "login", "assign"]]


def test_bare_tokens_of_many_forms(spark):
    rng = random.Random(5)
    url, login = "https://db.example.com/x", "user=alice"
    base64, for_urls = string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_"
    tokens = ["".join(rng.choices(a, k=n)) + pad for a in (base64, for_urls) for n in (24, 32, 43, 64, 86) for pad in ("", "=", "==")]
    plain = ["how-to-make-the-best-pizza-2023", "internationalization", "com/2023/10/15/some/long/article", "AbstractUserAccountProvider"]
    found = spans(spark, [f"{url} {login} {t} end" for t in tokens + plain] + tokens)
    at = len(f"{url} {login} ")
    for t, got in zip(tokens, found):
        assert got == [("endpoint", 0, len(url)), ("login", len(url) + 1, at - 1), ("random", at, at + len(t))], t
    assert not any(found[len(tokens) :])


def test_user_and_password_inside_an_address(spark):
    texts = ["postgres://admin:S3cretPw@db/prod", "see redis://bob:p@ss@cache:6379/0 now", "http://example.com:8080/a@b", "https://x.org/?to=a:b@c", "mailto:bob@example.com"]
    found = [[(k, t[s:e]) for k, s, e in got] for t, got in zip(texts, spans(spark, texts))]
    assert found[0] == [("endpoint", texts[0]), ("url_user", "admin"), ("url_password", "S3cretPw")]
    assert found[1] == [("endpoint", "redis://bob:p@ss@cache:6379/0"), ("url_user", "bob"), ("url_password", "p@ss")]
    assert found[2:] == [[], [], []]


def test_many_parts_repeated_ids_and_native_plan(spark):
    text = f"{TOKEN} " * 3000 + KEY
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x")], "doc_id long, text string")
    found = cr.credentials(docs)
    assert sorted(len(r.found) for r in found.collect()) == [0, 9, 9]
    assert "Python" not in found._jdf.queryExecution().toString()
    assert cr.credentials(docs.limit(0)).count() == 0


def test_digest_columns_equal_brute_force(spark, tmp_path):
    texts = [f"{KEY} {TOKEN} password = hunter22", "0123456789abcdef" * 2 + " token:abcdef", "nothing", None, f"{TOKEN}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in cr.document_credentials(spark, str(tmp_path)).collect():
        base = plain_base(texts[r.doc_id] or "")
        listed = [f"{k}:{s}:{e}" for k, s, e in base]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in base) for k in cr.BASE)
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))
        assert ("random" in r.spans) == (r.doc_id == 0)


def test_linking_equals_all_pairs(spark):
    rng = random.Random(9)
    parts = ["https://db.example.com/x", "redis://bob:s3cr3tpw@host/1", "user=alice", KEY, TOKEN, "token=abcdefg", "word", "some more words here"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(200)]
    role = {k: (r, alone) for k, r, alone, _ in cr.KINDS}
    everything = spans(spark, [t + " " + f"https://a.example user=alice {TOKEN}" for t in texts], scope=10**6)
    for text, whole, found in zip(texts, everything, spans(spark, texts, scope=40)):
        known = [s for s in whole if s[2] <= len(text)]

        def near(span, wanted):
            return role[span[0]][0] == wanted or any(role[k][0] == wanted and (0 <= span[1] - e <= 40 or 0 <= s - span[2] <= 40 or s < span[2] and span[1] < e) for k, s, e in known)

        assert found == [s for s in known if role[s[0]][1] or near(s, "identifier") and near(s, "secret")], text


def test_long_texts_without_blanks_take_linear_time(spark):
    begin = time.time()
    texts = spark.range(3).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("a:1;"), F.lit(250_000)), F.element_at(F.array(F.lit(""), F.lit("@"), F.lit("://u:p@")), F.col("id").cast("int") + 1)).alias("text"))
    assert cr.credentials(texts).count() == 3
    assert time.time() - begin < 60
