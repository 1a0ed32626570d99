"""Masking, exposure counts and pseudonyms against plain Python. All addresses,
numbers and keys here are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest
from comparing import rows
from pyspark.sql import functions as F
from tablekeep.functions.redact import PRIVATE_PATTERNS, mask_private
from tablekeep.plans import privacy


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def search(text):
    """The text with everything masked, and what was found per kind."""
    found = {}
    for kind, pattern in PRIVATE_PATTERNS.items():
        if kind == "CARD":
            pattern = "(?<![A-Za-z0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![A-Za-z0-9])"
        at, out, found[kind] = 0, "", []
        while m := re.compile(pattern, re.A).search(text, at):
            if kind == "CARD" and not luhn(m[0]):
                out, at = out + text[at:m.start() + 1], m.start() + 1
                continue
            found[kind].append(m[0])
            out, at = out + text[at:m.start()] + f"[{kind}]", m.end()
        text = out + text[at:]
    return text, found


CASES = {
    "to a.b@x.example.com, +1 (499) 555-0100.": "to [EMAIL], [PHONE].",
    "4111 1111 1111 1111 or 4111-1111-1111-1111": "[CARD] or [CARD]",
    "4111 1111 1111 1112 and 4111111111111111, 4111111111111112": "4111 1111 1111 1112 and [CARD], 4111111111111112",
    "1234 4111 1111 1111 1111 5678": "1234 [CARD] 5678",
    "x4111111111111111 41111111111111111111": "x4111111111111111 41111111111111111111",
    "10.0.0.7 and 10.0.0.256, 1.2.3.4.5, v1.2.3.4": "[IP] and 10.0.0.256, [IP].5, v1.2.3.4",
    "0123456789abcdefABCDEF0123456789 0123456789abcdefABCDEF012345678": "[KEY] 0123456789abcdefABCDEF012345678",
    "": "", None: None, "nothing here": "nothing here",
}


def test_worked_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "text string").select("text", mask_private("text").alias("masked"))
    assert dict(map(tuple, df.collect())) == CASES


def test_random_texts_and_a_second_pass(spark):
    chance = random.Random(1)
    parts = ["4111", "1111", "5500", "0004", "10", "255", "256", ".", ".", " ", "-", "+", "@", "a", "4111111111111111", "example.com",
             "deadbeef" * 4, "é", "(", ")", "79927398713", "0"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 25))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mask_private("text").alias("masked"))
    df = df.select("*", mask_private("masked").alias("again"))
    for r in df.collect():
        assert r.masked == search(r.text)[0] and r.again == r.masked


def staged(spark, out_dir, documents, conversations, pages):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(out_dir + "/documents.parquet")
    spark.createDataFrame(conversations, "conv_id long, turn long, role string, text string").write.parquet(out_dir + "/conversations.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(out_dir + "/pages.parquet")


def test_release_and_report(spark, out_dir):
    texts = list(CASES)
    documents = [(i, t, "en", "s", 1) for i, t in enumerate(texts)] * 2
    staged(spark, out_dir, documents, [(1, 1, "user", "a@x.example.com A@x.example.com a@x.example.com"), (1, None, None, None)], [])
    want = [("documents", i, None, CASES[t]) for i, t, *_ in documents]
    want += [("conversations", 1, 1, "[EMAIL] [EMAIL] [EMAIL]"), ("conversations", 1, None, None)]
    assert Counter(map(tuple, privacy.masked_text_release(spark, out_dir).collect())) == Counter(want)

    report = {r[:2]: tuple(r[2:]) for r in privacy.personal_data_exposure_report(spark, out_dir).collect()}
    assert len(report) == 15 and report["conversations", "EMAIL"] == (3, 1, 2) and report["pages", "KEY"] == (0, 0, 0)
    for kind in PRIVATE_PATTERNS:
        found = [search(t or "")[1][kind] for t in texts]
        assert report["documents", kind] == (2 * sum(map(len, found)), 2 * sum(map(bool, found)), len({v for f in found for v in f}))


def test_release_is_checked_as_it_is_written(spark, out_dir, monkeypatch):
    """The check needs no pass of its own over the release, and still stops one that is not masked."""
    staged(spark, out_dir, [(i, t, "en", "s", 1) for i, t in enumerate(CASES)], [(1, None, None, None)], [])

    def jobs(name, run):
        spark.sparkContext.setJobGroup(name, name)
        run()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    def write_and_read():
        spark.range(1).write.parquet(out_dir + "/plain")
        spark.read.parquet(out_dir + "/plain")
    assert jobs("release", lambda: privacy.masked_text_release(spark, out_dir, out_dir + "/a")) == jobs("plain", write_and_read)
    monkeypatch.setattr(privacy, "mask_private", lambda text: F.concat(text, F.lit("x")))
    with pytest.raises(RuntimeError, match=f"{len(CASES) - 1} texts"):
        privacy.masked_text_release(spark, out_dir, out_dir + "/b")


def pseudonyms(data):
    numbers, address = defaultdict(dict), re.compile(r"[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}", re.A)
    for name, thread, position, text in sorted(data, key=lambda r: (r[2] is None, r[2] or 0, (r[3] or "").encode())):
        for m in address.finditer(text or ""):
            numbers[name, thread].setdefault(m[0].lower(), len(numbers[name, thread]) + 1)
    mask = lambda name, thread, text: text and address.sub(lambda m: f"[EMAIL_{numbers[name, thread][m[0].lower()]}]", text)
    return sorted(((n, t, p, mask(n, t, x)) for n, t, p, x in data), key=str)


def test_addresses_are_numbered_by_thread(spark, sf001):
    chance = random.Random(2)
    data = [("a", 1, 1, "b@example.com, a@example.com, B@example.com"), ("a", 1, 1, "b@example.com, a@example.com, B@example.com"), ("b", None, None, None)]
    for _ in range(400):
        text = " ".join(chance.choice(["hi", "é", f"{chance.choice('abcdefXY')}@{chance.choice('pq')}.example.org"]) for _ in range(chance.randint(0, 4)))
        data.append((chance.choice("ab"), chance.choice([1, 1, 1, 2, None]), chance.choice([*range(9), None]), text))
    got = privacy.number_addresses(spark.createDataFrame(data, "table_name string, thread_id long, position long, text string").repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == pseudonyms(data)
    out = privacy.thread_pseudonymization(spark, sf001)
    given = spark.read.parquet(f"{sf001}/conversations.parquet").count() + spark.read.parquet(f"{sf001}/intake_rows.parquet").count()
    assert out.count() == given and out.filter("text_masked like '%@example%'").count() == 0


def test_odd_tables_run(spark, odd):
    assert len(rows(privacy.personal_data_exposure_report(spark, odd))) == 15
    assert privacy.masked_text_release(spark, odd).filter("text_masked like '%@example.com%'").count() == 0
