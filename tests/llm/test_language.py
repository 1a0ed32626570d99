"""SimHash, spelling variants and source divergence against brute force."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash
from tablekeep.llm import divergence, simhash, spelling


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def connected(links, ids):
    root = {i: i for i in ids}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    return root


def fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0d]+", lower(text))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))


def test_near_copies(docs, texts, no_docs):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    root = connected([(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4], prints)
    want = {(i, f"{p:016x}", root[i]) for i, p in prints.items()}
    assert {tuple(r) for r in simhash.near_copies(docs).collect()} == want
    assert simhash.near_copies(no_docs).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    text = " ".join(map(str, range(100)))
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == fingerprint(text)


def test_links_between_close_fingerprints(spark):
    # chains, groups around one fingerprint and single ones, made up for the test
    bits = random.Random(3)
    flipped = lambda p, n: p ^ sum(1 << b for b in bits.sample(range(64), n))
    prints = {bits.getrandbits(64) for _ in range(150)}
    for p in list(prints)[:12]:
        for _ in range(15):
            prints.add(q := flipped(p, bits.randint(1, 4)))
            prints.add(flipped(q, bits.randint(3, 5)))
    signed = {p - 2**64 if p >= 2**63 else p for p in prints}
    want = connected([(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 4], signed)
    table = spark.createDataFrame([(p, 1 + p % 3) for p in signed], "fp long, copies long")
    for segments in (2, 3, 5):
        got = {r.node: r.root for r in simhash.linked_fingerprints(table, 4, segments).collect()}
        assert {p: got.get(p, p) for p in signed} == want


def variants(counts):
    near = defaultdict(set)
    for w in counts:
        holes = {(i, w[:i] + w[i + 1:]) for i in range(len(w))}
        near[w] |= {h for _, h in holes if h in counts}
        for h in near[w]:
            near[h].add(w)
    for a, b in combinations(counts, 2):
        if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1:
            near[a].add(b)
            near[b].add(a)
    form = {w: min(near[w], key=lambda o: (-counts[o], o)) if near[w] else None for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants(spark, monkeypatch):
    letters = random.Random(7)
    words = {"".join(letters.choices("abé", k=letters.randint(1, 9))) for _ in range(500)}
    words |= {"x" * n for n in (90, 91, 300, 301, 5000, 5001)} | {"y" + "x" * 299, "x" * 299 + "y", "x" * 149 + "y" + "x" * 150}
    counts = {w: letters.choice([1, 1, 2, 4, 9, 40]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.variant_groups(table).collect()} == variants(counts)
    monkeypatch.setattr(spelling, "DEPTH", 5)  # words that go on below the tries
    assert {tuple(r) for r in spelling.variant_groups(table).collect()} == variants(counts)


def test_word_counts(docs, texts, no_docs, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 3)
    want = Counter(w for t in texts.values() for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == want
    assert {r.word for r in spelling.frequent_words(docs).collect()} == {w for w, n in want.items() if len(w) > 4 and n > 2}
    assert spelling.variant_groups(spelling.frequent_words(no_docs)).count() == 0


def divergences(rows, least):
    terms = lambda text: re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    docs, counts, groups = Counter(), defaultdict(Counter), set()
    for lang, source, text in rows:
        groups.add((lang, source))
        docs.update((lang, t) for t in set(terms(text)))
        counts[lang, source].update(terms(text))
        counts[lang].update(terms(text))
    kept = defaultdict(set)
    for (lang, term), n in docs.items():
        if n >= least:
            kept[lang].add(term)
    want = set()
    for lang, source in groups:
        v = kept[lang]
        share = lambda c, t: 1 + 1_000_000_000 * (c[t] + 5) // (sum(c[x] for x in v) + 5 * len(v))
        own = {t: share(counts[lang, source], t) for t in v}
        pairs = [(-sum(abs(own[t] - share(counts[lang, s], t)) for t in v), s.encode()) for g, s in groups if g == lang and s != source]
        more = [(share(counts[lang], t) - own[t], t.encode()) for t in v if counts[lang, source][t] and own[t] > share(counts[lang], t)]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(more)[:50])):
            want |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return want


def test_source_divergence(spark, docs, no_docs, monkeypatch):
    rows = [(r.lang or "", r.source or "", r.text) for r in docs.collect()]
    assert {tuple(r) for r in divergence.source_divergence(docs, 3).collect()} == divergences(rows, 3)
    assert divergence.source_divergence(no_docs).count() == 0
    # Terms in many different chunks, some of them twice in one, and a language without kept terms.
    words = random.Random(11)
    made = [(words.choice(["en", "en", "é", None]), words.choice("abc"), " ".join(
        words.choice(["Lamp{}", "{}lamp-lamp", "({})", "stone.{}", "Ä{}ß", "🙂{}"]).format(words.choice([*"123456789", "", "rare", "x"])) for _ in range(6)))
        for _ in range(120)] + [("zz", "a", "one"), ("zz", "b", None), ("zz", "c", "two")]
    monkeypatch.setattr(divergence, "WORDS_AT_ONCE", 40)
    monkeypatch.setattr(divergence, "CELLS_AT_ONCE", 5)
    got = divergence.source_divergence(spark.createDataFrame(made, "lang string, source string, text string").repartition(4), 12)
    assert {tuple(r) for r in got.collect()} == divergences([(a or "", s, t) for a, s, t in made], 12)


def test_near_copies_broadcast_no_table(spark, docs):
    """No table that grows with the documents passes through the driver's memory."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        assert simhash.near_copies(docs).count() == docs.count()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
