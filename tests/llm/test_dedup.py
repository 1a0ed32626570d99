"""Equal, similar and partly repeated documents against brute force."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F
from tablekeep.llm import exact_dedup, repeats, similar


def grouped(texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", t)].append(i)
    return groups


def test_equal_texts(docs, texts):
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in grouped(texts).items() for i in ids}
    assert set(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == want


def test_colliding_hashes_do_not_join_texts(docs, texts):
    got = exact_dedup.duplicate_groups(docs, content_hash=lambda t: F.length(t).cast("string")).collect()
    assert {(r.doc_id, r.keep_id) for r in got} == {(i, min(ids)) for ids in grouped(texts).values() for i in ids}


def test_first_copies_keep_their_columns(docs, texts):
    kept = exact_dedup.first_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(ids) for ids in grouped(texts).values()}


def components(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {(i, len(s), root[i], links[i]) for i, s in sets.items()}


def test_similar_documents(docs, texts):
    for size, percent in ((3, 90), (5, 80)):
        assert set(map(tuple, similar.similar_components(docs, size, percent).collect())) == components(texts, size, percent)


def test_links_are_counted_across_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(similar, "SETS_AT_ONCE", 7)
    monkeypatch.setattr(similar, "COLUMNS_AT_ONCE", 50)
    assert set(map(tuple, similar.similar_components(docs, 3, 90).collect())) == components(texts, 3, 90)


def test_one_of_each_group(docs, texts):
    kept = similar.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {root for _, _, root, _ in components(texts, 5, 80)}


def test_repeated_passages(docs, texts):
    first, want = {}, set()
    for i, t in sorted(texts.items()):
        data = t.encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                covered[at:at + 50] = b"\1" * 50
        want.add((i, len(data), sum(covered), len(re.findall(b"\1+", covered)), bytes(b for b, c in zip(data, covered) if not c)))
    assert {(*r[:4], bytes(r.kept)) for r in repeats.without_repeats(docs).collect()} == want


def test_empty_table(no_docs):
    assert exact_dedup.duplicate_groups(no_docs).count() == 0
    assert similar.similar_components(no_docs).count() == 0
    assert repeats.without_repeats(no_docs).count() == 0
