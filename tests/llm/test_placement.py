"""Shards and source mixes."""

from collections import defaultdict

from corpus_pipeline import run
from tablekeep.llm import mixing, sharding


def test_shards_are_near_equal(docs, texts, no_docs):
    got = sharding.assign_shards(docs, 4).collect()
    assert len(got) == len(texts)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        assert r.size == len(texts[r.doc_id].encode()) + 16
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(s - sum(sizes.values()) / 4) <= max(r.size for r in got) for s in sizes.values())
    assert sharding.assign_shards(no_docs, 4).count() == 0


def test_one_text_may_fill_several_shards(spark):
    copies = spark.range(3000).selectExpr("id as doc_id", "'the same text' as text")
    rows = defaultdict(int)
    for r in sharding.assign_shards(copies, 6).collect():
        rows[r.shard] += 1
    assert sorted(rows.values()) == [500] * 6


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(mixing.cycled_weights(sizes)).collect()}
    assert got["a"] == 30 and abs(got["b"] - 970 * 2 / 3) < 1e-6 and abs(got[None] - 970 / 3) < 1e-6


def test_mix_comes_near_its_targets(spark, no_docs):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', int(id % 40)) as text", "nullif(chr(int(97 + id % 3)), 'c') as source")
    rows, plan = mixing.mix_plan(docs)
    taken, target = defaultdict(int), {}
    for r in mixing.with_copies(rows, plan).collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert len(taken) == 3 and all(abs(taken[s] - target[s]) <= 40 for s in taken)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(no_docs).count() == 0


def test_mixed_documents_keep_their_values(docs):
    given = {tuple(r) for r in docs.collect()}
    assert {tuple(r) for r in mixing.mixed_documents(docs).collect()} <= given


def test_pipeline_runs_through(spark, docs, out_dir):
    docs.write.parquet(out_dir + "/documents.parquet")
    got = run(spark, out_dir)
    assert got.count() > 0 and got.filter("not round_trip").count() == 0
