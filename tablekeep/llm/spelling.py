"""Groups spelling variants: words that one inserted, deleted or replaced
character turns into each other, each led to the most frequent form.

Neighbours are found on a trie of all words, held as a distributed edge table
and walked level by level. Every word starts at the node of its own first half
and goes on with at most one edit; a second trie of the reversed words finds the
edits in the first half. Neighbours are looked for from the shorter word, or
from the one with the smaller character, so that no pair is searched twice."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.common import written

RUN = re.compile("[A-Za-zÀ-ÿ]+")
WORDS_AT_ONCE = 300_000  # distinct words that a task counts before it passes them on
DEPTH = 48  # of the tries; below, an edge holds the whole rest of a word
AHEAD, BACK = ">", "<"  # first character of a node's name: which trie it is in


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`word` and `n`, its number of occurrences: runs of letters (a-z and
    U+00C0 to U+00FF) with only A-Z lower-cased. Null texts have none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch
        for batch in batches:
            for t in pc.ascii_lower(batch.column(0)):
                counts.update(RUN.findall(t.as_py() or ""))
                if len(counts) > WORDS_AT_ONCE:
                    yield passed_on()
        yield passed_on()
    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _bit(number: Column) -> Column:
    """One of 64 bits."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64)).cast("int"))


def _ending(size: Column, last: Column) -> Column:
    """The bit for words of this length that end with this character."""
    return _bit(F.xxhash64(size, last))


def _edges(texts: DataFrame) -> DataFrame:
    """The tries as one row per node with at least two words below it: `level`,
    `node` (its path) and `edges`, each with its `symbol`, the number of words
    below, one of those words, and, as 64 bits each, how these words end and
    which characters they go on with.

    Half a word's nodes are enough, since no search starts before them."""
    size = F.length("text")
    first = F.least(F.floor((size - 1) / 2), F.lit(DEPTH))
    symbol = F.when(F.col("level") == DEPTH, F.expr("substring(text, level + 1)")).otherwise(F.expr("substring(text, level + 1, 1)"))
    steps = texts.select("way", "text", F.explode(F.sequence(first.cast("int"), F.least(size, F.lit(DEPTH)).cast("int"))).alias("level"))
    edges = steps.select("level", F.concat("way", F.expr("substring(text, 1, level)")).alias("node"), symbol.alias("symbol"), "text").groupBy(
        "level", "node", "symbol").agg(F.count("*").alias("words"), F.min("text").alias("word"),
                                       F.bit_or(_ending(F.length("text"), F.right("text", F.lit(1)))).alias("endings"),
                                       F.bit_or(_bit(F.ascii(F.expr("substring(text, level + 2, 1)")))).alias("nexts"))
    return edges.groupBy("level", "node").agg(
        F.collect_list(F.struct("symbol", "words", "word", "endings", "nexts")).alias("edges"), F.sum("words").alias("below")).filter("below > 1").drop("below")


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Takes every state (`text`, `place` in it, `node`, `edits`, and after an
    edit the `size` of the word looked for) one level down. Rows with `found`
    are neighbours; the others are the next states."""
    here, symbol = F.expr("substring(text, place + 1, 1)"), F.col("e.symbol")
    size = F.length("text")
    branches = states.join(edges, "node").select("text", "place", "node", "edits", "size", F.explode("edges").alias("e"))

    def move(forward: int, edits: int, length: Column, allowed: Column) -> Column:
        place = F.col("place") + forward
        last = F.when(place < size, F.right("text", F.lit(1))).otherwise(symbol)
        if edits:  # the rest of the word is known, so most edges that lack it can be told at once
            follows = F.expr(f"substring(text, place + {forward + 1}, 1)")
            allowed = allowed & (F.col("e.nexts").bitwiseAND(_bit(F.ascii(follows))) != 0) & (
                F.col("e.endings").bitwiseAND(_ending(length, last)) != 0)
        return F.struct(place.alias("place"), F.lit(edits).alias("edits"), length.cast("int").alias("size"), allowed.alias("allowed"))
    fresh = F.col("edits") == 0
    moves = F.array(move(1, 0, F.lit(0), fresh & (symbol == here)),
                    move(1, 1, F.when(fresh, size).otherwise(F.col("size")), F.when(fresh, (here != "") & (symbol > here)).otherwise(symbol == here)),
                    move(0, 1, size + 1, fresh & (symbol != here)))
    # Where one word is left below an edge, it is compared at once.
    single = F.col("e.words") == 1
    longer = F.length("e.word") - size
    neighbour = single & ((longer == 1) | (longer == 0) & (F.col("e.word") > F.col("text"))) & (
        F.levenshtein(F.col("text"), F.col("e.word"), 1) == 1)
    found = branches.select("text", "node", symbol.alias("symbol"), F.when(neighbour, F.col("e.word")).alias("found"), F.explode(
        F.when(single, F.array(F.struct(F.lit(0).alias("place"), F.lit(0).alias("edits"), F.lit(0).alias("size"), neighbour.alias("allowed"))))
        .otherwise(moves)).alias("m")).filter("m.allowed")
    return found.select("text", "m.place", F.concat("node", "symbol").alias("node"), "m.edits", "m.size", "found")


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs `a`, `b` of distinct words that one edit of one code point turns
    into each other, each pair once. `words` has distinct, non-empty `word`."""
    texts = words.select(F.lit(AHEAD).alias("way"), F.col("word").alias("text")).union(
        words.select(F.lit(BACK), F.reverse("word")))
    texts = written(texts.withColumn("start", F.least(F.floor(F.length("text") / 2), F.lit(DEPTH)).cast("int")), "spelling-words")
    edges = written(_edges(texts), "spelling-edges")
    levels = edges.agg(F.max("level")).first()[0]
    pairs = texts.select(F.col("text").alias("a"), F.col("text").alias("b")).limit(0)
    states = None
    for level in range(0, -1 if levels is None else levels + 1):
        new = texts.filter(F.col("start") == level).select(
            "text", F.lit(level).alias("place"), F.concat("way", F.expr(f"substring(text, 1, {level})")).alias("node"),
            F.lit(0).alias("edits"), F.lit(0).alias("size"))
        states = new if states is None else states.union(new)
        step = written(_step(states, edges.filter(F.col("level") == level).select("node", "edges")), "spelling-states")
        word = lambda c: F.when(F.col("node").startswith(AHEAD), F.col(c)).otherwise(F.reverse(c))
        pairs = pairs.union(step.filter("found is not null").select(word("text"), word("found")))
        states = step.filter("found is null").drop("found")
    return pairs.distinct()


def variant_groups(words: DataFrame) -> DataFrame:
    """Per word (`word`, `n`): `n_near`, how many words are one edit away; its
    `form`, the most frequent of them (ties: the first in code-point order) if at
    least twice as frequent, with `form_n`; and its `root`, where following forms ends.

    Words must be distinct and non-empty; an empty table gives no rows."""
    words = written(words.select("word", "n"), "spelling-counts")
    pairs = written(neighbours(words), "spelling-pairs")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "other")
    counts = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = both.join(counts, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    formed = words.join(best, "word", "left").withColumn("leads", -F.col("best.n") >= 2 * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("leads"), F.col("best.other")).alias("form"),
        F.when(F.col("leads"), -F.col("best.n")).alias("form_n"))
    formed = written(formed, "spelling-forms")

    # Each round follows twice as many forms as the last; frequency doubles with each form, so they end.
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        roots = jumped.select("word", "root")
        if jumped.filter("next is not null").isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def frequent_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The words of all texts that are long and frequent enough to compare."""
    return word_counts(docs).filter((F.length("word") >= least_length) & (F.col("n") >= least_count))
