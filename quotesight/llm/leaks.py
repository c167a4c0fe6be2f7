"""Benchmark passages that leaked into documents.

Windows as long as a benchmark item are laid where a document shares a run of
five words with the item. Each window gets a 64-bit SimHash of its words, and is
compared with the items its document shares a run with. Two
fingerprints within ``RADIUS`` bits agree in at least one of ``RADIUS + 1``
blocks, so an equi-join on blocks finds every such pair of window and item;
their weighted five-word shingles are then compared exactly.

Everything is a DataFrame operation. Words and runs are produced and looked up
in one pass over the documents, without a shuffle of their texts; only the few
windows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesight.llm.frames import stored

RUN = 5
#: Of windows that are just similar enough, fewer than one in a thousand differ in more bits.
RADIUS = 21
SIMILARITY = 0.8
#: Runs of benchmark words sent to every executor at most (about 100 MB); beyond, Spark chooses the join.
BROADCAST_RUNS = 2_000_000


def words(text: str) -> Column:
    """Lower-cased words of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words_: str, at: str) -> Column:
    """Hash of the run of words that starts at a place."""
    return F.expr(f"xxhash64({', '.join(f'{words_}[{at} + {i}]' for i in range(RUN))})")


def _exploded(frame: DataFrame) -> DataFrame:
    """One row per run of five words: its place ``at`` and hash ``run``."""
    places = frame.where(F.size("words") >= RUN).withColumn("at", F.explode(F.expr(f"sequence(0, size(words) - {RUN})")))
    return places.withColumn("run", _runs("words", "at"))


def _simhash(word: Column) -> list[Column]:
    """Per bit, how many more words have it set than not."""
    return [F.sum(F.when(F.shiftright(word, i).bitwiseAND(F.lit(1)) == 1, 1).otherwise(-1)).alias(f"_bit{i}") for i in range(64)]


def _fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``size`` and SimHash ``print`` of rows with an array ``words``."""
    bits = windows.select(*keys, "size", F.explode("words").alias("word")).groupBy(*keys, "size").agg(*_simhash(F.xxhash64("word")))
    whole = " | ".join(f"shiftleft(cast(_bit{i} > 0 as bigint), {i})" for i in range(64))
    return bits.select(*keys, "size", F.expr(whole).alias("print"))


def _blocks(prints: DataFrame) -> DataFrame:
    """One row per block of a fingerprint."""
    edges = [round(64 * i / (RADIUS + 1)) for i in range(RADIUS + 2)]
    parts = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    return prints.select("*", F.inline(F.array(*parts)))


def _shingles(frame: DataFrame, keys: list[str]) -> DataFrame:
    """How often each run occurs in the words of a row."""
    return _exploded(frame).groupBy(*keys, "run").agg(F.count("*").alias("times"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Documents that hold a benchmark item: ``key``, ``item``, ``similarity`` and ``word``.

    ``similarity`` is that of the document's best window: the weights of common
    five-word shingles over those of all, a shingle's weight being how often it
    occurs. ``word`` is the number of that window's first word. Null and empty
    texts, and items or documents of fewer than five words, take no part. Items
    with the same text are each reported. Repeated rows with one key count as
    one document.
    """
    items = stored(
        benchmark.select(F.col(item).alias("_item"), words(text).alias("words")).withColumn("size", F.size("words"))
        .where(F.col("size") >= RUN).dropDuplicates(["_item", "words"]).withColumn("_text", F.xxhash64("words")),
        "benchmark_items",
    )
    kinds = items.dropDuplicates(["_text"]).select("_text", "words", "size")
    anchors = stored(_exploded(kinds).select("run", F.col("at").alias("_before"), "size", "_text").distinct(), "benchmark_runs")
    if anchors.count() <= BROADCAST_RUNS:
        anchors = F.broadcast(anchors)

    shared = _exploded(docs.select(F.col(key).alias("_doc"), words(text).alias("words"))).join(anchors, "run")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("_before"), F.size("words") - F.col("size")))
    place = ["_doc", "start", "size"]
    aligned = stored(
        shared.withColumn("start", start).select(*place, "_text", F.expr("slice(words, start + 1, size)").alias("words")).dropDuplicates([*place, "_text"]),
        "benchmark_windows",
    )
    windows = aligned.dropDuplicates(place).withColumn("held", F.size("words"))
    # A similar item has a run in common with the document, so no other is compared.
    met = aligned.select("_doc", "_text").distinct()
    near = (
        _blocks(_fingerprints(windows, ["_doc", "start"])).join(met, "_doc")
        .join(_blocks(_fingerprints(kinds, ["_text"])).withColumnRenamed("print", "_print"), ["_text", "size", "block", "bits"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("_print"))) <= RADIUS).select(*place, "_text").distinct()
    )
    common = (
        near.join(_shingles(windows, [*place, "held"]), place)
        .join(_shingles(kinds, ["_text"]).withColumnRenamed("times", "_times"), ["_text", "run"])
        .groupBy(*place, "held", "_text").agg(F.sum(F.least("times", "_times")).alias("common"))
    )
    # A document shorter than the item is a window with fewer words.
    every = F.col("held") + F.col("size") - 2 * (RUN - 1) - F.col("common")
    scored = common.withColumn("similarity", F.col("common") / every).where(F.col("similarity") >= similarity)
    best = scored.groupBy("_doc", "_text").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    return best.join(items.select("_item", "_text"), "_text").select(
        F.col("_doc").alias(key), F.col("_item").alias(item), F.col("best.similarity").alias("similarity"), (-F.col("best.col2")).alias("word")
    )
