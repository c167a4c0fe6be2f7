"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Exact copies are grouped first and go on as one text. Every weighted shingle
of a text starts a Poisson process whose rate is its weight; the signature
keeps, for each component, the shingle that arrives first. A shingle's process
ends as soon as its next arrival is later than every component's first one, so
long texts cost little more than one arrival a shingle. Two signatures agree in
a component with the probability Jaccard similarity of the shingles.

Texts that agree in a band of components meet in a bucket. In small buckets all
pairs are compared. In a large one every text is compared with a few leaders;
those unlike all of them stay for more new leaders, until none is left.
So the number of comparisons follows the number of texts, not the square of a
group's size. Each comparison is exact, on the weighted sets of shingles.

Two texts that follow leaders may be near copies of each other though their
leaders are not. Jaccard distance is a metric, so one of them is then at most
twice the allowed distance from the other's leader. Once the classes are known,
texts are compared a second time, only with leaders of other classes that have
followers, and where they are that close, with the followers too: no link
between classes is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesight.llm.frames import column, slices, stored

SHINGLE = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares a band with probability 1 - (1 - 0.8^5)^24 = 0.9999.
BANDS, BAND_ROWS = 24, 5
#: Buckets of at most so many texts are compared pair by pair.
SMALL_BUCKET = 8
#: Leaders of a larger bucket in the first turn.
LEADERS = 8
#: Texts of one bucket that are compared with the same copy of others, about.
SHARE = 2000
#: Texts that are held in memory while others are compared with them, about.
BUNDLE = 200
SLICE_BYTES = 500_000

_U = np.uint64
_PRIME, _GOLDEN = _U(0x100000001B3), _U(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, _U), np.cumprod(np.full(max(0, count - 1), base, _U))])[:count]


class Shingler:
    """Hashes of the shingles of many texts at once."""

    def __init__(self):
        letters = np.zeros(256, dtype=bool)
        letters[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = True
        self.letters, self.codes = letters, _mix(np.arange(1, 257, dtype=_U) * _GOLDEN)
        self.powers = self.inverses = np.zeros(0, _U)

    def words(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and the number of words of each text.

        A word's hash is a polynomial in its bytes: the difference of two
        running sums, divided by the power its first byte starts with.
        """
        joined = np.frombuffer(b" " + b" ".join(strings) + b" ", np.uint8)
        if len(joined) > len(self.powers):
            self.powers = _powers(_PRIME, len(joined) * 5 // 4)
            self.inverses = _powers(_U(pow(int(_PRIME), -1, 1 << 64)), len(joined) * 5 // 4)
        inside = self.letters[joined]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begins, ends = edges[::2], edges[1::2]
        sums = np.cumsum(np.where(inside, self.codes[joined] * self.powers[: len(joined)], _U(0)), dtype=_U)
        hashes = _mix((sums[ends - 1] - sums[begins - 1]) * self.inverses[begins])
        borders = np.cumsum([1, *(len(s) + 1 for s in strings)])
        return hashes, np.diff(np.searchsorted(begins, borders))

    def shingles(self, strings: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shingle hashes, the text each belongs to, and a hash of all words of each text.

        A text with fewer words than ``size`` is one shingle; one without
        words, such as a row of dashes, is the shingle of its bytes.
        """
        words, counts = self.words(strings)
        steps = _powers(_GOLDEN | _U(1), max(size, int(counts.max(initial=0))))
        ends = np.cumsum(counts)
        place = np.arange(len(words)) - np.repeat(ends - counts, counts)
        whole = np.add.reduceat(np.append(words * steps[place], _U(0)), np.minimum(ends - counts, len(words))) if len(counts) else np.zeros(0, _U)
        whole = _mix(whole + counts.astype(_U))
        for i in np.flatnonzero(counts == 0):
            whole[i] = int.from_bytes(hashlib.blake2b(strings[i], digest_size=8).digest(), "little")
        texts = np.repeat(np.arange(len(counts)), counts)
        full = place + size <= np.repeat(counts, counts)
        at = np.flatnonzero(full)
        runs = np.zeros(len(at), _U)
        for i in range(size):
            runs += words[at + i] * steps[i]
        short = np.flatnonzero(counts < size)
        owners = np.concatenate([texts[at], short])
        order = np.argsort(owners, kind="stable")
        return np.concatenate([_mix(runs), whole[short]])[order], owners[order], whole


def signatures(shingles: np.ndarray, weights: np.ndarray, texts: np.ndarray, count: int, size: int) -> np.ndarray:
    """ProbMinHash signatures: for each text and component the shingle that arrives first.

    All shingles of all texts draw their next arrival together; those that can
    no longer be first in any component drop out.
    """
    first = np.full(count * size, np.inf)
    owner = np.zeros(count * size, _U)
    state, time, active = shingles.copy(), np.zeros(len(shingles)), np.arange(len(shingles))
    while len(active):
        state = _mix(state + _GOLDEN)
        chance = (state >> _U(11)).astype(np.float64) * 2.0**-53
        time = time - np.log1p(-chance) / weights[active]
        own = texts[active]
        slot = own * size + (_mix(state ^ _PRIME) % _U(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        earliest = np.flatnonzero(first[slot] == time)
        owner[slot[earliest]] = shingles[active[earliest]]
        components = first.reshape(count, size)
        latest = components.max(axis=1)[own] if len(own) > count else components[own].max(axis=1)
        going = time < latest
        active, state, time = active[going], state[going], time[going]
    return owner.reshape(count, size)


def _occurrences(texts: np.ndarray, hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """A number for every occurrence of a shingle, sorted by text.

    The sets of these numbers have as much in common as the texts have shingles
    in common, each counted as often as it occurs in both.
    """
    owners, number = np.repeat(texts.astype(_U) << _U(32), times), np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    again, hashes = number > 0, np.repeat(hashes, times)
    hashes[again] = _mix(hashes[again] + number[again].astype(_U) * _GOLDEN) >> _U(32)
    return np.sort(owners | hashes) & _U(0xFFFFFFFF)


def sketch(docs: DataFrame, key: str, text: str, weighted: bool = True) -> DataFrame:
    """``id``, ``copy`` (hash of all words), ``bands`` and ``shingles`` (32-bit numbers) of texts that aren't empty."""
    schema = "id long, copy long, bands array<long>, shingles array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        with np.errstate(over="ignore"):
            for batch in batches:
                strings = column(batch, text)
                for a, b in slices(strings, SLICE_BYTES):
                    lowered = [s.lower().encode("utf-8", "surrogatepass") for s in strings.slice(a, b - a).to_pylist()]
                    hashes, texts, whole = shingler.shingles(lowered, SHINGLE)
                    distinct, times = np.unique(texts.astype(_U) << _U(32) | hashes >> _U(32), return_counts=True)
                    texts, hashes = (distinct >> _U(32)).astype(np.int64), distinct & _U(0xFFFFFFFF)
                    weights = times.astype(float) if weighted else np.ones(len(times))
                    found = signatures(_mix(hashes), weights, texts, len(lowered), BANDS * BAND_ROWS)
                    rows = found.reshape(-1, BANDS, BAND_ROWS) * _powers(_PRIME, BAND_ROWS)
                    bands = _mix(rows.sum(axis=2, dtype=_U) + np.arange(BANDS, dtype=_U) * _GOLDEN)
                    if weighted:
                        hashes = _occurrences(texts, hashes, times)
                    ends = np.cumsum(np.bincount(texts, times if weighted else None, len(lowered)))
                    yield pa.RecordBatch.from_arrays([
                        column(batch, key).slice(a, b - a), pa.array(whole.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(lowered) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(hashes.astype(np.uint32).view(np.int32))),
                    ], names=["id", "copy", "bands", "shingles"])

    some = docs.select(F.col(key).cast("long").alias(key), text).where(F.length(text) > 0)
    return some.mapInArrow(run, schema)


def _priority(name: str) -> Column:
    return F.struct(F.xxhash64(name).alias("order"), F.col(name).alias("id"))


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingles have at least this Jaccard similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    return pairs.join(right, "b").join(left, "a").where(_alike(F.col("_a"), F.col("_b"), similarity)).select("a", "b")


def _alike(a: Column, b: Column, similarity: float) -> Column:
    # common / (a + b - common) >= similarity
    return F.size(F.array_intersect(a, b)) * (1 + similarity) >= similarity * (F.size(a) + F.size(b)) - 1e-9


def _shingle_rows(frame: DataFrame, sets: DataFrame, member: bool) -> DataFrame:
    """Rows of one side of a comparison: texts of ``frame`` dealt to the shares and bundles of their bucket."""
    dealt, every = lambda parts: F.pmod(F.xxhash64("id", F.lit(1)), parts), lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    share, bundle = (dealt("shares"), every(F.col("bundles"))) if member else (every(F.col("shares")), dealt("bundles"))
    return frame.join(sets, "id").select("bucket", share.alias("share"), bundle.alias("bundle"), F.lit(member).alias("member"), "id", "class", (F.lit(0.0) if member else F.col("within")).alias("within"), "shingles")


def _compare(members: DataFrame, others: DataFrame, sets: DataFrame, nearest: bool) -> DataFrame:
    """Compare the texts ``members`` of each bucket with the ``others`` there.

    Both have ``bucket``, ``id``, ``class``, ``shares`` and ``bundles``: a task
    holds one bundle of others while one share of the members passes by. Others
    also have ``within``, the distance up to which they count.
    Returned are ``bucket``, ``id``, ``other`` and ``distance`` of every such pair
    of two classes. If ``nearest``, each member has one row
    per bundle instead, with its nearest such other (null if all are farther) and
    whether it ``leads``, being one of the others itself. Others that one member
    is close to are then linked by rows without a bucket.
    """
    key = ["bucket", "share", "bundle"]
    rows = _shingle_rows(others, sets, False).unionByName(_shingle_rows(members, sets, True))
    rows = rows.repartition(*key).sortWithinPartitions(*key, "member")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, ready, linked = None, [], None, set()
        for batch in batches:
            found = []
            groups = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            member, ids, classes, within = (batch.column(i).to_pylist() for i in (3, 4, 5, 6))
            ends, shingles = batch.column(7).offsets.to_numpy(), batch.column(7).values.to_numpy().view(np.uint32)
            for i, group in enumerate(groups):
                own = shingles[ends[i] : ends[i + 1]]
                if group != here:
                    here, held, ready = group, [], None
                if not member[i]:
                    # Copied: the batch must not be kept for one of its rows.
                    held.append((ids[i], classes[i], own.copy(), within[i]))
                    continue
                if ready is None:
                    sizes = np.array([len(h[2]) for h in held], dtype=np.int64)
                    every = np.concatenate([h[2] for h in held]) if held else np.zeros(0, np.uint32)
                    order = np.argsort(every, kind="stable")
                    named = [np.array([h[j] for h in held], t) for j, t in ((0, np.int64), (1, np.int64), (3, float))]
                    ready = *named, sizes, every[order], np.repeat(np.arange(len(held)), sizes)[order]
                names, kinds, limits, sizes, every, owners = ready
                low, high = np.searchsorted(every, own), np.searchsorted(every, own, side="right")
                hits = high - low
                at = np.arange(hits.sum()) + np.repeat(low - np.cumsum(hits) + hits, hits)
                common = np.bincount(owners[at], minlength=len(names))
                apart = 1 - common / (len(own) + sizes - common)
                near = np.flatnonzero((apart <= limits) & (kinds != classes[i]))
                if not nearest:
                    found += [(group[0], ids[i], int(names[j]), float(apart[j]), False) for j in near]
                    continue
                best = int(near[np.argmin(apart[near])]) if len(near) else None
                found.append((group[0], ids[i], *((None, None) if best is None else (int(names[best]), float(apart[best]))), bool((names == ids[i]).any())))
                for pair in zip(names[near[:-1]].tolist(), names[near[1:]].tolist(), strict=True):
                    if pair not in linked:
                        linked.add(pair)
                        found.append((None, *pair, 0.0, False))
            if len(linked) > 1_000_000:
                linked.clear()
            columns = zip(*found, strict=True) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["bucket", "id", "other", "distance", "leads"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()]
    return rows.mapInArrow(run, "bucket long, id long, other long, distance double, leads boolean")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``class`` (its smallest id) of all ids that the pairs ``links`` connect, except the smallest ids.

    Each turn links every id's larger neighbours to its smallest one, then its
    smaller neighbours, until every id is linked to its class alone.
    """
    edges = stored(links.toDF("a", "b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").union(least.select("u", F.col("m").alias("v"))).distinct()
        edges, before = stored(small, "links"), state
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("class"))


def _classes(texts: DataFrame, similarity: float) -> DataFrame:
    """``id`` and ``class`` of the texts that are near copies of others."""
    members = texts.select("id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    rest = stored(members.join(sizes, "band"), "bucket_members")
    met = rest.select("id").distinct()
    sets = stored(texts.select("id", "shingles").join(met, "id", "left_semi"), "bucket_texts")
    small = rest.where(F.col("size") <= SMALL_BUCKET).groupBy("band").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    pairs = small.select("ids", F.posexplode("ids").alias("place", "a")).select("a", F.explode(F.expr("slice(ids, place + 2, size(ids))")).alias("b"))
    links, count, turns = _similar(pairs.distinct(), sets, similarity), LEADERS, []
    # The largest distance of near copies, with room for rounding.
    reach = 1 - similarity + 1e-9
    rest = rest.where(F.col("size") > SMALL_BUCKET).select(F.col("band").alias("bucket"), "id", "size")
    while not rest.isEmpty():
        texts = rest.select(
            F.xxhash64("bucket", F.lit(count)).alias("bucket"), "id", F.col("id").alias("class"), "size",
            (F.floor(F.col("size") / SHARE) + 1).alias("shares"), (F.floor(F.least(F.lit(count), F.col("size")) / BUNDLE) + 1).alias("bundles"),
        )
        leaders = texts.groupBy("bucket", "shares", "bundles", F.pmod(F.xxhash64("id"), F.lit(count)).alias("part")).agg(F.min(_priority("id")).alias("leader"))
        leaders = leaders.select("bucket", "leader.id", F.col("leader.id").alias("class"), "shares", "bundles", F.lit(reach).alias("within"))
        turns.append(stored(_compare(texts, leaders, sets, nearest=True), "followers"))
        settled = turns[-1].where("bucket is not null").groupBy("bucket", "id").agg(F.max(F.expr("leads or other is not null")).alias("settled"))
        rest = settled.where("not settled").select("bucket", "id", F.count("*").over(Window.partitionBy("bucket")).alias("size"))
        count *= 4
    if not turns:
        return components(links)
    met = reduce(DataFrame.union, turns)
    follows = met.where("other is not null")
    classes = stored(components(links.union(follows.select("id", "other"))), "classes")
    more = stored(_border_links(met.where("bucket is not null"), classes, sets, reach), "border_links")
    return classes if more.isEmpty() else components(classes.select("id", "class").union(more))


def _dealt(members: DataFrame, others: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a comparison, without buckets of a single class, with the shares and bundles of each bucket."""
    counted = [side.groupBy("bucket").agg(F.count("*").alias(name), F.min("class").alias(f"{name}_low"), F.max("class").alias(f"{name}_high")) for side, name in ((members, "_m"), (others, "_o"))]
    sizes = counted[0].join(counted[1], "bucket").where("least(_m_low, _o_low) != greatest(_m_high, _o_high)")
    sizes = sizes.select("bucket", (F.floor(F.col("_m") / SHARE) + 1).alias("shares"), (F.floor(F.col("_o") / BUNDLE) + 1).alias("bundles"))
    return members.join(sizes, "bucket"), others.join(sizes, "bucket")


def _border_links(met: DataFrame, classes: DataFrame, sets: DataFrame, reach: float) -> DataFrame:
    """Near copies of two classes that no leader is near to both of.

    ``met`` has the texts ``id`` of every bucket and turn, and the leader
    (``other``) that each follows at which ``distance``.
    """
    def classed(frame: DataFrame) -> DataFrame:
        # The smallest id of a class has no row in ``classes``.
        return frame.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))

    follows = met.where("other is not null")
    # A near copy of a follower is at most so much farther from the leader than the follower is.
    widest = follows.groupBy(F.col("other").alias("id")).agg((F.max("distance") + reach).alias("within"))
    leaders = classed(follows.select("bucket", F.col("other").alias("id")).distinct().join(widest, "id"))
    close = _compare(*_dealt(classed(met.select("bucket", "id").distinct()), leaders), sets, nearest=False)
    close = stored(close.select(F.col("other").alias("bucket"), "id").distinct(), "close_texts")
    followers = follows.select(F.col("other").alias("bucket"), "id").distinct().join(close.select("bucket").distinct(), "bucket", "left_semi")
    links = _compare(*_dealt(classed(followers), classed(close).withColumn("within", F.lit(reach))), sets, nearest=False)
    return links.select("id", "other").distinct()


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, weighted: bool = True) -> DataFrame:
    """One row per document: ``key``, ``class_id`` (smallest key of its near copies) and ``copies`` (exact copies, itself included).

    Two texts are near copies if the Jaccard similarity of their five-word
    shingles is at least ``similarity``; letters' case and everything between
    words is ignored. Shingles weigh as often as they occur, or all the same
    unless ``weighted``. Keys are whole numbers; rows with a null key are
    returned as classes of their own, as are null and empty texts, which copy
    nothing. Rows with the same key are one document.
    """
    sketches = stored(sketch(docs, key, text, weighted), "sketches")
    groups = stored(sketches.where("id is not null").groupBy("copy").agg(F.min("id").alias("first"), F.countDistinct("id").alias("copies")), "copies")
    texts = sketches.join(groups, (sketches["copy"] == groups["copy"]) & (sketches["id"] == groups["first"]), "left_semi").dropDuplicates(["id"])
    classes = _classes(texts, similarity).withColumnRenamed("id", "first")
    named = groups.join(classes, "first", "left").select("copy", "copies", F.coalesce("class", "first").alias("class_id"))
    grouped = sketches.select("id", "copy").dropDuplicates(["id"]).join(named, "copy").select("id", "class_id", "copies")
    ids = docs.select(F.col(key).cast("long").alias("id"))
    return ids.join(grouped, "id", "left").select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"))
