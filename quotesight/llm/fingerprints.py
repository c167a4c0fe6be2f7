"""Fingerprints of documents that add up from their paragraphs.

Every paragraph (line) is hashed to a wide vector, and a document's fingerprint
is the sum of its paragraphs' vectors. So their order doesn't matter, and a
paragraph that is added or deleted changes a fingerprint without the rest of the
text being read again. The vector has two parts:

* eight numbers from the paragraph's SHA-256, summed modulo 2^32, which tell
  different texts apart;
* 128 small numbers, summed modulo 2^16, to which each pair of neighbouring words
  adds 1 or -1 as its hash says. Texts with many pairs in common have similar
  sums, so two fingerprints tell how alike their texts are.

Everything is a DataFrame operation on built-in functions. Sums are made while a
task reads its texts; only fingerprints are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers that tell texts apart, of 32 bits, and numbers that tell how alike they are, of 16 bits.
EXACT, ALIKE = 8, 128
#: A fingerprint is an array of whole numbers of 64 bits; so many of them hold the exact part.
EXACT_WORDS = EXACT // 2

# Lanes of a packed number: the even ones, the odd ones moved into their place, and room for a borrow.
_LANES = {32: 0x00000000FFFFFFFF, 16: 0x0000FFFF0000FFFF}
_BORROW = {32: 0x0000000100000000, 16: 0x0001000000010000}


def _exact_numbers(paragraph: Column) -> list[Column]:
    digest = F.sha2(paragraph, 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(EXACT)]


def _packed(lanes: list[Column], bits: int) -> Column:
    """Numbers side by side in 64 bits, the first lowest."""
    low = [lane.bitwiseAND(F.lit((1 << bits) - 1)) for lane in lanes]
    return reduce(Column.bitwiseOR, [F.shiftleft(lane, i * bits) for i, lane in enumerate(low)])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text_hash``, ``n_chars`` and ``lanes`` (the fingerprint) of every document.

    ``text_hash`` is ``xxhash64`` of the text, to join on where a key has several
    texts. Rows that repeat both key and text give one row. A null text is the
    empty one, which is one empty paragraph; null keys are kept.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(key).alias("_key"), whole.alias("_text"))
    parts = docs.select("_key", F.xxhash64("_text").alias("_hash"), F.length("_text").alias("_chars"), F.posexplode(F.split("_text", "\n", -1)).alias("_part", "_paragraph"))
    words = F.split("_paragraph", " ", -1)
    pairs = F.arrays_zip(words.alias("left"), F.slice(words, 2, F.size(words)).alias("right"))
    rows = parts.select("_key", "_hash", "_chars", "_part", "_paragraph", F.posexplode(pairs).alias("_at", "_words"))
    rows = rows.select("*", F.xxhash64("_words.*").alias("_pair"))
    first = F.col("_at") == 0
    # Two bits of a hash are counted at once, 32 places apart.
    half = F.lit(0x0000000100000001)
    bits = [F.shiftrightunsigned(source, i).bitwiseAND(half) for source in (F.col("_pair"), F.col("_second")) for i in range(32)]
    summed = rows.withColumn("_second", F.xxhash64("_pair")).groupBy("_key", "_hash", "_chars").agg(
        F.sum(F.when(first & (F.col("_part") == 0), 1).otherwise(0)).alias("_rows"), F.count("*").alias("_pairs"),
        *[F.sum(F.when(first, number).otherwise(0)).alias(f"_exact{i}") for i, number in enumerate(_exact_numbers(F.col("_paragraph")))],
        *[F.sum(bit).alias(f"_bits{i}") for i, bit in enumerate(bits)],
    )
    # Each repeated row has added the same.
    once = lambda name: F.expr(f"{name} div _rows")
    exact = [_packed([once(f"_exact{i}"), once(f"_exact{i + 1}")], 32) for i in range(0, EXACT, 2)]
    balance = lambda count: 2 * count - once("_pairs")
    both = [[once(f"_low{i}"), once(f"_high{i}")] for i in range(ALIKE // 2)]
    summed = summed.select("*", *[c for i in range(ALIKE // 2) for c in (F.expr(f"_bits{i} & 4294967295").alias(f"_low{i}"), F.shiftright(f"_bits{i}", 32).alias(f"_high{i}"))])
    alike = [_packed([balance(c) for c in both[i] + both[i + 1]], 16) for i in range(0, ALIKE // 2, 2)]
    return summed.select(F.col("_key").alias(key), F.col("_hash").alias("text_hash"), F.col("_chars").cast("long").alias("n_chars"), F.array(*exact, *alike).alias("lanes"))


def written(lanes: Column) -> Column:
    """A fingerprint as text of hexadecimal digits."""
    return F.concat(*[F.lpad(F.hex(F.get(lanes, i)), 16, "0") for i in range(EXACT_WORDS + ALIKE // 4)])


def _lane_wise(a: Column, b: Column, sign: int) -> Column:
    def word(bits: int):
        mask, borrow = F.lit(_LANES[bits]), F.lit(_BORROW[bits] if sign < 0 else 0)
        some = lambda x, y: (x.bitwiseAND(mask) + borrow + sign * y.bitwiseAND(mask)).bitwiseAND(mask)
        return lambda x, y: some(x, y).bitwiseOR(F.shiftleft(some(F.shiftrightunsigned(x, bits), F.shiftrightunsigned(y, bits)), bits))

    parts = lambda lanes: (F.slice(lanes, 1, EXACT_WORDS), F.slice(lanes, EXACT_WORDS + 1, ALIKE // 4))
    return F.concat(*[F.zip_with(x, y, word(bits)) for x, y, bits in zip(parts(a), parts(b), (32, 16), strict=True)])


def with_paragraphs(lanes: Column, added: Column) -> Column:
    """The fingerprint after the paragraphs with the fingerprint ``added`` are put in, anywhere."""
    return _lane_wise(lanes, added, 1)


def without_paragraphs(lanes: Column, deleted: Column) -> Column:
    """The fingerprint after the paragraphs with the fingerprint ``deleted`` are taken out."""
    return _lane_wise(lanes, deleted, -1)


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1.

    This estimates the share of word pairs that both have, of all in either,
    within about 0.1; equal fingerprints give exactly 1.
    """
    lane = lambda word, i: F.shiftright(F.shiftleft(word, 48 - 16 * i), 48)
    product = lambda x, y: F.aggregate(
        F.zip_with(F.slice(x, EXACT_WORDS + 1, ALIKE // 4), F.slice(y, EXACT_WORDS + 1, ALIKE // 4), lambda v, w: sum(lane(v, i) * lane(w, i) for i in range(4))),
        F.lit(0).cast("long"), lambda total, v: total + v,
    )
    shared = F.try_divide(2.0 * product(a, b), product(a, a) + product(b, b))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(0.0)))))
