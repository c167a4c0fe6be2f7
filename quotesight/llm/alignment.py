"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes, so their tokens are compared by where they
end. A dictionary from end to token number holds the first tokenizer's ends;
the second's ends found in it are common, and in ascending order they cut both
lists of ids into groups. Inside a group no two ends meet, so its tokens overlap
in one chain of links, one fewer than it has tokens.

Many texts are aligned at once, one after another in a single stretch of bytes:
the dictionary is then an array with a slot for every byte.

How many documents hold a pair of ids is known only after all are read. Tasks
therefore write each slice of texts with a list of its distinct pairs; only
these lists are joined with the corpus-wide counts, so a pair that every text
holds moves once a slice, not once a text.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesight.llm.encoding import TextEncoder, byte_alphabet, read_tokenizer
from quotesight.llm.frames import annotate, column, slices, stored

#: Text aligned at once, in bytes; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000


def token_bytes(kind: str, content: bytes) -> list[bytes]:
    """The bytes that each id stands for, by id; those of control tokens are their names."""
    if kind == "model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.vocab_size())]
        return [bytes([int(piece[3:5], 16)]) if byte else piece.replace("▁", " ").encode() for piece, byte in pieces]
    config = json.loads(content)
    if (config.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError("only byte-level .json tokenizers keep every byte of a text")
    alphabet, special = byte_alphabet(), {t["id"]: t["content"] for t in config.get("added_tokens") or []}
    words = {i: bytes(alphabet[c] for c in word) for word, i in config["model"]["vocab"].items() if i not in special}
    words |= {i: name.encode() for i, name in special.items()}
    return [words.get(i, b"") for i in range(max(words) + 1)]


@dataclass
class Aligned:
    """Tokens of some texts, one text after another.

    ``first`` and ``second`` hold all ids, ``first_counts`` and
    ``second_counts`` the ids of each text, ``first_cuts`` and ``second_cuts``
    the number of ids up to the end of each group, and ``links`` the places in
    both id lists of each overlapping pair. ``groups`` and ``n_links`` count
    them by text.
    """

    first: np.ndarray
    second: np.ndarray
    first_counts: np.ndarray
    second_counts: np.ndarray
    first_cuts: np.ndarray
    second_cuts: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    groups: np.ndarray
    n_links: np.ndarray


class Aligner:
    """Aligns texts as two tokenizers cut them; each is (kind, content) of its file."""

    def __init__(self, first: tuple[str, bytes], second: tuple[str, bytes]):
        self.encoders = [TextEncoder(*first, plain=True), TextEncoder(*second, plain=True)]
        #: A sentence-piece model puts a space before every text; the other kind gets one.
        self.spaced = [first[0] == "model", second[0] == "model"]
        self.bytes = [pa.array(token_bytes(*first), pa.binary()), pa.array(token_bytes(*second), pa.binary())]
        self.lengths = [pc.binary_length(words).to_numpy().astype(np.int64) for words in self.bytes]

    def align(self, strings: pa.Array) -> Aligned:
        """Texts whose tokens don't give back the text after a space, and null and empty ones, have no tokens."""
        strings = strings.fill_null("")
        filled = pc.if_else(pc.equal(strings, ""), "", pc.binary_join_element_wise("", strings, " "))
        sizes = pc.binary_length(filled).to_numpy(zero_copy_only=False).astype(np.int64)
        ids, counts = zip(*(e.encode(strings if own else filled) for e, own in zip(self.encoders, self.spaced, strict=True)), strict=True)
        texts = filled.cast(pa.binary()).to_pylist()
        whole, wrong = np.frombuffer(b"".join(texts), np.uint8), np.zeros(len(strings), dtype=bool)
        for words, lengths, found, held in zip(self.bytes, self.lengths, ids, counts, strict=True):
            joined = words.take(pa.array(found))
            content = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[: lengths[found].sum()]
            if not np.array_equal(content, whole):
                parts = iter(joined.to_pylist())
                wrong |= np.array([b"".join(itertools.islice(parts, int(n))) != own for n, own in zip(held, texts, strict=True)], dtype=bool)
        if wrong.any():
            return self.align(pc.if_else(pa.array(wrong), "", strings))
        return self._groups(ids, counts, sizes)

    def _groups(self, ids: tuple, counts: tuple, sizes: np.ndarray) -> Aligned:
        ends = [np.cumsum(lengths[found]) for lengths, found in zip(self.lengths, ids, strict=True)]
        borders = np.cumsum(sizes)
        number = np.zeros(int(sizes.sum()) + 1, dtype=np.int32)
        number[ends[0]] = np.arange(1, len(ends[0]) + 1)
        met = number[ends[1]]
        second_cuts = np.flatnonzero(met) + 1
        first_cuts = met[second_cuts - 1].astype(np.int64)
        common = ends[1][second_cuts - 1]
        # Every end of either list closes one link: the tokens that cover the byte before it.
        closes = number > 0
        opens = np.zeros(len(number), dtype=bool)
        opens[ends[1]] = True
        places = np.flatnonzero(closes | opens)
        links = tuple(np.cumsum(own[places]) - own[places] for own in (closes, opens))
        per_text = lambda cuts: np.diff(np.searchsorted(cuts, borders, side="right"), prepend=0)
        return Aligned(*ids, *counts, first_cuts, second_cuts, links, per_text(common), per_text(places))


def _written(found: Aligned, names: pa.Array, size: int) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; an empty string without tokens.

    ``names`` has every id below ``size`` followed by a comma, then by a bar, then by a semicolon.
    """
    tokens = np.zeros(len(found.first) + len(found.second), dtype=np.int64)
    for ids, cuts, others, mark in (
        (found.first, found.first_cuts, np.append(0, found.second_cuts[:-1]), size), (found.second, found.second_cuts, found.first_cuts, 2 * size),
    ):
        own = np.diff(cuts, prepend=0)
        named = ids.astype(np.int64)
        named[cuts - 1] += mark
        tokens[np.arange(len(ids)) + np.repeat(others[: len(own)], own)] = named
    joined = names.take(pa.array(tokens))
    content = memoryview(joined.buffers()[2] or b"")
    ends = np.append(0, np.cumsum(pc.binary_length(joined).to_numpy().astype(np.int64)))
    borders = np.append(0, np.cumsum(found.first_counts + found.second_counts))
    return [hashlib.sha256(content[ends[a] : ends[b] - 1]).hexdigest() if b > a else "" for a, b in zip(borders, borders[1:], strict=False)]


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), values)


def token_groups(docs: DataFrame, first: str, second: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the ids that two tokenizers give each text, and where groups of them end together.

    ``first_ids`` and ``second_ids`` are the ids; the numbers in ``first_ends``
    and ``second_ends``, one per group, say how many of them lie before its end.
    ``first`` and ``second`` are paths of tokenizer files on the driver. Null and
    empty texts, and texts that a tokenizer doesn't give back byte by byte, have
    empty lists. Repeated rows are aligned each by itself.
    """
    files = read_tokenizer(first), read_tokenizer(second)

    def start():
        aligner = Aligner(*files)

        def compute(batch: pa.RecordBatch) -> list:
            found = aligner.align(column(batch, text))
            sides = [(found.first, found.first_counts, found.first_cuts), (found.second, found.second_counts, found.second_cuts)]
            ids = [_lists(pa.array(i.astype(np.int32)), n) for i, n, _ in sides]
            ends = [_lists(pa.array((cuts - np.repeat(np.cumsum(n) - n, found.groups)).astype(np.int32)), found.groups) for _, n, cuts in sides]
            return ids + ends

        return compute

    names = ["first_ids", "second_ids", "first_ends", "second_ends"]
    return annotate(docs, start, [T.StructField(name, T.ArrayType(T.IntegerType())) for name in names], keep)


_TEXT = "key: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, links: array<struct<pair: int, times: int>>"
_SLICE = f"slice long, pairs array<struct<a: int, b: int, held: long>>, texts array<struct<{_TEXT}>>"


def _aligned_slices(docs: DataFrame, files: tuple, key: str, text: str) -> DataFrame:
    """One row per slice of texts: its distinct pairs of ids, with the number of texts that hold each, and its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        size = max(len(words) for words in aligner.bytes)
        names = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)])
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            strings = column(batch, text).fill_null("")
            for a, b in slices(strings, SLICE_BYTES):
                found = aligner.align(strings.slice(a, b - a))
                left, right = found.first[found.links[0]].astype(np.int64), found.second[found.links[1]].astype(np.int64)
                coded = pa.array(left << 32 | right).dictionary_encode()
                pairs, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
                order = np.argsort(pairs)
                place = np.empty(len(order), dtype=np.int64)
                place[order] = np.arange(len(order))
                owners = np.repeat(np.arange(b - a), found.n_links)
                held, times = np.unique(owners * max(1, len(pairs)) + place[codes], return_counts=True)
                owners, held = np.divmod(held, max(1, len(pairs)))
                links = pa.StructArray.from_arrays([pa.array(held.astype(np.int32)), pa.array(times.astype(np.int32))], ["pair", "times"])
                texts = pa.StructArray.from_arrays(
                    [
                        column(batch, key).slice(a, b - a), pa.array(found.first_counts.astype(np.int64)), pa.array(found.second_counts.astype(np.int64)),
                        pa.array(found.groups), pa.array(found.n_links), pa.array(_written(found, names, size)),
                        _lists(links, np.bincount(owners, minlength=b - a)),
                    ],
                    ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
                )
                pairs = pairs[order]
                distinct = pa.StructArray.from_arrays(
                    [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(np.bincount(held, minlength=len(pairs)).astype(np.int64))],
                    ["a", "b", "held"],
                )
                yield pa.RecordBatch.from_arrays([pa.array([number]), _lists(distinct, np.array([len(pairs)])), _lists(texts, np.array([b - a]))], names=["slice", "pairs", "texts"])
                number += 1

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(run, _SLICE)


def align_tokenizers(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How two tokenizers' tokens line up in each text, and how usual those links are in all texts.

    One row per input row: ``key`` (a whole number), ``n_a`` and ``n_b`` tokens,
    ``n_groups`` that end together, ``n_links`` pairs of overlapping tokens,
    ``groups_sha256`` (digest of ``a1,a2|b1;a3|b2,b3``, the ids of each group),
    ``n_best`` and ``count_sum``. A pair of ids counts as often as there are rows
    whose text holds it linked: ``count_sum`` adds these counts over all links,
    ``n_best`` counts the links no other of the same first id surpasses.

    Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have no tokens: zeros and an empty digest. Repeated rows count each by
    itself, and null keys are kept.
    """
    aligned = stored(_aligned_slices(docs, (read_tokenizer(first), read_tokenizer(second)), key, text), "aligned_slices")
    asked = aligned.select("slice", F.inline("pairs"))
    counts = asked.groupBy("a", "b").agg(F.sum("held").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    answers = asked.join(counts, ["a", "b"]).groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("a", "b", "count", "best"))).alias("pairs"))
    # Pairs are numbered by their place in the sorted list, which is the order of ``answers`` too.
    total = "aggregate(t.links, 0L, (sum, l) -> sum + l.times * {})"
    texts = aligned.select("slice", "texts").join(answers, "slice", "left").select(
        F.inline(F.expr(f"""transform(texts, t -> named_struct(
            'key', t.key, 'n_a', t.n_a, 'n_b', t.n_b, 'n_groups', t.n_groups, 'n_links', t.n_links, 'groups_sha256', t.groups_sha256,
            'n_best', {total.format("if(pairs[l.pair].best, 1L, 0L)")}, 'count_sum', {total.format("pairs[l.pair].count")}))"""))
    )
    return texts.withColumnRenamed("key", key)
