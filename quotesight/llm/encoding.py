"""Token ids of whole text columns, as the tokenizer's own library gives them.

A tokenizer file is read once on the driver and travels to the tasks with the
code, so executors need no copy of it. Texts go through three exact paths:

* byte-level BPE files with the common word-splitting rule: a cut before a
  single space that stands between two non-space characters never changes the
  result, so a batch is split there, each distinct piece is encoded once, and
  the ids are gathered by numpy;
* texts where that rule doesn't hold (runs of white space) or that use
  characters newer than the oldest Unicode tables: the library itself;
* every other tokenizer file: the library itself.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotesight.llm.frames import slices

#: The word-splitting rule that ByteLevel applies with use_regex.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE = r"\s\x0b\x1c-\x1f\x{85}\pZ"
#: White space on both sides of a space, or a character outside Latin and common punctuation.
_IRREGULAR = rf"[{_SPACE}] ([{_SPACE}]|$)|[^\x00-\x{{24f}}\x{{2010}}-\x{{2027}}\x{{20ac}}]"
_OWN = rf"^([{_SPACE}]|$)"
#: Text encoded at once. Every task of an executor holds several times as much while it encodes.
SLICE_BYTES = 1_000_000


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Kind (``json`` or ``model``) and content of a tokenizer file on the driver."""
    kind = os.path.splitext(path)[1].lstrip(".")
    if kind not in ("json", "model"):
        raise ValueError(f"not a .json or .model tokenizer: {path}")
    with open(path, "rb") as file:
        return kind, file.read()


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks(config: dict) -> dict[bytes, int] | None:
    """Byte strings by id if ids follow the merge order; None for any other kind of file."""
    model, split = config["model"], config.get("pre_tokenizer") or {}
    plain = not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    added = config.get("added_tokens") or []
    if model.get("type") != "BPE" or not plain or config.get("normalizer") or config.get("truncation") or config.get("padding"):
        return None
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return None
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
        return None
    vocabulary, alphabet, special = model["vocab"], byte_alphabet(), {t["content"] for t in added}
    merged = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model["merges"]]
    if merged != sorted(set(merged)) or not all(c in vocabulary for c in alphabet):
        return None
    return {bytes(alphabet[c] for c in word): i for word, i in vocabulary.items() if word not in special}


class TextEncoder:
    """Encodes Arrow string arrays with one tokenizer file.

    The strings of special tokens inside a text become those tokens, as is the
    library's default, or plain text if ``plain``.
    """

    def __init__(self, kind: str, content: bytes, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.kind, self.fast = kind, None
        if kind == "model":
            import sentencepiece

            self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
            return
        # Read before the library loads, so that it reuses the memory this took.
        config = json.loads(content)
        added, ranks = config.get("added_tokens") or [], _ranks(config)
        del config
        self.content, self.plain = content, plain
        if ranks:
            import tiktoken

            self.special = {} if plain else {t["content"]: t["id"] for t in added}
            self.fast = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
            self.after_space = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, dtype=bool)
            self.after_space[[i for word, i in ranks.items() if word.startswith(b" ")]] = True

    @cached_property
    def library(self):
        """The tokenizer's own library, loaded when a text first needs it."""
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.content.decode())
        library.no_truncation()
        library.no_padding()
        library.encode_special_tokens = self.plain
        return library

    def starts(self, text: str) -> np.ndarray:
        """Position in ``text`` where each token starts."""
        if self.kind == "model":
            pieces = self.library.encode(text, return_type="proto").pieces
            leading = np.frombuffer(text.encode() + b" ", dtype=np.uint8) & 0xC0 != 0x80
            return (np.cumsum(leading) - 1)[np.array([p.begin for p in pieces], dtype=np.int64)]
        return np.array([a for a, _ in self.library.encode(text, add_special_tokens=False).offsets], dtype=np.int64)

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text (null: none)."""
        strings = strings.fill_null("")
        parts = [self._encode(strings.slice(a, b - a)) for a, b in slices(strings, SLICE_BYTES)]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _by_library(self, strings: list[str]) -> list[list[int]]:
        if self.kind == "model":
            return self.library.encode(strings, num_threads=1)
        return [e.ids for e in self.library.encode_batch_fast(strings, add_special_tokens=False)]

    def _encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        odd = np.ones(len(strings), dtype=bool)
        if self.fast:
            odd = pc.match_substring_regex(strings, _IRREGULAR).to_numpy(zero_copy_only=False)
        if not odd.any():
            return self._encode_regular(strings)
        rows = self._by_library(strings.filter(pa.array(odd)).to_pylist())
        lengths = np.zeros(len(strings), dtype=np.int64)
        lengths[odd] = [len(r) for r in rows]
        flat = np.fromiter((i for r in rows for i in r), dtype=np.uint32)
        if odd.all():
            return flat, lengths
        regular, lengths[~odd] = self._encode_regular(strings.filter(pa.array(~odd)))
        ids, from_library = np.empty(lengths.sum(), dtype=np.uint32), np.repeat(odd, lengths)
        ids[from_library], ids[~from_library] = flat, regular
        return ids, lengths

    def _encode_regular(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = pc.split_pattern(strings, " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        words = parts.flatten()
        offsets -= offsets[0]
        coded = words.dictionary_encode()
        codes, distinct = coded.indices.to_numpy().copy(), coded.dictionary
        firsts = words.take(pa.array(offsets[:-1])).dictionary_encode()
        codes[offsets[:-1]] = firsts.indices.to_numpy() + len(distinct)
        ids, counts = self._encode_words(distinct)
        rows = [self.fast.encode(w, allowed_special="all") for w in firsts.dictionary.to_pylist()]
        counts = np.concatenate([counts, np.array([len(r) for r in rows], dtype=np.int32)])
        ids = np.concatenate([ids, np.fromiter((i for r in rows for i in r), dtype=np.uint32)])
        per_word = counts[codes]
        ends = np.cumsum(per_word)
        begins = np.concatenate([[0], np.cumsum(counts)[:-1]])
        shift = (begins[codes] - ends + per_word).astype(np.int32)
        where = np.repeat(shift, per_word)
        where += np.arange(len(where), dtype=np.int32)
        totals = np.concatenate([[0], ends])[offsets]
        return ids[where], np.diff(totals)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word with a space before it.

        The words are encoded as one text. A word holds no space itself, so
        its ids run from one token that starts with a space to the next.
        """
        alone = pc.match_substring_regex(words, _OWN)
        for token in self.special:
            alone = pc.or_(alone, pc.match_substring(words, token))
        alone = alone.to_numpy(zero_copy_only=False)
        together = words.filter(pa.array(~alone))
        counts = np.zeros(len(words), dtype=np.int32)
        ids = np.zeros(0, dtype=np.uint32)
        if len(together):
            text = " " + pc.binary_join(pa.ListArray.from_arrays([0, len(together)], together), " ")[0].as_py()
            ids = np.asarray(self.fast.encode_to_numpy(text, disallowed_special=()), dtype=np.uint32)
            begins = np.flatnonzero(self.after_space[ids])
            counts[~alone] = np.diff(np.append(begins, len(ids)))
        if not alone.any():
            return ids, counts
        rows = [self.fast.encode(" " + w, allowed_special="all") for w in words.filter(pa.array(alone)).to_pylist()]
        counts[alone] = [len(r) for r in rows]
        out, from_rows = np.empty(counts.sum(), dtype=np.uint32), np.repeat(alone, counts)
        out[from_rows], out[~from_rows] = np.fromiter((i for r in rows for i in r), dtype=np.uint32), ids
        return out, counts
