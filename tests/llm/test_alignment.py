from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from quotesight.llm.alignment import align_tokenizers, token_bytes, token_groups
from quotesight.llm.encoding import read_tokenizer

# Made up: control strings, spaces, a character that stands for a space, and several alphabets.
TEXTS = [None, "", " ", "one", "two  spaces", "</s><|endoftext|> x", "▁x", "é 中文 \U0001f600\n\n end ", "tab\tand\nline", "one"]


@pytest.fixture(scope="module")
def pieces(tokenizer):
    return os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark, prose):
    texts = [*TEXTS, prose(1, 300), prose(2, 80) + "."]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "null key", "y"), (3, "one", "x")], "doc_id long, text string, n_a string")


def _spans(ids, words):
    at = 0
    for i in ids:
        yield at, at + len(words[i]), i
        at += len(words[i])


@pytest.fixture(scope="module")
def expected(docs, tokenizer, pieces):
    """Groups, links and their counts by comparing every pair of tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    left = Tokenizer.from_file(tokenizer)
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=pieces)
    words = [token_bytes(*read_tokenizer(path)) for path in (tokenizer, pieces)]
    rows = []
    for row in docs.collect():
        whole = f" {row['text']}".encode() if row["text"] else b""
        a = left.encode(whole.decode(), add_special_tokens=False).ids if whole else []
        b = right.encode(row["text"]) if whole else []
        if any(b"".join(w[i] for i in ids) != whole for w, ids in zip(words, (a, b), strict=True)):
            a = b = []
        a, b = list(_spans(a, words[0])), list(_spans(b, words[1]))
        links = [(i, j) for s, e, i in a for t, u, j in b if s < u and t < e]
        groups, before = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for _, e, i in side if before < e <= end) for side in (a, b)))
            before = end
        rows.append((row["doc_id"], len(a), len(b), groups, links))
    held = Counter(link for *_, links in rows for link in set(links))
    best = Counter()
    for (a, _), count in held.items():
        best[a] = max(best[a], count)
    return sorted(
        (
            -1 if key is None else key, n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
            sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links),
        )
        for key, n_a, n_b, groups, links in rows
    )


def test_links_and_counts_equal_a_comparison_of_all_tokens(docs, tokenizer, pieces, expected):
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found = align_tokenizers(docs, tokenizer, pieces).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], *[r[n] for n in names]) for r in found) == expected


def test_no_documents(docs, tokenizer, pieces):
    assert align_tokenizers(docs.limit(0), tokenizer, pieces).collect() == []


def test_groups_cover_the_same_bytes(docs, tokenizer, pieces):
    words = [token_bytes(*read_tokenizer(path)) for path in (tokenizer, pieces)]
    for row in token_groups(docs, tokenizer, pieces).collect():
        sides = [(row["first_ids"], row["first_ends"]), (row["second_ids"], row["second_ends"])]
        cut = [[b"".join(w[i] for i in ids[a:b]) for a, b in zip([0, *ends], ends)] for w, (ids, ends) in zip(words, sides, strict=True)]
        assert cut[0] == cut[1]
        if row["text"] and "▁" not in row["text"]:
            assert b"".join(cut[0]).decode() == " " + row["text"]
        else:
            assert not cut[0]
