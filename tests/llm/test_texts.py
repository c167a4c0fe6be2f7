"""Pseudonyms, licences, token counts, packing and chat formatting."""

from __future__ import annotations

import random
import unicodedata
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotesight.llm.chat import escape, format_conversations, instruction_template, locate_turns, read_turns, unescape
from quotesight.llm.encoding import TextEncoder, read_tokenizer
from quotesight.llm.licences import licence_choices, scan_licences
from quotesight.llm.packing import difference, pack, pack_documents
from quotesight.llm.pseudonyms import luhn_digit, pseudonymise
from quotesight.llm.token_counts import count_long, count_tokens


def test_pseudonyms_keep_the_format_and_can_be_restored(spark):
    # All made up; the card and account numbers only have right check digits.
    private = [
        "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32", "jo.doe+x@mail8.example.com", "+1 (555) 234-5678", "42.144.35.254",
        "123-45-6789", "2001-02-28", "31/12/1999", "AKIA" + "A1B2" * 4, 'password="hunter2x"',
    ]
    clean = ["4111 1111 1111 1112", "300.1.1.1", "2001-02-30", "version 2.0.1", "000-45-6789"]
    docs = spark.createDataFrame([(i, f"see {v}, {v} here") for i, v in enumerate(private + clean)], "doc_id long, text string")
    hidden = pseudonymise(docs, b"key")
    rows = {r["doc_id"]: r for r in hidden.collect()}
    for i, value in enumerate(private):
        assert value not in rows[i]["text"] and len(rows[i]["text"]) == 2 * len(value) + 11 and rows[i]["n_private"] == 2
        first, second = rows[i]["text"][4:-5].split(", ")
        assert first == second
    for i, value in enumerate(clean, len(private)):
        assert rows[i]["text"] == f"see {value}, {value} here" and rows[i]["n_private"] == 0
    card = rows[0]["text"][4:23].replace(" ", "")
    assert luhn_digit(card[:-1]) == card[-1]
    assert sorted(pseudonymise(hidden, b"key", restore=True).select("doc_id", "text").collect()) == sorted(docs.collect())


def test_private_values_in_other_alphabets(spark):
    # All made up.
    private = ["иван.петров@почта.рф", "山田太郎@例え.jp", "password=пароль-секрет", "zoë.müller@straße.de", "token: ١٢٣٤٥٦٧٨"]
    docs = spark.createDataFrame([(i, f"see {v} here") for i, v in enumerate(private)], "doc_id long, text string")
    hidden = pseudonymise(docs, b"key")
    for row in hidden.collect():
        value, new = private[row["doc_id"]], row["text"][4:-5]
        assert row["n_private"] == 1 and len(new) == len(value) and new != value
        assert [unicodedata.category(c) for c in new] == [unicodedata.category(c) for c in value]
    assert sorted(pseudonymise(hidden, b"key", restore=True).select("doc_id", "text").collect()) == sorted(docs.collect())


def test_private_numbers_are_found_next_to_other_numbers(spark):
    # All made up; the card and account numbers only have right check digits.
    card, phone = "4111 1111 1111 1111", "+1 (826) 555-4081"
    cases = [
        (f"{phone} 190.137.223.2..", [phone, "190.137.223.2"]), ("4111111111111111 123", ["4111111111111111"]), (f"{card} 12/26", [card]),
        (f"2024 {card} 123", [card]), ("123 4111111111111111", ["4111111111111111"]), (f"3782 822463 10005 {card}", ["3782 822463 10005", card]),
        (f"{phone} {card}", [phone, card]), (f"{phone} 12345678", [phone]), ("BE68 5390 0754 7034 123", ["BE68 5390 0754 7034"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    hidden = pseudonymise(docs, b"key")
    for row in hidden.collect():
        text, private = cases[row["doc_id"]]
        assert row["n_private"] == len(private) and len(row["text"]) == len(text) and not any(p in row["text"] for p in private)
    assert sorted(pseudonymise(hidden, b"key", restore=True).select("doc_id", "text").collect()) == sorted(docs.collect())


def test_licence_expressions_and_places(spark):
    assert licence_choices("MIT or (GPL-2.0 with cpe and BSD)") == [frozenset({"mit"}), frozenset({"gpl-2.0 with cpe", "bsd"})]
    assert licence_choices("mit or") is licence_choices("(mit") is licence_choices("mit bsd") is None
    text = "The MIT-License, mit license. é General public  license\nSPDX-License-Identifier: BSD OR Apache-2.0"
    row = scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (17, 3, 1, 6)
    assert row["base_labels"] == "gpl,mit" and row["labels"] == "apache-2.0,bsd,gpl,mit" and row["score"] == 1.0


def test_long_licence_expressions_are_read_whole(spark):
    names = [f"licence-{i:03}" for i in range(200)]
    pairs = " AND ".join(f"({a} OR {b})" for a, b in zip(names[::2], names[1::2], strict=True))
    lines = [" OR ".join(names), f"({' AND '.join(names)}) applies here", pairs, "MIT or : see (below"]
    docs = spark.createDataFrame([(i, f"SPDX-License-Identifier: {line}") for i, line in enumerate(lines)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in scan_licences(docs).collect()}
    assert all(rows[i]["labels"] == ",".join(names) and rows[i]["score"] == 1.0 for i in range(3))
    assert [rows[i]["choices"] for i in range(4)] == [" | ".join(names), " + ".join(names), pairs.lower(), "mit"]


def test_licence_scans_take_time_by_length(spark):
    many = " and ".join(f"l{i}" for i in range(30_000))
    assert licence_choices(many) == [frozenset(many.split(" and "))]
    assert len(licence_choices(many.replace("and", "or"))) == 30_000
    assert licence_choices("(a or b) and c and d") == [frozenset("acd"), frozenset("bcd")]
    # A made-up text of 100,000 notices.
    found = scan_licences(spark.createDataFrame([("a mit license " * 100_000,)], "text string")).first()
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (300_000, 100_000, 1, 299_998)


def test_encoder_equals_the_library_and_splices_chunks(tokenizer):
    encoder, pick = TextEncoder(*read_tokenizer(tokenizer)), random.Random(1)
    letters = ["a", "b", "Ab", " ", " ", "  ", "\n", "'s", "1", "é", "<|endoftext|>", "!", "\t", ".", "中", "\xa0", "　", " \n", "\U0001f600"]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 12))) for _ in range(4000)]
    ids, counts = encoder.encode(pa.array(texts))
    expected = [e.ids for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]
    for text in ("".join(pick.choices(letters, k=3000)), "x" * 3000, "a b c " * 900):
        assert count_long(encoder, text, 100, 10) == encoder.encode(pa.array([text]))[1][0]


def test_differencing_is_even_and_keeps_to_capacity():
    assert [total for total, _ in difference([8, 7, 6, 5, 4], 2)] == [16, 14]
    sizes = random.Random(3).choices(range(1, 257), k=500)
    windows = pack(sizes, 1024)
    assert sorted(i for w in windows for i in w) == list(range(500))
    assert max(sum(sizes[i] for i in w) for w in windows) <= 1024 and len(windows) <= sum(sizes) // 1024 + 3


def test_packed_pieces_restore_every_document(tokenizer, odd_docs, no_docs):
    rows = pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer, with_ids=True).collect()
    encoder = TextEncoder(*read_tokenizer(tokenizer))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"]))
    for doc, text in ((r["doc_id"], r["text"]) for r in odd_docs.where("doc_id is not null").collect()):
        own = sorted(pieces[doc], key=lambda r: r["start"])
        ids = [i for r in own for i in r["ids"]]
        assert ids == [*encoder.encode(pa.array([text or ""]))[0].tolist(), 0] and len(ids) == own[0]["doc_tokens"]
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 1024
    assert pack_documents(no_docs, tokenizer).count() == 0


def test_chat_round_trip_and_rewritten_history(spark):
    # Made-up turns, some of which hold the template's own marks.
    nasty = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "", "", "a\nb"]
    assert all(unescape(escape(t)) == t and "</s>" not in escape(t) for t in nasty)
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(nasty)] + [(2, None, None, None), (None, 0, "assistant", "x")]
    found = {r["conv_id"]: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    learnt = "".join(unescape(found[1]["formatted"][s["start"] : s["end"]]) for s in found[1]["loss_spans"])
    assert learnt == nasty[1] + nasty[3] and found[1]["loss_chars"] == len(learnt) and not found[1]["rewritten"]
    assert found[2]["n_turns"] == 1 and found[None]["loss_chars"] == 1
    forgetful = lambda turns: "".join(f"<{r}>{t if i == len(turns) - 1 else '-'}" for i, (r, t) in enumerate(turns))
    _, places, rewritten = locate_turns([("a", "first"), ("b", "second")], forgetful)
    assert rewritten and places[0] is None and places[1] is not None


@pytest.mark.parametrize("name", ["pseudonyms", "licences", "tokens"])
def test_odd_rows_keep_their_number(name, request, odd_docs, no_docs):
    if name == "tokens":
        path = request.getfixturevalue("tokenizer")
        run = lambda docs: count_tokens(docs, path)
    else:
        run = {"pseudonyms": lambda d: pseudonymise(d, b"k"), "licences": scan_licences}[name]
    assert run(odd_docs).count() == odd_docs.count() and run(no_docs).count() == 0
    assert run(odd_docs).where(F.col("text").isNull()).count() == 1


def test_chats_are_read_back_from_the_formatted_text(spark):
    # Made up: texts that hold, begin or end in parts of the template's marks.
    parts = ["x [TURN", "[INST", "</s", "<", "[", "[/", "[\\", "</s>[INST] ok [/INST]", "", " ", "[\\/INST] a", "<SYS", "[I", "a\nb", "[/INST]", "<\\", "s>"]
    pick = random.Random(3)
    for _ in range(3000):
        turns = [(pick.choice(["user", "assistant", "tool", "a]b", "", "\\]", "x\\"]), "".join(pick.choices(parts, k=pick.randint(0, 3)))) for _ in range(pick.randint(0, 4))]
        output = instruction_template(turns)
        assert read_turns(output) == turns
        assert all(unescape(escape(text)) == text for _, text in turns)
    rows = spark.createDataFrame([(1, 0, "user", "hello"), (1, 1, "assistant", "yes"), (1, 2, "user", "bye")], "conv_id long, turn long, role string, text string")
    loses_last = lambda own: instruction_template(own[:2])
    assert format_conversations(rows, loses_last).first()["n_turns"] == 2
    assert format_conversations(rows.limit(0)).collect() == []
