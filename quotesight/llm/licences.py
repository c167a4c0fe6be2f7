"""Licence notices, tags and expressions in documents.

An Aho-Corasick automaton finds the words of all notice phrases in one pass
over a text. Where a licence tag stands, the expression after it is read by a
shunting-yard parser that evaluates ``and``, ``or`` and ``with``.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotesight.llm.frames import annotate, texts

#: Phrases whose every place is counted, by label.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices: the label and how surely the phrase states the document's licence.
NOTICES = {
    "released under the mit license": ("mit", 0.9),
    "licensed under the apache license": ("apache", 0.9),
    "licensed under the gnu general public license": ("gpl", 0.9),
    "lesser general public license": ("lgpl", 0.7),
    "affero general public license": ("agpl", 0.7),
    "mozilla public license": ("mpl", 0.7),
    "bsd license": ("bsd", 0.7),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "permission is hereby granted free of charge": ("mit", 0.8),
    "creative commons": ("cc", 0.6),
    "licensed under cc by": ("cc-by", 0.9),
    "licensed under cc by nc": ("cc-by-nc", 0.9),
    "licensed under cc by sa": ("cc-by-sa", 0.9),
    "licensed under cc by nd": ("cc-by-nd", 0.9),
    "licensed under cc0": ("cc0", 0.9),
    "public domain": ("public-domain", 0.4),
    "all rights reserved": ("all-rights-reserved", 0.6),
}
BASE_SCORE = 0.6
TAG = re.compile(r"(?i)spdx-license-identifier:[ \t]*([a-z0-9.+()\-: \t]+)")
PRIORITY = {"or": 1, "and": 2, "with": 3}
_AND = re.compile(r"(?<![^\s()])and(?![^\s()])")
#: Choices multiply with every ``and`` between brackets; an expression with more of them is given as it stands.
MOST_CHOICES = 10_000

#: ASCII bytes that are no part of a word become spaces; A-Z is lower-cased.
_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def licence_choices(expression: str) -> list[frozenset[str]] | None:
    """The sets of licences an expression lets a user choose from; None if it's malformed.

    ``with`` binds tightest, then ``and``, then ``or``. ``mit or (gpl-2.0 and
    bsd)`` gives two choices: {mit} and {gpl-2.0, bsd}. An expression whose
    choices multiply beyond ``MOST_CHOICES`` raises an OverflowError.
    """
    # A single choice is a set that grows; several are the keys of a dict.
    operands: list[set[str] | dict[frozenset[str], None]] = []
    operators: list[str] = []

    def choices(operand: set[str] | dict[frozenset[str], None]) -> dict[frozenset[str], None]:
        return {frozenset(operand): None} if isinstance(operand, set) else operand

    def reduce() -> bool:
        operator = operators.pop()
        if operator == "(" or len(operands) < 2:
            return False
        right, left = operands.pop(), operands.pop()
        single = isinstance(left, set) and isinstance(right, set)
        if operator == "with":
            if not single or len(left) != 1 or len(right) != 1:
                return False
            operands.append({f"{min(left)} with {min(right)}"})
            return True
        if operator == "or" or not single:
            left, right = choices(left), choices(right)
        if operator == "and" and not single:
            if len(left) * len(right) > MOST_CHOICES:
                raise OverflowError("too many choices to list")
            operands.append(dict.fromkeys(a | b for a in left for b in right))
        else:
            # The smaller side joins the larger, so that long expressions take little time.
            small, large = sorted((right, left), key=len)
            large.update(small)
            operands.append(large)
        return True

    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if token in PRIORITY or token == ")":
            if operand_next:
                return None
            least = PRIORITY.get(token, 0)
            while operators and operators[-1] != "(" and PRIORITY[operators[-1]] >= least:
                if not reduce():
                    return None
            if token == ")":
                if not operators:
                    return None
                operators.pop()
            else:
                operators.append(token)
                operand_next = True
        elif not operand_next:
            return None
        elif token == "(":
            operators.append(token)
        else:
            operands.append({token})
            operand_next = False
    while operators:
        if not reduce():
            return None
    return list(choices(operands[0])) if len(operands) == 1 and not operand_next else None


def leading_expression(line: str) -> str:
    """The longest start of the text after a tag that is an expression; prose may follow it."""
    end, operand_next, single = 0, True, False
    # For each open bracket: whether it holds one licence so far, and whether ``with`` waits for its right side.
    levels = [(True, False)]
    for word in re.finditer(r"[()]|[^\s()]+", line):
        token = word[0].lower()
        if operand_next == (token in PRIORITY or token == ")"):
            break
        if token == "(":
            levels.append((True, False))
            continue
        if token in PRIORITY:
            if token == "with" and not single:
                break
            levels[-1] = (levels[-1][0] and token == "with", token == "with")
            operand_next = True
            continue
        if token == ")" and len(levels) == 1:
            break
        single, operand_next = levels.pop()[0] if token == ")" else True, False
        if levels[-1][1] and not single:
            break
        levels[-1] = (levels[-1][0], False)
        if len(levels) == 1 and token.rstrip(".:,") not in ("", *PRIORITY):
            end = word.end()
    return line[:end].rstrip(".:,").lower()


def _tagged(line: str) -> tuple[set[str], set[str]]:
    """All licences of the expression after a tag, and its choices as texts."""
    expression = leading_expression(line)
    # Joined by ``or`` alone, every licence is a choice of its own.
    licences = {licence for option in licence_choices(_AND.sub("or", expression)) or [] for licence in option}
    try:
        return licences, {" + ".join(sorted(option)) for option in licence_choices(expression) or []}
    except OverflowError:
        return licences, {" ".join(expression.split())}


def scan_licences(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add what each whole text says about its licence.

    ``n_words``; ``n_base``, the number of places of ``BASE_PHRASES``;
    ``first_word`` and ``last_word``, the smallest and largest word number at
    which one starts; ``base_labels`` and ``labels`` (those of notices and tags
    too), distinct, sorted and joined by commas; ``choices``, the licence sets
    that a tag offers, or its expression if they are too many to list; and ``score``, how surely the text states its licence.
    A null or empty text has no words, empty labels, null places and score 0.
    """
    fields = [
        T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
        T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
        T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
        T.StructField("choices", T.StringType()), T.StructField("score", T.DoubleType()),
    ]

    def start():
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in BASE_PHRASES.keys() | NOTICES.keys():
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()

        def scan(document: str) -> tuple:
            words = document.encode("utf-8", "surrogatepass").translate(_WORDS).split()
            joined = b" %b " % b" ".join(words)
            places, base, found, score, choices = [], set(), set(), 0.0, ""
            counted = before = 0
            if b" licens" in joined or b" commons " in joined or b" public " in joined or b" granted " in joined or b" reserved " in joined or b" redistribution " in joined:
                for end, phrase in automaton.iter(joined.decode("latin-1")):
                    if phrase in BASE_PHRASES:
                        # These phrases end in their only "license", so each starts behind the one before.
                        start = end - len(phrase) - 1
                        before += joined.count(b" ", counted, start)
                        counted = start
                        places.append(before)
                        base.add(BASE_PHRASES[phrase])
                        score = max(score, BASE_SCORE)
                    if phrase in NOTICES:
                        found.add(NOTICES[phrase][0])
                        score = max(score, NOTICES[phrase][1])
            if b" spdx license identifier " in joined:
                tagged = [_tagged(tag[1]) for tag in TAG.finditer(document)]
                licences = set().union(*(t[0] for t in tagged))
                found |= licences
                choices = " | ".join(sorted(set().union(*(t[1] for t in tagged))))
                score = 1.0 if licences else score
            first, last = (min(places), max(places)) if places else (None, None)
            return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | found)), choices, score

        def compute(batch: pa.RecordBatch) -> list:
            rows = [scan(t) for t in texts(batch, text)]
            types = [pa.int64()] * 4 + [pa.string()] * 3 + [pa.float64()]
            return [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]

        return compute

    return annotate(docs, start, fields, keep)
