"""Toxicity of documents from a lexicon that also catches misspelled terms.

Terms stand in a trie. Its intersection with a Levenshtein automaton is built
state by state as words are read, so a word costs one table lookup a letter
and most words end after a few letters. The context of each hit tells abuse
from quotation: terms in quotation marks or after a verb of reporting count
less, terms that gather in a short window count more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesight.llm.frames import annotate, column, stored, texts
from quotesight.llm.labels import labelled_texts

#: Insults looked for in any corpus, matched with one edit from five letters on.
TERMS = (
    "arsehole", "asshole", "bastard", "bitch", "bullshit", "clown", "coward", "creep", "cretin", "cunt",
    "degenerate", "despicable", "dickhead", "disgusting", "dumb", "dumbass", "filth", "fool", "freak", "fuck",
    "fucking", "halfwit", "idiot", "idiotic", "imbecile", "jerk", "liar", "loser", "lunatic", "moron", "nitwit",
    "parasite", "pathetic", "pig", "prick", "retard", "scum", "scumbag", "shit", "shithead", "slut", "stupid",
    "subhuman", "trash", "twat", "vermin", "wanker", "whore", "worthless",
)
REPORTING = frozenset("said says wrote writes called calls quote quoted quoting word term shouted alleged dijo escribió sagte schrieb nannte dit écrit appelé".split())
QUOTES = "\"“”„«»‘’"
WORD = re.compile(r"[^\W_]+")
WORD_OR_QUOTE = re.compile(rf"[^\W_]+|[{QUOTES}]")

TRAINING_ROWS = 20_000
#: Words and word stems are learned from labelled texts if at least SUPPORT toxic ones hold them and the
#: logarithm of how much likelier they are there than in clean ones is above these limits.
SUPPORT, WORD_ODDS, STEM_ODDS = 5, 3.5, 1.5
#: Letters of a learned word, at least, and of a stem.
WORD_LETTERS, STEM_LETTERS = 5, range(3, 9)
WINDOW = 50
KNOWN_WORDS = 500_000


class LexiconAutomaton:
    """All words within one edit of a term, and all words that begin with a stem."""

    def __init__(self, terms: dict[str, float], stems: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, tuple[float, int]] = {}
        self.stems: dict[int, float] = {}
        for words, ends in ((terms, self.terms), (stems, self.stems)):
            for word, weight in words.items():
                node = 0
                for letter in word:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                    node = self.children[node][letter]
                ends[node] = (weight, int(len(word) >= 5)) if ends is self.terms else weight
        self.edits = any(edits for _, edits in self.terms.values())
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.first = self._number({(0, 0)})

    def _number(self, pairs: set[tuple[int, int]]) -> int:
        """The number of a state: trie nodes with edits spent, after skipping letters of terms."""
        if self.edits:
            pairs |= {(child, 1) for node, spent in list(pairs) if not spent for child in self.children[node].values()}
        state = frozenset(pairs)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        following = set()
        for node, spent in self.states[state]:
            if letter in self.children[node]:
                following.add((self.children[node][letter], spent))
            if self.edits and not spent:
                following |= {(node, 1), *((child, 1) for child in self.children[node].values())}
        self.steps[state][letter] = number = self._number(following)
        return number

    def match(self, word: str) -> tuple[str, float] | None:
        """Kind (exact, misspelled or stem) and weight of the best match of a word."""
        state, stem = self.first, 0.0
        for letter in word:
            state = self.steps[state].get(letter) or self._step(state, letter)
            pairs = self.states[state]
            if not pairs:
                return ("stem", stem) if stem else None
            if self.stems:
                stem = max([stem, *(self.stems.get(node, 0.0) for node, spent in pairs if not spent)])
        ends = [(spent, *self.terms[node]) for node, spent in self.states[state] if node in self.terms]
        if exact := [weight for spent, weight, _ in ends if not spent]:
            return "exact", max(exact)
        if near := [weight for spent, weight, edits in ends if spent <= edits]:
            return "misspelled", max(near)
        return ("stem", stem) if stem else None


class ToxicityFeatures:
    """Sums of a text's hits, weighted by their context."""

    size = 6

    def __init__(self, terms: dict[str, float], stems: dict[str, float], ordinary: frozenset[str]):
        self.automaton, self.ordinary = LexiconAutomaton(terms, stems), ordinary
        self.clean: set[str] = set()
        self.hits: dict[str, tuple[str, float]] = {}

    def of(self, text: str) -> list[float]:
        tokens = WORD_OR_QUOTE.findall(text.lower())
        distinct = set(tokens)
        marks = distinct.intersection(QUOTES)
        distinct -= marks
        for word in distinct - self.clean:
            if word in self.hits:
                continue
            hit = self.automaton.match(word)
            if hit and not (hit[0] == "misspelled" and word in self.ordinary):
                self.hits[word] = hit
            else:
                self.clean.add(word)
        found = distinct - self.clean
        if len(self.clean) > KNOWN_WORDS:
            self.clean.clear()
        if not found:
            return [0.0] * self.size
        words = [t for t in tokens if t not in marks] if marks else tokens
        n_marks = len(tokens) - len(words)
        sums, window, quoted, places, before = Counter(), 0.0, 0.0, [], 0
        wanted = found | marks
        for at, word in [(at, t) for at, t in enumerate(tokens) if t in wanted]:
            if word in marks:
                before += 1
                continue
            i = at - before
            kind, weight = self.hits[word]
            cited = before % 2 == 1 and before < n_marks or not REPORTING.isdisjoint(words[max(0, i - 4) : i])
            quoted += weight * cited
            sums[kind] += weight * (0.3 if cited else 1.0)
            places.append((i, weight * (0.3 if cited else 1.0)))
        low, running = 0, 0.0
        for i, weight in places:
            running += weight
            while places[low][0] <= i - WINDOW:
                running -= places[low][1]
                low += 1
            window = max(window, running)
        total = sum(sums.values())
        return [np.log1p(v) for v in (sums["exact"], sums["misspelled"], sums["stem"], 100 * total / len(words), window, quoted)]


def _count_documents(known: DataFrame, start: Callable[[], Callable[[set[str]], Iterable[str]]]) -> DataFrame:
    """In how many toxic and clean documents each ``term`` occurs, and all of them under the empty one.

    ``start`` runs once per task and returns what finds the terms among a text's words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = start(), (Counter(), Counter())

        def flush() -> pa.RecordBatch:
            rows = [(term, label, n) for label in (0, 1) for term, n in counts[label].items()]
            counts[0].clear(), counts[1].clear()
            return pa.RecordBatch.from_pylist([dict(zip(("term", "label", "n"), r, strict=True)) for r in rows], schema=pa.schema({"term": pa.string(), "label": pa.int32(), "n": pa.int64()}))

        for batch in batches:
            for text, label in zip(texts(batch, "text"), column(batch, "label").to_pylist(), strict=True):
                counts[label].update(find(set(WORD.findall(text.lower()))))
                counts[label][""] += 1
                if len(counts[0]) + len(counts[1]) > KNOWN_WORDS:
                    yield flush()
        yield flush()

    return known.mapInArrow(run, "term string, label int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )


def _words_and_stems() -> Callable[[set[str]], Iterable[str]]:
    return lambda words: {w[:k] for w in words for k in STEM_LETTERS if len(w) >= k}.union("=" + w for w in words if len(w) >= WORD_LETTERS)


def _learn_terms(known: DataFrame) -> tuple[dict[str, float], dict[str, float]] | None:
    """Words to look for, known insults included, and stems; nothing without labels of both classes."""
    counted = stored(_count_documents(known, _words_and_stems), "toxicity_words")
    totals = counted.where("term = ''").first()
    if not totals or not totals["toxic"] or not totals["clean"]:
        return None
    odds = F.log((F.col("toxic") / totals["toxic"]) / ((F.col("clean") + 1.0) / totals["clean"]))
    least = F.when(F.col("term").startswith("="), WORD_ODDS).otherwise(STEM_ODDS)
    learned = counted.where((F.col("term") != "") & (F.col("toxic") >= SUPPORT)).withColumn("odds", odds).where(F.col("odds") > least)
    found = {r["term"]: r["odds"] for r in learned.collect()}
    terms = dict.fromkeys([*TERMS, *sorted(w[1:] for w in found if w[0] == "=")], 1.0)
    # A stem never counts where a shorter one weighs as much.
    stems = {w: o for w, o in sorted(found.items()) if w[0] != "=" and all(found.get(w[:k], 0.0) < o for k in range(STEM_LETTERS[0], len(w)))}
    return terms, stems


def _ordinary_words(known: DataFrame, terms: dict[str, float]) -> frozenset[str]:
    """Words one edit away from a term that mostly stand in clean documents."""

    def start() -> Callable[[set[str]], Iterable[str]]:
        automaton = LexiconAutomaton(terms, {})
        return lambda words: [w for w in words if (hit := automaton.match(w)) and hit[0] == "misspelled"]

    common = _count_documents(known, start).where("term != '' and clean >= 3 and clean > toxic")
    return frozenset(r["term"] for r in common.select("term").collect())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS
) -> tuple:
    """Learn words, stems and weights from at most ``rows`` labelled documents that aren't held out.

    Learned words are matched like the known insults, misspelled ones included.
    Without labels of both classes only the known ones count, with weights that
    make a short text with one clear insult toxic.
    """
    known = stored(labelled_texts(docs, labels, label, rows, key, text), "toxicity_sample")
    learned = _learn_terms(known)
    if not learned:
        return dict.fromkeys(TERMS, 1.0), {}, frozenset(), np.array([-2.0, 3.0, 2.0, 0.0, 0.5, 1.0, -1.0])
    lexicon = (*learned, _ordinary_words(known, learned[0]))
    rows_ = _features(known, lexicon, "text", ["label"]).select("label", "x").collect()
    x, y = np.array([r["x"] for r in rows_]), np.array([r["label"] for r in rows_], dtype=float)
    return *lexicon, _logistic(x, y)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (constant first) of a penalised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -5, 5)
    return weights


def _features(docs: DataFrame, lexicon: tuple, text: str, keep: list[str] | None) -> DataFrame:
    def start():
        features = ToxicityFeatures(*lexicon)
        return lambda batch: [pa.array([features.of(t) for t in texts(batch, text)], pa.list_(pa.float64()))]

    return annotate(docs, start, [T.StructField("x", T.ArrayType(T.DoubleType()))], keep)


def score_toxicity(docs: DataFrame, model: tuple, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row.

    Null and empty texts get the score of a text without hits. An existing
    column named ``score`` is replaced.
    """
    *lexicon, weights = model

    def start():
        features = ToxicityFeatures(*lexicon)

        def compute(batch: pa.RecordBatch) -> list:
            x = np.array([features.of(t) for t in texts(batch, text)])
            return [pa.array(1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -500, 500))))]

        return compute

    return annotate(docs, start, [T.StructField("score", T.DoubleType())], keep)
