"""Toxicity scores from a lexicon that also catches misspelled terms.

The terms are learned from labelled documents: words, or stems that take many
endings, which occur in toxic documents and hardly elsewhere. They form a trie.
A Levenshtein automaton walks the trie along with each word of a text, so one
pass over the word finds every term within the allowed number of edits.

A term in quotation marks, or near words that report speech, counts apart from
one used directly: its window of neighbouring words decides which it is. A
logistic regression over these counts gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.llm.common import DOCUMENT_COLUMNS, Remembered, bounded
from cohortspark.llm.labelled import fit_in_task, labelled_sample, logistic_fit, sigmoid

#: Words on either side of a term that tell quotation from abuse.
WINDOW = 6
OPENING, CLOSING = "\"'«“„‘‹", "\"'»”“’›"
#: Words that report what somebody else said, in the corpus's languages.
REPORTING = frozenset("said says wrote called quoted word term dit écrit mot sagte schrieb nannte wort dijo escribió palabra".split())
WORD_PARTS = re.compile(r"[^\W_]+")
REMEMBERED = 150_000


@dataclass(frozen=True)
class Term:
    """A lexicon entry: ``text`` as a whole word, or as the stem of words, with up to ``edits`` misspellings."""
    text: str
    stem: bool
    edits: int


class FuzzyLexicon:
    """A trie of terms that is walked with a Levenshtein automaton.

    A state is the set of (trie node, edits spent) that the letters so far can
    have reached. States and their moves are worked out when first met and kept.
    """

    def __init__(self, terms: list[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [0]  # most edits of any term below the node
        self.ends: list[tuple[int, int]] = [(-1, -1)]  # edits allowed to a whole word and to a stem that end here
        for term in terms:
            node = 0
            self.allowed[0] = max(self.allowed[0], term.edits)
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                    self.ends.append((-1, -1))
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], term.edits)
            word, stem = self.ends[node]
            self.ends[node] = (word, max(stem, term.edits)) if term.stem else (max(word, term.edits), stem)
        self.states: dict[frozenset, int] = {}
        self.reached: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[int | None, int | None]] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        open_, best = list(reached), {}
        while open_:  # a letter left out moves on in the trie alone
            node, spent = open_.pop()
            if spent > self.allowed[node] or best.get(node, 99) <= spent:
                continue
            best[node] = spent
            open_ += [(child, spent + 1) for child in self.children[node].values()]
        key = frozenset(best.items())
        if key not in self.states:
            self.states[key] = len(self.reached)
            self.reached.append(key)
            self.moves.append({})
            self.found.append(tuple(min((s for n, s in key if s <= self.ends[n][kind]), default=None) for kind in (0, 1)))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, spent in self.reached[state]:
            after.add((node, spent + 1))
            after.update((child, spent + (letter != at)) for at, child in self.children[node].items())
        self.moves[state][letter] = number = self._state(after)
        return number

    def edits(self, word: str) -> int | None:
        """Fewest edits between ``word`` and a term it matches; None if it matches none."""
        state, stem = self.start, None
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if not self.reached[state]:
                return stem
            ended = self.found[state][1]
            if ended is not None and (stem is None or ended < stem):
                stem = ended
        whole = self.found[state][0]
        return stem if whole is None else whole if stem is None else min(whole, stem)


def learn_terms(texts: list[str], labels: np.ndarray, support: float = 0.02, purity: float = 0.97) -> list[Term]:
    """Terms that mark toxic documents: the shortest telling stems, grown while they lose no support.

    ``support`` is the least share of toxic documents that must hold a term,
    ``purity`` the share of toxic ones among all that do, with both classes given
    equal weight.
    A term of five letters or more may be misspelled by one edit, unless clean
    documents hold such near misses.
    """
    known: dict[str, str] = {}  # one string a word, however many documents hold it
    documents = [tuple({known.setdefault(w, w) for w in WORD_PARTS.findall(t.lower())}) for t in texts]
    toxic = [d for d, y in zip(documents, labels) if y]
    clean = [d for d, y in zip(documents, labels) if not y]
    starts = lambda words, longest=16: {w[:n] for w in words for n in range(3, min(len(w), longest) + 1)}
    held = Counter(p for d in toxic for p in starts(d))
    held = {p: n for p, n in held.items() if n >= max(3, support * len(toxic))}
    against: Counter = Counter()
    for words in clean:
        against.update(held.keys() & starts(words))
    even = len(clean) / len(toxic)
    telling = {p for p, n in held.items() if n * even / (n * even + against[p] + 0.5) >= purity and against[p] <= 0.05 * n}
    longer = defaultdict(list)
    for p in telling:
        longer[p[:-1]].append(p)
    whole = Counter(w for d in toxic for w in d if w in telling)
    terms = []
    for stem in sorted(p for p in telling if p[:-1] not in telling):
        while (best := max(longer[stem], key=held.get, default=None)) and held[best] >= 0.95 * held[stem]:
            stem = best
        if len(stem) > 3:
            terms.append(Term(stem, whole[stem] < 0.9 * held[stem], 0))
    vocabulary = Counter(w for words in clean for w in words)
    return [Term(t.text, t.stem, int(len(t.text) > 4 and _near_misses(t, vocabulary) <= 0.001 * len(clean))) for t in terms]


def _near_misses(term: Term, vocabulary: Counter) -> int:
    """How often clean documents hold a word within one edit of the term."""
    lexicon = FuzzyLexicon([Term(term.text, term.stem, 1)])
    return sum(n for word, n in vocabulary.items() if lexicon.edits(word))


def quoted(words: list[str], at: int) -> bool:
    """Whether the window around a term reads as quotation: marks on both sides, or one with a reporting word."""
    before, after = words[max(0, at - WINDOW):at + 1], words[at:at + WINDOW + 1]
    marks = any(w[0] in OPENING for w in before) + any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in after if w.rstrip(".,;:!?"))
    return marks == 2 or marks == 1 and any(w.strip(".,;:!?\"'").lower() in REPORTING for w in before + after)


class Scorer:
    """Counts a text's terms and turns them into a score. A misspelled term counts as the term."""

    def __init__(self, terms: list[Term], weights: np.ndarray | None = None):
        self.lexicon, self.weights = FuzzyLexicon(terms), weights
        self.memory = Remembered(self._span)

    def _span(self, span: str) -> bool:
        return any(self.lexicon.edits(word) is not None for word in WORD_PARTS.findall(span.lower()))

    def features(self, text: str) -> list[float]:
        """Whether and how often terms are used directly, how thick they lie, and how often they are quoted."""
        if len(self.memory) > REMEMBERED:
            self.memory.clear()
        words = text.split()
        terms = [at for at, is_term in enumerate(map(self.memory.__getitem__, words)) if is_term]
        in_quotes = sum(quoted(words, at) for at in terms)
        direct = len(terms) - in_quotes
        return [float(direct > 0), float(direct > 1), math.log1p(direct), 100 * direct / (len(words) + 50), math.log1p(in_quotes)]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([self.features(t or "") for t in texts]).reshape(len(texts), 5)
        return sigmoid(x @ self.weights[:-1] + self.weights[-1])


def learn(texts: list[str], labels: np.ndarray) -> tuple[list[Term], np.ndarray]:
    """Terms from all documents, and weights of their counts.

    The weights are fitted on counts of terms that the other half of the
    documents gave, so that they hold for documents whose terms were not learned
    from them.
    """
    folds = np.arange(len(texts)) % 2
    if any(len(set(labels[folds == f])) < 2 for f in (0, 1)):
        folds[:] = 0
    pick = lambda fold: [t for t, f in zip(texts, folds) if f == fold]
    counts, known = [], []
    for fold in set(folds.tolist()):
        counter = Scorer(learn_terms(pick(fold), labels[folds == fold]))
        other = 1 - fold if folds.any() else fold
        counts += [counter.features(t) for t in pick(other)]
        known.append(labels[folds == other])
    return learn_terms(texts, labels), logistic_fit(np.array(counts), np.concatenate(known), ridge=0.1)


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                    training_rows: int = 10_000) -> DataFrame:
    """The ``keep`` columns and ``toxicity``, from 0 to 1, of every whole text.

    The model is fitted on at most ``training_rows`` labelled documents that are
    not held out, and reads nothing but their text and label.

    Null and empty texts are scored as texts without terms. Repeated rows get
    equal scores; an empty table gives no rows; columns not in ``keep`` are
    ignored. Without labels of both kinds nothing is known and every score is 0.
    """
    model = fit_in_task(labelled_sample(docs, labels, "toxic", training_rows, ~held_out(F.col("doc_id"))), learn)
    chosen = docs.select(*dict.fromkeys((*keep, "text")))
    if model is None:
        return chosen.select(*keep, F.lit(0.0).alias("toxicity"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*model)
        for batch in bounded(batches, "text"):
            scores = pa.array(scorer.scores(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), scores], names=[*keep, "toxicity"])

    return chosen.mapInArrow(run, T.StructType([*(chosen.schema[c] for c in keep), T.StructField("toxicity", T.DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents, with their own columns, whose score is below one half."""
    return toxicity_scores(docs, labels, DOCUMENT_COLUMNS, **options).where("toxicity < 0.5").drop("toxicity")
