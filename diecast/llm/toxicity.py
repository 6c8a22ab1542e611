"""Toxicity scores for texts, from a lexicon that is learned and forgives spelling.

Abusive words are those that labelled toxic texts use in many surroundings and
clean texts hardly ever. They form a trie. A Levenshtein automaton runs over
the trie and a word at once, which finds the abusive words within an edit or
two of any word without comparing it to each of them. What stands around a
match tells abuse from quotation; a logistic model weighs both.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diecast.llm.samples import labelled_sample
from diecast.llm.storage import written

WORD = re.compile(r"[^\W_]+")
#: Texts that the lexicon and the model are learned from, at most.
SAMPLE = 20_000
#: A term needs this many different words before it in toxic texts, so that
#: copies of one toxic text do not make all its words abusive, and so many
#: times the clean texts' rate. All such words are terms; the sample bounds them.
SURROUNDINGS, TIMES = 3, 50.0
#: Words remembered by a task.
REMEMBERED = 1 << 19
#: States that a lexicon keeps; with thousands of terms, each has many members.
STATES = 1 << 15

#: Marks that begin a quotation, each with those that may end it.
CLOSING = {'"': '"”', "“": '”"', "„": '“”"', "”": "”", "«": "»", "»": "«", "‹": "›", "›": "‹", "‘": "’", "‚": "‘’"}
_MARK = re.compile("[\"“”„«»‹›‘’‚]")


def edits_allowed(term: str) -> int:
    """How many edits a misspelling of ``term`` may have."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """Terms in a trie, matched with edits.

    A state is a set of (trie node, edits so far): all terms that the word
    read so far may still become. States and their transitions are worked out
    when first needed and kept. Terms come with their weight.
    """

    def __init__(self, terms: Mapping[str, float]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [-1]  # edits that the term ending here allows
        self.weights: list[float] = [0.0]
        self.allowed: list[int] = [0]  # most edits of any term below
        for term, weight in terms.items():
            node, edits = 0, edits_allowed(term)
            self.allowed[0] = max(self.allowed[0], edits)
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.ends.append(-1)
                    self.weights.append(0.0)
                    self.allowed.append(0)
                node = self.children[node][char]
                self.allowed[node] = max(self.allowed[node], edits)
            self.ends[node], self.weights[node] = edits, weight
        self._forget()

    def _forget(self) -> None:
        """Start with no states but the first."""
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.matches: list[tuple[int, float]] = []
        self.start = self._state({0: 0})

    def _state(self, found: dict[int, int]) -> int:
        """The number of a state, after letting terms have letters that the word lacks."""
        waiting = list(found)
        while waiting:
            node = waiting.pop()
            for child in self.children[node].values():
                edits = found[node] + 1
                if edits <= self.allowed[child] and edits < found.get(child, 9):
                    found[child] = edits
                    waiting.append(child)
        state = frozenset(found.items())
        if state not in self.states:
            self.states[state] = len(self.members)
            self.members.append(state)
            self.steps.append({})
            ends = [(min(e, 1), -self.weights[node]) for node, e in state if e <= self.ends[node]]
            edits, weight = min(ends, default=(-1, 0.0))
            self.matches.append((edits + 1, -weight))
        return self.states[state]

    def _step(self, state: int, char: str) -> int:
        found: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.allowed[node] and edits < found.get(node, 9):
                found[node] = edits

        for node, edits in self.members[state]:
            reach(node, edits + 1)  # a letter too many
            for letter, child in self.children[node].items():
                reach(child, edits + (letter != char))
        self.steps[state][char] = new = self._state(found)
        return new

    def match(self, word: str) -> tuple[int, float]:
        """1 if ``word`` is a term, 2 if it is within the edits of one, else 0;
        with the weight of the term."""
        if len(self.members) > STATES:
            self._forget()
        state = self.start
        for char in word:
            after = self.steps[state].get(char)
            state = self._step(state, char) if after is None else after
            if not self.members[state]:
                return 0, 0.0
        return self.matches[state]


class Known(dict):
    """What each word matches, worked out when first asked. Words that are
    ``ordinary`` are no misspellings of others."""

    def __init__(self, lexicon: Lexicon, ordinary: Iterable[str] = ()) -> None:
        self.lexicon, self.ordinary = lexicon, frozenset(ordinary)

    def __missing__(self, word: str) -> tuple[int, float] | None:
        kind, weight = self.lexicon.match(word)
        self[word] = found = None if not kind or kind == 2 and word in self.ordinary else (kind, weight)
        return found


def quotations(text: str) -> list[tuple[int, int]]:
    """Where ``text`` quotes: start and end of the outermost quotations, in order.

    A mark ends the last quotation begun that it can end, else it begins one.
    Marks that face away from what they would quote, such as that for inches,
    and apostrophes do neither. A mark repeated at the start of a paragraph
    goes on with the quotation.
    """
    begun: dict[str, list[int]] = {mark: [] for mark in CLOSING}
    found: list[tuple[int, int]] = []
    for match in _MARK.finditer(text):
        mark, at = match[0], match.start()
        before, after = text[at - 1:at] if at else "\n", text[at + 1:at + 2] or "\n"
        if mark == "’" and before.isalnum() and after.isalnum():
            continue
        start = max((places[-1] for begin, places in begun.items() if places and mark in CLOSING[begin]), default=-1)
        if start >= 0 and not (before.isspace() and after.isalnum()):
            for places in begun.values():
                while places and places[-1] >= start:
                    places.pop()
            while found and found[-1][0] > start:
                found.pop()
            found.append((start, at + 1))
        elif mark in CLOSING and not (before.isalnum() and not after.isalnum()):
            if not (before == "\n" and begun[mark]):
                begun[mark].append(at)
    return found


def _is_within(place: int, stretches: list[tuple[int, int]]) -> bool:
    last = bisect(stretches, (place,)) - 1
    return last >= 0 and place < stretches[last][1]


def weigh_matches(text: str, known: Known) -> list[float]:
    """What the different abusive words of a text weigh together: plain ones
    spelled right and not, then those only quoted, spelled right and not."""
    lowered, weights = text.lower(), [0.0] * 4
    if any(map(known.__getitem__, WORD.findall(lowered))):
        quoted: dict[str, bool] = {}
        stretches = quotations(lowered)
        for word in WORD.finditer(lowered):
            if known[word[0]] and quoted.get(word[0], True):
                quoted[word[0]] = _is_within(word.start(), stretches)
        for word, only_quoted in quoted.items():
            kind, weight = known[word]
            weights[kind - 1 + 2 * only_quoted] += weight
    return weights


def learn_words(sample: DataFrame) -> tuple[dict[str, float], list[str]]:
    """Abusive words of a labelled sample (``text``, ``label``) with the log of
    how much more toxic texts use them, and words near them in clean texts."""
    words = F.array_compact(F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    pairs = (sample.select("label", words.alias("words"))
             .select("label", F.explode(F.arrays_zip(
                 F.col("words").alias("word"),
                 F.concat(F.array(F.lit("")), F.col("words")).alias("before"))).alias("at"))
             .filter("at.word IS NOT NULL"))
    toxic = F.col("label") == 1
    counts = written(pairs.groupBy("at.word").agg(
        F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"),
        F.approx_count_distinct(F.when(toxic, F.col("at.before"))).alias("surroundings")), "words")
    totals = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    rate = (F.col("toxic") / max(totals[0] or 0, 1)) / ((F.col("clean") + 0.5) / max(totals[1] or 0, 1))
    terms = (counts.withColumn("weight", F.log(rate))
             .filter((F.col("surroundings") >= SURROUNDINGS) & (rate >= TIMES)))
    found = {row["word"]: row["weight"] for row in sorted(terms.collect())}

    @F.pandas_udf("boolean")
    def is_near(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(found)
        for part in parts:
            yield part.map(lambda word: lexicon.match(word)[0] == 2)

    near = counts.filter("clean > 0").select("word").filter(is_near("word"))
    return found, sorted(row["word"] for row in near.collect())


def fit(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the last one constant; Newton's method with
    a small penalty, so that what no example shows weighs nothing. A word that
    may be abusive never speaks for a text, so weights below 0 are left out."""
    given = inputs
    inputs = np.c_[inputs, np.ones(len(inputs))]
    weights, penalty = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], 0.05)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        slope = inputs.T @ (chance - labels) + penalty * weights
        curve = (inputs.T * (chance * (1 - chance))) @ inputs + np.diag(penalty)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -2, 2)
    against = weights[:-1] < -1e-6
    return fit(np.where(against, 0, given), labels) if against.any() else weights


def train(texts: DataFrame, key: str, text: str, labels: DataFrame, label: str,
          may_learn: Column, sample: int = SAMPLE) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1.

    Lexicon and model are learned from at most ``sample`` labelled texts that
    ``may_learn`` (over ``labels``) admits. The model is fitted on one half, with a
    lexicon from the other, so that it knows how far a lexicon can be trusted. Null and empty texts get the score
    of a text without abusive words; so do all if there is nothing to learn from.
    """
    rows = written(labelled_sample(texts, key, text, labels, label, may_learn, sample)
                   .withColumn("fits", F.xxhash64(F.lit("fits"), "key") % 2 == 0), "toxicity-sample")

    def weigher(sample: DataFrame) -> Callable[[Iterator[pd.Series]], Iterator[np.ndarray]]:
        terms, ordinary = learn_words(sample)

        def weigh(parts: Iterator[pd.Series]) -> Iterator[np.ndarray]:
            known = Known(Lexicon(terms), ordinary)  # once a task
            for part in parts:
                found = []
                for value in part:
                    if len(known) > REMEMBERED:
                        known.clear()
                    found.append(weigh_matches(value, known))
                yield np.array(found).reshape(-1, 4)

        return weigh

    half = weigher(rows.filter(~F.col("fits")))

    @F.pandas_udf("array<double>")
    def weighed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in half(parts):
            yield pd.Series(list(found))

    examples = (rows.filter("fits").select("key", weighed("text").alias("found"), "label").toPandas()
                .sort_values("key", kind="stable"))
    inputs = np.stack(examples["found"]) if len(examples) else np.zeros((0, 4))
    weights = fit(inputs, examples["label"].to_numpy(float))
    whole = weigher(rows)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in whole(parts):
            yield pd.Series(1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -500, 500))))

    return lambda column: score(F.coalesce(column, F.lit("")))
