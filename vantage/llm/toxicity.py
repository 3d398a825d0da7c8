"""Toxicity scores from a learned lexicon, misspellings and the words around each hit.

The lexicon comes from labelled documents: whole words and word beginnings that
occur in toxic documents far more often than chance allows.  Levenshtein
automata of all its terms are intersected with the lexicon's trie into one
transition table, which runs over all words of a block of texts at once, one
character per step; nearly all words leave it after two or three characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.ngram_score import pair_hashes, word_hashes
from vantage.session import discard, materialize

#: Labelled documents that the lexicon is learned from, chosen by a hash of the id.
LEARNING_DOCUMENTS = 12_000
#: Terms in the lexicon at most, without the words that its stems begin; they are the strongest ones.
LEXICON_TERMS = 300
#: Lengths of word beginnings that can be terms.
STEM_LENGTHS = (4, 5, 6)
#: Words from this length on are also found with one character changed, added or missing.
FUZZY_LENGTH = 5
#: Signatures by which near copies among the learning texts are found.
SIGNATURES = 6
#: Characters looked at on either side of a hit.
WINDOW = 60
#: What remains of a hit's weight inside quotation marks, and after a word that reports speech.
QUOTED, REPORTED = 0.3, 0.6
#: Score of a text without hits.
NO_HIT = 0.02

_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}
_REPORTS = re.compile(r"\b(?:said|says|wrote|writes|called|quoted?|reported|term|word|sagte|schrieb|disait|dijo)\b")

#: Characters worked on at once.
BLOCK = 1_500_000


@dataclass(frozen=True)
class Term:
    """A lexicon entry; a stem also matches every word that it begins."""

    text: str
    stem: bool
    weight: float
    fuzzy_weight: float = 0.0


class Matcher:
    """The transition table of the lexicon's trie intersected with its Levenshtein automata.

    A state is a set of (trie node, edits so far).  The first character of a
    word must be right.  Stems are matched exactly.
    """

    def __init__(self, terms: list[Term]):
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        word_at: dict[int, int] = {}
        stem_at: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for char in term.text:
                if char not in children[node]:
                    children[node][char] = len(children)
                    children.append({})
                node = children[node][char]
            (stem_at if term.stem else word_at)[node] = number
        alphabet = sorted({c for term in terms for c in term.text})
        # class 0 ends a word, 1 is any other character of a word
        self.classes = np.zeros(0x10000, np.uint16)
        self.classes[[i for i in range(0x10000) if chr(i).isalnum()]] = 1
        for i, char in enumerate(alphabet):
            self.classes[min(ord(char), 0xFFFF)] = i + 2

        def after(state: frozenset, char: str | None) -> frozenset:
            found: dict[int, int] = {}

            def reach(node: int, edits: int) -> None:
                if edits < found.get(node, 2):
                    found[node] = edits

            for node, edits in state:
                below = children[node]
                if char in below:
                    reach(below[char], edits)
                if edits == 0 and node:
                    reach(node, 1)  # a character too many
                    for child in below.values():
                        reach(child, 1)  # a wrong character
                        if char in children[child]:
                            reach(children[child][char], 1)  # a missing character
            return frozenset(found.items())

        start = frozenset({(0, 0)})
        numbers, states, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        at = 0
        while at < len(states):
            row = [0]
            for char in [None, *alphabet]:
                to = after(states[at], char) if at else frozenset()
                if to not in numbers:
                    numbers[to] = len(states)
                    states.append(to)
                row.append(numbers[to])
            rows.append(row)
            at += 1
        self.table = np.array(rows, np.int32)
        self.word = np.full(len(states), -1, np.int32)
        self.edits = np.zeros(len(states), np.int8)
        self.stem = np.full(len(states), -1, np.int32)
        for number, state in enumerate(states):
            for node, edits in sorted(state, key=lambda x: (-x[1], x[0])):  # an exact match comes last and stays
                if edits == 0 and node in stem_at:
                    self.stem[number] = stem_at[node]
                last_missing = [c for c in children[node].values() if c in word_at] if edits == 0 else []
                for end, used in [(c, 1) for c in last_missing] + [(node, edits)]:
                    if end in word_at and (not used or len(terms[word_at[end]].text) >= FUZZY_LENGTH):
                        self.word[number], self.edits[number] = word_at[end], used

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, term number and edits of every hit in a lower-case text, in order of the starts."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        classes = np.append(self.classes[np.minimum(points, 0xFFFF)], np.uint16(0))
        inside = classes > 0
        start = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        at, state = start.copy(), np.ones(len(start), np.int32)
        found = []
        while len(at):
            here = classes[at]
            over = here == 0
            hit = over & (self.word[state] >= 0)
            if hit.any():
                found.append((start[hit], self.word[state[hit]], self.edits[state[hit]]))
            state = self.table[state, here]
            stems = self.stem[state] >= 0
            if stems.any():
                found.append((start[stems], self.stem[state[stems]], np.zeros(int(stems.sum()), np.int8)))
            on = (state > 0) & ~stems
            start, at, state = start[on], at[on] + 1, state[on]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int8)
        where, term, edits = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(where, kind="stable")
        return where[order], term[order], edits[order]


def _blocks(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in blocks of bounded length with their numbers; long ones are cut between words."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        at = 0
        while True:
            end = at + BLOCK
            if end < len(text):
                while end < len(text) and text[end].isalnum():
                    end += 1
            part = text[at:end] if at or end < len(text) else text
            numbers.append(number)
            parts.append(part)
            size += len(part) + 1
            if size >= BLOCK:
                yield numbers, parts
                numbers, parts, size = [], [], 0
            at = end
            if at >= len(text):
                break
    if parts:
        yield numbers, parts


def hits(matcher: Matcher, texts: list[str | None]) -> Iterator[tuple[int, Term, int, float]]:
    """Text number, term, edits and weight left by its context, of every lexicon hit in the texts."""
    for numbers, parts in _blocks([(t or "").lower() for t in texts]):
        block = "\n".join(parts)
        begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
        where, term, edits = matcher.find(block)
        owner = np.searchsorted(begins, where, side="right") - 1
        for at, t, e, o in zip(where.tolist(), term.tolist(), edits.tolist(), owner.tolist()):
            low, high = int(begins[o]), int(begins[o + 1]) - 1
            yield numbers[o], matcher.terms[t], e, context_factor(block[max(low, at - WINDOW) : at], block[at : min(high, at + WINDOW)])


def context_factor(before: str, after: str) -> float:
    """1 for plain use of a word, less where the text around it quotes or reports it."""
    factor = 1.0
    for opening, closing in _QUOTES.items():
        opened = before.rfind(opening)
        if opened >= 0 and closing in after and (closing not in before[opened + 1 :]) and (
            opening != closing or before.count(opening) % 2
        ):
            factor = QUOTED
    return factor * (REPORTED if _REPORTS.search(before[-25:]) else 1.0)


def scores(matcher: Matcher, texts: list[str | None]) -> np.ndarray:
    """Chance that each text is toxic: hits count as independent evidence, each term once."""
    best: list[dict[str, float]] = [{} for _ in texts]
    for number, term, edits, factor in hits(matcher, texts):
        weight = factor * (term.fuzzy_weight if edits else term.weight)
        known = best[number]
        known[term.text] = max(known.get(term.text, 0.0), weight)
    return np.array([1 - (1 - NO_HIT) * math.prod(1 - w for w in known.values()) for known in best])


def learn_terms(texts: DataFrame) -> list[Term]:
    """The lexicon of labelled texts (columns ``text``, ``toxic``), by a bound on chance.

    A term is taken if the share of toxic documents among those that hold it
    could not come about by chance even once among all terms.  A stem is joined
    by the toxic words that it begins, as only whole words are found misspelled.
    """
    total = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not total[1] or total[1] == total[0]:
        return []
    base = total[1] / total[0]
    # a document counts once for each term; 0 marks a word and 1 the beginning of a longer one
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    marked = F.transform(
        words,
        lambda w: F.array(
            F.concat(F.lit("0"), w),
            *(F.when(F.length(w) > n, F.concat(F.lit("1"), F.substring(w, 1, n))) for n in STEM_LENGTHS),
        ),
    )
    terms = (
        texts.select("toxic", F.explode(F.array_distinct(F.flatten(marked))).alias("term"))
        .where("length(term) > 3")
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .where("n > 2")
    )
    counted = materialize(terms)
    share = F.col("toxic") / F.col("n")
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    strength = F.col("n") * (share * F.log(share / base) + rest)
    least = math.log(max(1, counted.count())) + 1
    strong = (
        counted.where((F.col("toxic") > 0) & (share > base))
        .select("term", "n", "toxic", strength.alias("strength"))
        .where((F.col("strength") > least) & (share > 0.5))
        .orderBy(F.desc("strength"), "term")
        .limit(20 * LEXICON_TERMS)
        .collect()
    )
    chosen: dict[str, Term] = {}
    # of words and beginnings that explain the same documents, the longest beginning is the most exact
    strong.sort(key=lambda r: (-round(r.strength, 1), -len(r.term), r.term))
    for row in strong:
        text, stem = row.term[1:], row.term[0] == "1"
        if len(chosen) < LEXICON_TERMS and not any(
            text.startswith(t) if chosen[t].stem else stem and t.startswith(text) for t in chosen
        ):
            chosen[text] = Term(text, stem, (row.toxic + 0.5) / (row.n + 1))
    stems = [t for t, term in chosen.items() if term.stem]
    begun = F.lit(False)
    for n in STEM_LENGTHS:  # a term's first character is its mark
        begun |= F.substring("term", 2, n).isin([s for s in stems if len(s) == n])
    whole = counted.where(F.col("term").startswith("0") & (F.length("term") > FUZZY_LENGTH) & (share > 0.5) & begun).collect()
    discard(counted)
    return [*chosen.values(), *(Term(r.term[1:], False, (r.toxic + 0.5) / (r.n + 1)) for r in whole)]


def _without_copies(texts: DataFrame) -> DataFrame:
    """One of each group of near copies, as copies of one text would make all its words look telling.

    Each of a text's :data:`SIGNATURES` condenses the smallest of its word pairs
    by four hashes.  Near copies agree in one of them at least; texts that share
    a few words or phrases hardly ever do.
    """

    @F.pandas_udf("array<long>")
    def signed(some: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(some), 500):
            hashes, counts = word_hashes(some.iloc[at : at + 500].tolist())
            pairs, starts = pair_hashes(hashes, counts)[1], np.cumsum(counts) - counts
            chance = np.random.default_rng(0)
            signatures = np.zeros((len(counts), SIGNATURES), np.uint64)
            for i in range(4 * SIGNATURES):
                factor = chance.integers(2**63, dtype=np.uint64) | np.uint64(1)
                smallest = np.minimum.reduceat((pairs ^ (pairs >> np.uint64(29))) * factor, starts)
                signatures[:, i // 4] = signatures[:, i // 4] * np.uint64(0x9E3779B97F4A7C15) + smallest
            found += list(signatures.view(np.int64))
        return pd.Series(found, dtype=object)

    marked = texts.withColumn("__signatures", signed("text"))
    for i in range(SIGNATURES):
        marked = marked.withColumn("__one", F.col("__signatures")[i]).dropDuplicates(["__one", "toxic"])
    return marked.select(*texts.columns)


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> Matcher:
    """A matcher learned from at most about :data:`LEARNING_DOCUMENTS` labelled documents.

    ``labels`` has ``key`` and ``toxic`` (0 or 1); repeated and null labels are
    left out.  How much a misspelled term counts is measured on the documents
    that hold no exact term.  Without toxic labels the lexicon is empty.
    """
    known = (
        labels.where(F.col("toxic").isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__key"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    share = min(1.0, LEARNING_DOCUMENTS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("__key"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = docs.select(F.col(key).alias("__key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(
        F.broadcast(chosen), "__key"
    )
    sample = materialize(_without_copies(labelled.select("text", "toxic")))
    terms = learn_terms(sample)
    if not terms:
        discard(sample)
        return Matcher([])
    matcher = Matcher(terms)

    def misspelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            exact, fuzzy = set(), set()
            for number, term, edits, _ in hits(matcher, pdf["text"].tolist()):
                fuzzy.add((number, term.text)) if edits else exact.add(number)
            rows = [(t, int(pdf["toxic"].iloc[n])) for n, t in fuzzy if n not in exact]
            yield pd.DataFrame(rows, columns=["term", "toxic"])

    seen = {
        r.term: (r.toxic, r.n)
        for r in sample.mapInPandas(misspelled, "term string, toxic int")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    }
    discard(sample)
    # an unseen misspelling counts half; misspellings that clean documents hold count less
    weights = {t.text: (seen.get(t.text, (0, 0))[0] + 1) / (seen.get(t.text, (0, 0))[1] + 2) for t in terms}
    return Matcher([Term(t.text, t.stem, t.weight, min(t.weight, weights[t.text])) for t in terms])


def score(docs: DataFrame, matcher: Matcher, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1; null and empty texts get that of a text without hits."""
    shared = docs.sparkSession.sparkContext.broadcast(matcher)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(shared.value, texts.tolist()), dtype="float64")

    return docs.withColumn(into, scored(F.col(text)))
