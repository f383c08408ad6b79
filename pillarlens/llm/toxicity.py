"""Toxicity of documents from lexicon terms, misspelled ones included, read in their context.

The lexicon is learned from labelled documents. Its trie is intersected with the Levenshtein automaton for one edit,
which gives a table of states that all words of a batch walk at once. Around each hit a window of text decides whether
it is quoted; counts of quoted and unquoted hits then make the document's score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.llm import arrow
from pillarlens.llm.labelled import fit_logistic, labelled_sample, sigmoid

# Labelled documents that lexicon and score are fitted on, at most.
SAMPLE_ROWS = 12_000
# Terms of one automaton, whose size grows with them; more terms take several.
AUTOMATON_TERMS = 400
# Shorter terms must be spelled exactly.
LEAST_MISSPELLED = 5
# Characters on either side of a hit in which quotation marks and other hits count.
WINDOW = 80
# Quotation marks that open, and those that close each. Apostrophes inside words are no marks.
CLOSED_BY = {'"': '"', "“": "”", "„": "“”", "«": "»", "‹": "›", "‘": "’"}
MARK = re.compile(r'["“”„«»‹›\n]|(?<!\w)[‘’]|[‘’](?!\w)')
_LETTERS = np.array([chr(c).isalnum() for c in range(65536)])


class Automaton(NamedTuple):
    """States reached by letter class; outcome: 0 no term, 1 a misspelled term, 2 a term."""

    classes: np.ndarray
    moves: np.ndarray
    outcome: np.ndarray


class ToxicityModel(NamedTuple):
    automata: list[Automaton]
    weights: np.ndarray
    terms: list[str]


def learn_terms(sample: DataFrame) -> list[str]:
    """Words that toxic documents use far more often than others.

    A word counts once for each pair of words around it, so that copies of a document don't add up."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]{3,40})"), F.lit(1))
    placed = F.expr("transform(words, (w, i) -> struct(w as term, xxhash64(get(words, i - 1), get(words, i + 1)) as place))")
    found = sample.select("label", words.alias("words")).select("label", F.explode(placed).alias("w"))
    counts = (
        found.groupBy("w.term", "w.place").agg(F.min("label").alias("toxic"))
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    )
    share = F.greatest(F.lit(0.02), F.least(F.lit(0.5), F.lit(sample.agg(F.avg("label")).first()[0] or 0.0)))
    # Log-likelihood gain of the word's own share of toxic places over the sample's share.
    p = F.col("toxic") / F.col("n")
    gain = F.col("toxic") * F.log(p / share) + (F.col("n") - F.col("toxic")) * F.log((1 - p + 1e-9) / (1 - share))
    strong = counts.filter("toxic >= 4 and toxic * 2 > n").withColumn("gain", gain).filter("gain > 9")
    return [r.term for r in strong.orderBy(F.desc("gain"), "term").collect()]


def build_automaton(terms: list[str]) -> Automaton:
    """Intersect the terms' trie with the automaton of up to one inserted, missing or replaced letter."""
    trie: list[dict[str, int]] = [{}]
    final: list[int] = [0]  # length of the term that ends at a node
    depth_to_go: list[int] = [0]  # longest term below a node
    for term in terms:
        node = 0
        for ch in term:
            depth_to_go[node] = max(depth_to_go[node], len(term))
            if ch not in trie[node]:
                trie[node][ch] = len(trie)
                trie.append({})
                final.append(0)
                depth_to_go.append(0)
            node = trie[node][ch]
        final[node] = len(term)
        depth_to_go[node] = max(depth_to_go[node], len(term))

    def closed(pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add what a left-out letter reaches; keep the fewest edits per node."""
        best: dict[int, int] = {}
        for node, edits in pairs | {(nxt, 1) for node, edits in pairs if not edits for nxt in trie[node].values()}:
            if (not edits or depth_to_go[node] >= LEAST_MISSPELLED) and edits < best.get(node, 2):
                best[node] = edits
        return frozenset(best.items())

    letters = sorted({ch for term in terms for ch in term})
    classes = np.where(_LETTERS, 1, 0).astype(np.int16)
    for i, ch in enumerate(letters):
        if ord(ch) < 65536:
            classes[ord(ch)] = i + 2
    start = closed({(0, 0)})
    states, moves, queue = {frozenset(): 0, start: 1}, [np.zeros(len(letters) + 2, np.int32)], [start]
    for state in queue:
        row = np.zeros(len(letters) + 2, np.int32)
        changed = {(node, 1) for node, edits in state if not edits} | {(n, 1) for node, e in state if not e for n in trie[node].values()}
        for c, ch in enumerate(["", *letters], 1):
            to = closed(changed | {(trie[node][ch], edits) for node, edits in state if ch in trie[node]})
            if to not in states:
                states[to] = len(states)
                queue.append(to)
            row[c] = states[to]
        moves.append(row)
    ends = [max([0, *(2 - e for node, e in s if final[node] and (not e or final[node] >= LEAST_MISSPELLED))]) for s in states]
    return Automaton(classes, np.stack(moves), np.array(ends, np.int8))


def find_terms(automaton: Automaton, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and outcome (1 misspelled, 2 exact) of every word in a text of code points that is a term."""
    classes = np.concatenate([automaton.classes[np.minimum(codes, 65535)], [0]])
    inside = np.concatenate([[False], classes > 0])
    word = np.flatnonzero(inside[1:] & ~inside[:-1])
    state, at = np.ones(len(word), np.int32), word.copy()
    found = []
    while len(word):
        letter = classes[at]
        ended = letter == 0
        hit = ended & (automaton.outcome[state] > 0)
        found.append((word[hit], at[hit], automaton.outcome[state[hit]]))
        state = np.where(ended, 0, automaton.moves[state, letter])
        alive = state > 0
        word, state, at = word[alive], state[alive], at[alive] + 1
    starts, ends, outcome = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
    order = np.argsort(starts)
    return starts[order], ends[order], outcome[order]


def build_automata(terms: list[str]) -> list[Automaton]:
    """Automata that share out the terms, in order of spelling so that each one's terms have common beginnings."""
    terms = sorted(terms)
    return [build_automaton(terms[i : i + AUTOMATON_TERMS]) for i in range(0, max(len(terms), 1), AUTOMATON_TERMS)]


def find_all_terms(automata: list[Automaton], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As find_terms, over several automata: a word that is a term of one and misspells one of another counts as a term."""
    starts, ends, outcome = (np.concatenate(x) for x in zip(*(find_terms(a, codes) for a in automata), strict=True))
    order = np.lexsort((-outcome, starts))
    first = order[np.diff(starts[order], prepend=-1) > 0]
    return starts[first], ends[first], outcome[first]


def quotations(text: str) -> list[tuple[int, int]]:
    """Places of the opening and closing mark of every quotation that ends on the line it begins on."""
    found: list[tuple[int, int]] = []
    opened: dict[str, int] = {}
    for match in MARK.finditer(text):
        mark, at = match[0], match.start()
        if mark == "\n":
            opened.clear()
        elif ends := [place for opening, place in opened.items() if mark in CLOSED_BY[opening]]:
            found.append((max(ends), at))
            # Quotations inside this one that never closed end with it.
            opened = {opening: place for opening, place in opened.items() if place < max(ends)}
        elif mark in CLOSED_BY:
            opened[mark] = at
    return found


def quoted(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which hits of one text, in order, stand in a quotation whose marks are both inside the window."""
    inside = np.zeros(len(starts), bool)
    marks = np.array(quotations(text), int).reshape(-1, 2)
    first, last = np.searchsorted(starts, marks[:, 0]), np.searchsorted(starts, marks[:, 1])
    for i in np.flatnonzero(first < last):
        hits = slice(first[i], last[i])
        inside[hits] |= (starts[hits] - marks[i, 0] <= WINDOW) & (marks[i, 1] - ends[hits] < WINDOW)
    return inside


def text_features(automata: list[Automaton], texts: pa.Array) -> np.ndarray:
    """Per text: exact, misspelled and quoted hits, the most hits in one window, and hits per hundred characters."""
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    text = "\0".join(lowered)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    bounds = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    starts, ends, outcome = find_all_terms(automata, codes)
    row = np.searchsorted(bounds, starts, "right") - 1
    n = len(lowered)
    inside = np.zeros(len(starts), bool)
    for i in np.unique(row):
        hits = slice(*np.searchsorted(row, [i, i + 1]))
        inside[hits] = quoted(lowered[i], starts[hits] - bounds[i], ends[hits] - bounds[i])
    plain = ~inside
    near = np.searchsorted(starts, np.minimum(ends + WINDOW, bounds[row + 1])) - np.searchsorted(starts, np.maximum(starts - WINDOW, bounds[row]))
    peak = np.zeros(n)
    np.maximum.at(peak, row[plain], near[plain])
    exact, near_miss, cited = (np.bincount(row[m], minlength=n) for m in (plain & (outcome == 2), plain & (outcome == 1), inside))
    rate = (exact + near_miss) / np.maximum(np.diff(bounds), 50) * 100
    return np.column_stack([np.log1p(exact), exact > 0, np.log1p(near_miss), np.log1p(cited), np.log1p(peak), np.log1p(rate)]).astype(float)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn terms and score from at most sample_rows documents whose label is 1 (toxic) or 0."""
    session.ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, sample_rows)
    terms = learn_terms(sample)
    automata = build_automata(terms)

    def make():
        return lambda texts: [pa.array(list(text_features(automata, texts)), pa.list_(pa.float64()))]

    rows = arrow.with_text_columns(sample.select("text", "label"), make, "x array<double>").select("x", "label").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, 6))
    return ToxicityModel(automata, fit_logistic(x, rows["label"].to_numpy(float)), terms)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs with score, the probability that a document is toxic. A null or empty text scores as one without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        automata, weights, _ = shared.value
        return lambda texts: [sigmoid(weights[0] + text_features(automata, texts) @ weights[1:])]

    return arrow.with_text_columns(docs, make, "score double")
