"""Distinct random segmentations of texts into the pieces of a SentencePiece model, for subword regularisation.

All ways to cut a text into pieces form a lattice; its paths are weighted by their pieces' probabilities. Samples are drawn
without replacement by perturbing path weights with Gumbel noise and searching for the best ones: the first is a path
drawn word by word, and what is left of the lattice splits into regions that leave that path at a given word. The noise of
a region's best path is drawn from the region's exact weight, so always expanding the best region yields the samples in
order, each different from all before. Draws depend on a row's key alone.
"""

from __future__ import annotations

import bisect
import itertools
import math
import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pillarlens import session
from pillarlens.llm import wordhash

DEFAULT_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Log-probability of one byte of a character that has no piece.
BYTE_WEIGHT = -12.0
# Shares of a word's weight up to this are rounding errors: no segmentation is left.
NOTHING = 1e-11
# Text whose words are weighed together. Tables take about 120 bytes per character of its different words.
BATCH_BYTES = 1 << 20
# Segmentations decoded at a time.
DECODED_ROWS = 256
NONE = -(1 << 30)
# Leaves the 20 leading bits of a hash.
LEADING = np.uint64(44)


class Vocabulary:
    """Pieces by hash. A BPE model scores a piece by its merge rank r; by Zipf's law its probability is taken as ~ 1 / (r + 3)."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.processor.get_piece_size()
        ids = [i for i in range(n) if not (self.processor.is_byte(i) or self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_unused(i))]
        pieces = [self.processor.id_to_piece(i) for i in ids]
        self.first_byte = self.processor.piece_to_id("<0x00>")
        self.longest = max(map(len, pieces))
        hasher = wordhash.SpanHasher(char_values(char_codes("".join(pieces))))
        sizes = np.array([len(p) for p in pieces])
        starts = np.cumsum(sizes) - sizes
        hashes = np.zeros(len(pieces), np.uint64)
        for length in range(1, self.longest + 1):
            hashes[sizes == length] = hasher.runs(length)[starts[sizes == length]]
        order = np.argsort(hashes)
        # A piece that merges never make has a score far below all ranks; it counts as the last one.
        weight = 1 / (3.0 - np.maximum([self.processor.get_score(i) for i in ids], -n))
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.ids = np.array(ids, np.int32)[order]
        self.weights = np.log(weight / weight.sum())[order].astype(np.float32)
        # Place of the first hash with given leading bits, and the most hashes that share those bits.
        leading, first, shared = np.unique(hashes[order] >> LEADING, return_index=True, return_counts=True)
        self._first = np.zeros(1 << 20, np.int32)
        self._first[leading] = first
        self._used = np.zeros(1 << 20, bool)
        self._used[leading] = True
        self._shared = int(shared.max())
        # What each piece stands for; None if it takes the library to tell, as for one of several bytes of a character.
        self._texts: list[str | None] = [None] * n
        for i, piece in zip(ids, pieces, strict=True):
            self._texts[i] = piece.replace(SPACE, " ")
        self._texts[self.first_byte : self.first_byte + 128] = map(chr, range(128))

    def decode(self, pieces: list[int]) -> str:
        """The text of a sequence of pieces, as the library decodes it."""
        texts = [self._texts[i] for i in pieces]
        if not texts or None in texts or texts[0][0] != " " or "".join(texts[:2])[1:2] in ("", " "):
            return self.processor.decode(pieces)
        return "".join(texts)[1:]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their places in this table."""
        # Most hashes are ruled out by a table that fits in the processor's cache.
        start = (hashes >> LEADING).astype(np.int64)
        at = np.flatnonzero(self._used[start])
        place, hashes = self._first[start[at]], hashes[at]
        for _ in range(self._shared - 1):
            place += self.hashes[place] < hashes
        known = self.hashes[place] == hashes
        return at[known], place[known]


def char_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def char_values(codes: np.ndarray) -> np.ndarray:
    return wordhash.mix(codes.astype(np.uint64) + np.uint64(977))


class Lattices:
    """The lattices of all words of a batch of texts; equal words share one."""

    def __init__(self, vocabulary: Vocabulary, texts: list[str]):
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        self.codes = char_codes("".join(marked))
        self.bounds = np.cumsum([0, *map(len, marked)])
        space = np.concatenate([[False], self.codes == ord(SPACE)])
        begins = space[1:] & ~space[:-1]
        begins[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        self.starts = np.flatnonzero(begins)
        self.sizes = np.diff(np.concatenate([self.starts, [len(self.codes)]]))
        self.first = np.searchsorted(self.starts, self.bounds)
        hasher = wordhash.SpanHasher(char_values(self.codes))
        _, one, same = np.unique(hasher(self.starts, self.starts + self.sizes), return_index=True, return_inverse=True)
        order = np.argsort(-self.sizes[one], kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.word, begin, size = rank[same], self.starts[one][order], self.sizes[one][order]
        self._weigh(vocabulary, begin, size)

    def _weigh(self, vocabulary: Vocabulary, begin: np.ndarray, size: np.ndarray) -> None:
        """For every end position of every word: the pieces that end there, and their shares of all paths to it.

        Words are in order of falling length, so those that reach a position come first. Pieces are listed node by node, the
        shortest first: about two end at a character, far fewer than there are lengths."""
        reach = np.searchsorted(-size, -np.arange(1, size.max(initial=0) + 1), "right")
        self.base = np.concatenate([[0, 0], np.cumsum(reach)])
        n = int(reach.sum())
        # The words' characters side by side: the word of each, its position there (from 1) and its node.
        word = np.repeat(np.arange(len(size)), size)
        position = np.arange(1, n + 1) - np.repeat(np.cumsum(size) - size, size)
        node = self.base[position] + word
        codes = self.codes[begin[word] + position - 1]
        hasher = wordhash.SpanHasher(char_values(codes))
        ends, places = [], []
        for length in range(1, min(vocabulary.longest, len(reach)) + 1):
            long_enough = int(size[: reach[length - 1]].sum())
            found, place = vocabulary.find(hasher.runs(length, long_enough))
            last = found + length - 1
            inside = position[last] >= length
            ends.append(last[inside])
            places.append(place[inside])
        bare = np.ones(n, bool)
        bare[ends[0] if ends else []] = False
        bare = np.flatnonzero(bare)
        code = codes[bare].astype(np.int64)
        groups = [(1, bare, np.where(code < 128, vocabulary.first_byte + code, -code), BYTE_WEIGHT * (1 + (code > 127) + (code > 2047) + (code > 65535)))]
        groups += [(k, e, vocabulary.ids[p], vocabulary.weights[p]) for k, (e, p) in enumerate(zip(ends, places, strict=True), 1)]
        free = np.zeros(n + 1, np.int64)
        for _, end, _, _ in groups:
            free[node[end] + 1] += 1
        self.options = np.cumsum(free)
        free = self.options[:-1].copy()
        self.ids, self.lengths = np.empty(self.options[-1], np.int32), np.empty(self.options[-1], np.int32)
        self.weights, before = np.empty(self.options[-1], np.float32), np.empty(self.options[-1], np.int64)
        for length, end, ids, weights in groups:
            to = node[end]
            at = free[to]
            free[to] = at + 1
            self.ids[at], self.weights[at], self.lengths[at] = ids, weights, length
            # The node that a piece goes on from; the last one stands for the beginning of every word.
            before[at] = np.where(position[end] == length, n, self.base[position[end] - length] + word[end])
        # Log-weights of all paths to every node.
        self.sums = np.zeros(n + 1)
        for p, k in enumerate(reach, 1):
            first = self.options[self.base[p] : self.base[p] + k + 1]
            at = slice(first[0], first[-1])
            paths = self.weights[at] + self.sums[before[at]]
            top = np.maximum.reduceat(paths, first[:-1] - first[0])
            shares = np.exp(paths - np.repeat(top, np.diff(first)))
            self.sums[self.base[p] : self.base[p] + k] = top + np.log(np.add.reduceat(shares, first[:-1] - first[0]))
        count = np.diff(self.options)
        self.chances = np.exp(self.weights + self.sums[before] - np.repeat(self.sums[:-1], count))
        passed = np.concatenate([[0.0], np.cumsum(self.chances)])
        self.shares = (passed[1:] - np.repeat(passed[self.options[:-1]], count)).astype(np.float32)
        self.shares[self.options[1:] - 1] = 1
        self.total = self.sums[self.base[size] + np.arange(len(size))]

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path through every word: the piece that begins at each character, and each word's log-probability."""
        pieces = np.full(len(self.codes), NONE, np.int32)
        logs = -self.total[self.word].astype(float)
        at, left, word = np.arange(len(self.word)), self.sizes.copy(), self.word
        step = 0
        while len(at):
            option = self.options[self.base[left] + word]
            chance = (wordhash.mix(seeds[at] + np.uint64(step)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            passed = np.flatnonzero(self.shares[option] <= chance)
            while len(passed):
                option[passed] += 1
                passed = passed[self.shares[option[passed]] <= chance[passed]]
            logs[at] += self.weights[option]
            left = left - self.lengths[option]
            pieces[self.starts[at] + left] = self.ids[option]
            more = np.flatnonzero(left)
            at, left, word, step = at[more], left[more], word[more], step + 1
        return pieces, np.minimum(logs, 0)

    def draw_other(self, at: int, seen: list[tuple[list[int], float]], rng: random.Random) -> tuple[np.ndarray, float]:
        """A random path through word `at` that is none of those seen, however little weight the others have.

        A seen path is given by the places where its pieces begin, the last first, and its probability. At each step the
        weight of the seen paths that would still be followed is taken off their piece."""
        word, left = int(self.word[at]), int(self.sizes[at])
        pieces, log, followed = np.full(left, NONE, np.int32), -float(self.total[word]), seen
        while left:
            node = self.base[left] + word
            first, last = self.options[node : node + 2].tolist()
            lengths, chance = self.lengths[first:last].tolist(), self.chances[first:last].tolist()
            open_to = chance.copy()
            for cuts, share in followed:
                open_to[lengths.index(left - cuts[0])] -= share
            open_to = [o if o >= NOTHING * c else 0.0 for o, c in zip(open_to, chance, strict=True)]
            if any(open_to):
                pick = min(bisect.bisect_right(list(itertools.accumulate(open_to)), rng.random() * sum(open_to)), len(chance) - 1)
            else:
                pick = chance.index(max(chance))
            followed = [(cuts[1:], share / chance[pick]) for cuts, share in followed if left - cuts[0] == lengths[pick]]
            log += float(self.weights[first + pick])
            left -= lengths[pick]
            pieces[left] = self.ids[first + pick]
        return pieces, min(log, 0.0)


def begins(pieces: np.ndarray) -> list[int]:
    """The places where the pieces of a path begin, the last first."""
    return np.flatnonzero(pieces != NONE)[::-1].tolist()


def samples(lattices: Lattices, text: int, draws: list[tuple[np.ndarray, np.ndarray]], seed: int) -> list[tuple[np.ndarray, float, float]]:
    """Distinct segmentations of one text, one per draw if there are so many: (pieces, log-probability, inclusion score).

    The inclusion score is the probability that a segmentation is among the samples, given the first one left out."""
    lo, hi = lattices.first[text : text + 2]
    begin, end = lattices.bounds[text : text + 2]
    if lo == hi:
        return [(np.zeros(0, np.int32), 0.0, 1.0)]
    rng = random.Random(seed)
    noise = np.random.Generator(np.random.PCG64(seed))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    # Regions of the lattice: the best perturbed weight in each, the word and the path it leaves there, and for all words
    # the noise over their weight (as logarithms), which the bound turns into perturbed weights.
    regions: list[list] = []

    def add(costs: np.ndarray, bound: float, path: int, since: int) -> None:
        regions.append([-np.inf, 0, costs, bound, path, since])
        rank(regions[-1])

    def rank(region: list) -> None:
        costs, bound = region[2:4]
        region[1] = int(costs.argmin()) if len(costs) else 0
        region[0] = -float(np.logaddexp(-bound, costs[region[1]])) if len(costs) else -np.inf

    def leave(path: int, since: int, bound: float) -> None:
        logs = found[path][1]
        before = np.cumsum(logs)[since:] - logs[since:]
        logs = logs[since:]
        with np.errstate(all="ignore"):
            costs = np.log(noise.exponential(size=len(logs)) / -np.expm1(logs)) - before
        costs[~(logs < -NOTHING)] = np.inf
        add(costs, bound, path, since)

    bound = -np.log(noise.exponential())
    found.append((draws[0][0][begin:end], draws[0][1][lo:hi]))
    leave(0, 0, bound)
    taken: dict[tuple[int, int], list[tuple[list[int], float]]] = {}
    threshold = -np.inf
    for number in range(1, len(draws) + 1):
        region = max(regions, key=lambda r: r[0])
        bound = threshold = region[0]
        if number == len(draws) or bound == -np.inf:
            break
        path, word = region[4], region[5] + region[1]
        a = lattices.starts[lo + word] - begin
        b = a + lattices.sizes[lo + word]
        seen = taken.setdefault((path, word), [(begins(found[path][0][a:b]), math.exp(found[path][1][word]))])
        other, log = lattices.draw_other(lo + word, seen, rng)
        pieces, logs = draws[number][0][begin:end].copy(), draws[number][1][lo:hi].copy()
        pieces[:a], pieces[a:b] = found[path][0][:a], other
        logs[:word], logs[word] = found[path][1][:word], log
        found.append((pieces, logs))
        seen.append((begins(other), math.exp(log)))
        left = 1 - sum(share for _, share in seen)
        region[2][region[1]] = np.inf
        rank(region)
        if left > NOTHING:
            mass = found[path][1][:word].sum() + np.log(left)
            add(np.log([noise.exponential()]) - mass, bound, path, word)
        leave(number, word + 1, bound)
    result = []
    for pieces, logs in found:
        total = float(logs.sum())
        score = 1.0 if threshold == -np.inf else float(-np.expm1(-np.exp(min(total - threshold, 700))))
        result.append((pieces[pieces != NONE], total, score))
    return result


def spelled(pieces: np.ndarray, first_byte: int) -> np.ndarray:
    """pieces with each character that has none (a negative code point) replaced by its bytes' pieces."""
    if not len(pieces) or pieces.min() >= 0:
        return pieces
    return np.array([i for p in pieces.tolist() for i in ([p] if p >= 0 else [first_byte + b for b in chr(-p).encode()])], np.int32)


def shared_model(df: DataFrame, model_file: str | None) -> Broadcast[bytes]:
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def decode_pieces(rows: DataFrame, model_file: str | None = None) -> DataFrame:
    """rows with text, decoded from the little-endian 32-bit piece ids in column ids, which is left out. Null ids give a null text."""
    session.ship_package(rows.sparkSession)
    shared = shared_model(rows, model_file)
    kept = rows.drop("ids", "text")
    names = [*kept.columns, "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, DECODED_ROWS):
                *columns, ids = batch.slice(lo, DECODED_ROWS).columns
                texts = [None if i is None else processor.decode(np.frombuffer(i, "<i4").tolist()) for i in ids.to_pylist()]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names)

    return rows.select(*kept.columns, "ids").mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())]))


def sample_segmentations(docs: DataFrame, model_file: str | None = None, count: int = 2, with_ids: bool = True) -> DataFrame:
    """`count` different segmentations per row: doc_id, sample (from 0), n_pieces, ids_crc32, log_prob, inclusion, text_crc32, ids.

    ids holds piece ids as little-endian 32-bit integers (null unless with_ids); decode_pieces restores the text from
    them, and text_crc32 is the checksum of that text. A text with fewer segmentations gives fewer rows. A null or empty text has one, without pieces. Rows with equal
    doc_id and text get equal samples."""
    session.ship_package(docs.sparkSession)
    shared = shared_model(docs, model_file)
    names = ["doc_id", "sample", "n_pieces", "ids_crc32", "log_prob", "inclusion", "text_crc32", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            ids, keys = batch.column(0).to_pylist(), batch.column(2).to_numpy().view(np.uint64)
            for lo, hi in wordhash.chunks(batch.column(1), BATCH_BYTES):
                lattices = Lattices(vocabulary, [t or "" for t in batch.column(1).slice(lo, hi - lo).to_pylist()])
                nth = np.arange(len(lattices.starts)) - np.repeat(lattices.first[:-1], np.diff(lattices.first))
                seeds = wordhash.mix(np.repeat(keys[lo:hi], np.diff(lattices.first)) + nth.astype(np.uint64))
                draws = [lattices.draw(seeds + np.uint64(s << 32)) for s in range(count)]
                rows = []
                for i in range(hi - lo):
                    for s, (pieces, log, score) in enumerate(samples(lattices, i, draws, int(keys[lo + i]))):
                        pieces = spelled(pieces, vocabulary.first_byte)
                        made, text = pieces.tobytes(), vocabulary.decode(pieces.tolist())
                        rows.append((ids[lo + i], s, len(pieces), zlib.crc32(made), log, score, zlib.crc32(text.encode()), made if with_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    schema = "doc_id long, sample int, n_pieces long, ids_crc32 long, log_prob double, inclusion double, text_crc32 long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id")).mapInArrow(run, schema)
