"""Corpus operators on small rows built here: odd cases, brute force and exact round trips. All texts are made up."""

import array
import hashlib
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pillarlens.llm import (
    alignment, disclosure, licences, line_quality, near_duplicates, neighbours, packing, segmentations, site_lines, target_likeness,
    token_counts, toxicity, vocabulary, word_runs,
)

ODD = [None, "", " ", "a", "it's  'sub x", "a \n b", "<|endoftext|> b<|endoftext|>", "é ½ 3４ 🙂", "\ta\x0bb c", "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, and extra columns whose names clash with results."""
    rows = [(i, t, "n", 1.5, i) for i, t in enumerate([*ODD, "a"])]
    return spark.createDataFrame(rows, "doc_id long, text string, license string, score double, n_tokens long")


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(vocabulary.vocabulary_path())
    for r in token_counts.token_counts(docs).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.text or "").encode()) and r.over_limit == (r.n_tokens > 512)


def test_packing_restores_every_document(docs):
    library = Tokenizer.from_file(vocabulary.vocabulary_path())
    found, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, length=64, open_windows=4).collect():
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        found[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert b"".join(part for _, part in sorted(found[r.doc_id])) == array.array("I", ids).tobytes()
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("block", [1024, 6])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    """With small blocks, every list and group is dealt into parts."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, texts = random.Random(4), list(ODD)
    for group in range(6):
        base = prose(group).split()
        for _ in range(5):
            words = list(base)
            for _ in range(rng.randint(0, 9)):
                words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words).upper())
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    low = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame).collect()}
    assert [got[i].component_id for i in range(len(texts))] == low
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(400)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8)]
    rows += [(404, rows[7][1]), (405, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(vectors.filter("vec_id % 40 = 7 or vec_id > 399"), vectors).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    whole = [(i, np.array(v)) for i, v in rows if i < 400 or i == 404]
    right = 0
    for query, found in got.items():
        near = sorted((float(np.linalg.norm(v - dict(whole)[query])), i) for i, v in whole if i != query)[:10]
        right += len({i for _, i in near} & set(found))
    assert set(got) == {*range(7, 400, 40), 404} and got[7][0] == 404 and right >= 0.9 * 10 * len(got)


def test_site_lines(spark):
    pages = [(i, f"menu\nown {i}", "a") for i in range(6)] + [(6, "menu", "a"), (7, "menu\nother", None), (8, None, "a"), (9, "", "a")]
    frame = spark.createDataFrame(pages + [(9 + i, "copied\npage", "a") for i in range(1, 9)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in site_lines.drop_site_boilerplate(frame, max_share=0.5).collect()}
    assert got[0] == ("own 0", 1) and got[6] == ("menu", 0) and got[7] == ("menu\nother", 0)
    assert got[8] == (None, 0) and got[9] == ("", 0) and got[12] == ("copied\npage", 0)


@pytest.mark.parametrize("copies, changes", [(120, 1), (120, 4), (250, 2)])
def test_near_copies_of_a_page_keep_their_text(spark, copies, changes):
    """Made-up pages: articles of their own, and two articles that the site publishes many times with changed lines."""
    rng = random.Random(copies + changes)
    footer = "home\n" + prose(1, 12)
    texts = ["\n".join([prose(1000 * i + j, 8) for j in range(6)]) for i in range(1, 300)] + ["\n".join(["short", str(i)]) for i in range(50)]
    for article, n in ((1, copies), (2, 8)):
        lines = [prose(-1000 * article - j, 8) for j in range(20)]
        for i in range(n):
            changed = rng.sample(range(20), changes)
            texts.append("\n".join(prose(f"{article} {i} {j}", 8) if j in changed else line for j, line in enumerate(lines)))
    frame = spark.createDataFrame([(i, f"{t}\n{footer}", "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in site_lines.drop_site_boilerplate(frame).collect()}
    wrong = [i for i, t in enumerate(texts) if got[i] != (t.removeprefix("short\n"), 2 + t.startswith("short\n"))]
    assert not wrong


def test_licences(spark, docs):
    text = (licences.Path(licences.__file__).parent / "licences" / "MIT.txt").read_text()
    told = text.replace("<year> <copyright holders>", "2020 A. Person").upper()
    frame = spark.createDataFrame([(1, told), (2, text + " more"), (3, "x\nReleased under the MIT Licence!")], "doc_id long, text string")
    got = {r.doc_id: (r.license, r.notices) for r in licences.scan_licences(frame).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"])}
    assert all(r.license is None and r.notices == [] for r in licences.scan_licences(docs).collect())


def test_every_known_notice_is_found(spark):
    known = [(name, f"x\n* {n.format(said)}.\ny") for name, forms in licences.NAMES.items() for said in forms for n in licences.NOTICES]
    frame = spark.createDataFrame([(i, text, name) for i, (name, text) in enumerate(known)], "doc_id long, text string, name string")
    assert [r.text for r in licences.scan_licences(frame).collect() if r.notices != [r.name]] == []


def test_quality_rules(spark, docs):
    frame = spark.createDataFrame([(1, prose(1)), (2, "a b c " * 40), (3, None), (4, "x\nx\n#")], "doc_id long, text string")
    got = {r.doc_id: r for r in target_likeness.quality_rules(frame, frame.filter("doc_id = 1")).collect()}
    assert got[1].kept and not got[1].base_failed and got[2].base_failed and got[2].n_repeat_words == 120
    assert (got[4].n_dup_lines, got[4].n_symbols, got[4].word_chars) == (1, 1, 3) and got[3].n_words == 0
    assert target_likeness.quality_rules(docs, frame.limit(0)).count() == docs.count()


def test_toxicity_reads_misspellings_and_quotes(spark, docs):
    rows = [(i, prose(i) + (" grubblek " + prose(i + 900, 5) + " grubblek" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(90)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame)
    assert model.terms == ["grubblek"]
    new = [(1, prose(5000) + " grublek " + prose(5001, 4) + " grubblek"), (2, prose(5002)), (3, 'he said "grubblek" and left ' + prose(5003))]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > scores[3] and scores[2] < 0.5
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, toxicity.fit(docs, frame.limit(0))).collect())


@pytest.mark.parametrize("text, cited", [
    ("he said “hello”. you grubblek, don’t come back", 0), ("he said “you grubblek, don’t come back”", 1), ("‘you don’t, grubblek’", 1),
    ("„so ein grubblek“", 1), ("“a ‘b grubblek” c", 1), ("“open\ngrubblek”", 0), ('"a" grubblek "b"', 0), ('"' + "a " * 50 + '" grubblek "b"', 0),
    ("don’t, grubblek, don’t", 0), ("«" + "a " * 50 + "grubblek»", 0),
])
def test_only_open_quotations_hold_a_hit(text, cited):
    """Made-up sentences around a made-up term."""
    starts = np.array([text.index("grubblek")])
    assert toxicity.quoted(text, starts, starts + 8).tolist() == [bool(cited)]


def test_toxicity_of_a_text_does_not_depend_on_its_neighbours():
    """Made-up texts around a made-up term."""
    automaton = toxicity.build_automata(["grubblek"])
    texts = ["he said “", "grubblek grublek", "”, grubblek", None, "", "“grubblek”", "grubblek"]
    alone = [toxicity.text_features(automaton, toxicity.pa.array([t], "string"))[0] for t in texts]
    assert np.array_equal(toxicity.text_features(automaton, toxicity.pa.array(texts)), np.stack(alone))


def test_held_out_accuracy(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    texts, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.col("doc_id") % 3 == 0
    scored = line_quality.score_quality(texts, line_quality.fit(texts, labels.filter(~held_out)))
    right = scored.join(labels.filter(held_out), "doc_id").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95


def test_line_quality_of_odd_texts(spark, docs):
    field = line_quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in line_quality.score_quality(docs, field).collect())


def test_segmentations_restore_the_text(docs):
    with open(vocabulary.vocabulary_path().replace(vocabulary.DEFAULT_FILE, segmentations.DEFAULT_FILE), "rb") as f:
        library = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    texts, seen = {r.doc_id: r.text or "" for r in docs.collect()}, defaultdict(set)
    rows = segmentations.sample_segmentations(docs, count=3).collect()
    for r in rows:
        assert library.decode(np.frombuffer(r.ids, np.int32).tolist()) == texts[r.doc_id]
        assert bytes(r.ids) not in seen[r.doc_id] and 0 <= r.inclusion <= 1
        seen[r.doc_id].add(bytes(r.ids))
    assert set(seen) == set(texts) and sorted(rows) == sorted(segmentations.sample_segmentations(docs, count=3).collect())


def test_decoded_segmentations_equal_the_text(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    samples = segmentations.sample_segmentations(docs)
    rows = segmentations.decode_pieces(samples).collect()
    assert {r.doc_id for r in rows} == set(texts) and all(r.text == texts[r.doc_id] for r in rows)
    assert {r.text for r in segmentations.decode_pieces(samples.withColumn("ids", F.lit(None).cast("binary"))).collect()} == {None}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    for made in (packing.pack(none), near_duplicates.near_duplicates(none), site_lines.drop_site_boilerplate(none), token_counts.token_counts(none),
                 word_runs.collapse_runs(none), alignment.align_tokenizers(none), disclosure.find_personal_data(none)):
        assert made.count() == 0


def brute_runs(words, least_words, least_periods=3):
    """All runs of a short word list by comparing it with itself at every distance."""
    best = {}
    for period in range(1, len(words) // least_periods + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(least_words, least_periods * period):
                best.setdefault((i, j - i + period), period)
            i = max(i + 1, j)
    return sorted((start, length, period) for (start, length), period in best.items())


def test_periodic_runs_equal_brute_force(spark):
    """Made-up texts of few different words, with periodic passages between random ones."""
    rng, texts = random.Random(5), [*ODD, "\n".join(["a b"] * 40), "a " * 30000, "a b c " * 20 + "d " + "a b c " * 20]
    for _ in range(80):
        words = []
        while len(words) < 120:
            passage = rng.choices("ab", k=rng.randint(1, 9))
            words += [passage[i % len(passage)] for i in range(rng.randint(1, 50))]
        texts.append(" ".join(words))
    frame = spark.createDataFrame([(i % 70, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    seen = defaultdict(list)
    for r in word_runs.collapse_runs(frame, least_words=10).collect():
        seen[r.text].append(r)
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words, 10) if len(words) < 9000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        for r in seen[text]:
            assert [tuple(x) for x in r.runs] == runs
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_tokenizer_alignment_equals_brute_force(spark):
    texts = [*ODD, "a\0b", "▁x y", "the same", "the same", *(prose(i, 60) for i in range(30))]
    frame = spark.createDataFrame([(i % 40, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a long")
    first = Tokenizer.from_file(vocabulary.vocabulary_path())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary.vocabulary_path().replace(vocabulary.DEFAULT_FILE, alignment.MODEL_FILE))
    spelled = {i: t for t, i in vocabulary.Encoder(vocabulary.read_vocabulary()).ids.items()}

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    made, pairs = [], Counter()
    for text in texts:
        a, b = first.encode(f" {text}", add_special_tokens=False).ids if text else [], second.encode(text) if text else []
        bytes_a, bytes_b = [spelled[i] for i in a], [piece(i) for i in b]
        if b"".join(bytes_a) != b"".join(bytes_b):
            a = b = bytes_a = bytes_b = []
        ends_a, ends_b = ({sum(map(len, side[: i + 1])): i for i in range(len(side))} for side in (bytes_a, bytes_b)) if len(a) < 2000 else (None, None)
        if ends_a is None:
            ends_a, ends_b = ({int(e): i for i, e in enumerate(np.cumsum(list(map(len, side))))} for side in (bytes_a, bytes_b))
        links, groups, at_a, at_b = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            i, j = ends_a[end] + 1, ends_b[end] + 1
            links.append((a[i - 1], b[j - 1]))
            groups.append(",".join(map(str, a[at_a:i])) + "|" + ",".join(map(str, b[at_b:j])))
            at_a, at_b = i, j
        made.append((len(a), len(b), links, ";".join(groups)))
        pairs.update(links)
    top = Counter()
    for (_, b), n in pairs.items():
        top[b] = max(top[b], n)
    wanted = Counter(
        (i % 40, n_a, n_b, len(links), sum(pairs[p] == top[p[1]] for p in links), sum(pairs[p] for p in links), groups)
        for i, (n_a, n_b, links, groups) in enumerate(made)
    )
    rows = alignment.align_tokenizers(frame, with_groups=True).collect()
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows) == wanted
    assert all(r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in rows)


def test_merging_many_runs_adds_every_pair():
    rng, wanted, rows = np.random.default_rng(2), Counter(), []
    for _ in range(40):
        keys = np.unique(rng.integers(0, 5000, 900))
        totals = rng.integers(1, 9, len(keys))
        wanted.update(dict(zip(keys.tolist(), totals.tolist(), strict=True)))
        rows += [(int(keys[lo]), alignment.packed_keys(keys[lo : lo + 100]), alignment.packed(totals[lo : lo + 100])) for lo in range(0, len(keys), 100)]
    got = list(alignment.with_best(alignment.merged(iter(sorted(rows))), span=50))
    keys, totals, best = (np.concatenate(x) for x in zip(*got, strict=True))
    assert dict(zip(keys.tolist(), totals.tolist(), strict=True)) == wanted and (np.diff(keys) > 0).all()
    assert all(b == (n == max(wanted[k] for k in range(key // 50 * 50, key // 50 * 50 + 50))) for key, n, b in zip(keys.tolist(), totals, best, strict=True))


def test_personal_data_equals_plain_patterns(spark):
    """Made-up addresses and numbers, valid and broken ones."""
    texts = [
        *ODD, "a@b", "a@b.c_d@e.f.g", "🙂 x@y.zz é", "1.2.3.4.5.6.7.8", "999.1.1.1 1.1.1.1", "4111 1111 1111 1111-", "4111111111111111 x 4111-1111-1111-1112",
        "+1 (743) 555-3824 ", "+12", "+1234567890123456 +123456789.", "1" * 30000, "1.1.1.1 " * 5000, "a" * 50000, "a@b.c@d.e",
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind == "ip" and max(map(int, value.split("."))) < 256, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    frame = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.text: (r.spans, r.clean_text) for r in disclosure.find_personal_data(frame).collect()}
    for text in texts:
        wanted = [] if text == "a" * 50000 else sorted(
            (m.start(), i, m.end()) for i, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if valid(kind, m[0]))
        assert [(s.start, s.kind, s.end) for s in got[text][0]] == wanted
        assert wanted or got[text][1] == text
    assert got["🙂 x@y.zz é"][1] == "🙂 [email] é"


def test_words_that_disclose_an_address(spark):
    """A made-up person whose name keeps standing beside their address, and stands once without it."""
    rng = random.Random(3)
    rows = []
    for i in range(200):
        beside = f" Zelda Quorn, {prose(i, 2)} at zq@mail.example.com, {prose(-i, 2)} at noon" if i % 20 == 0 else " at noon"
        rows.append((i, prose(rng.random(), 20) + beside + (" Quorn!" if i == 7 else ""), "a"))
    rows.append((200, "copy of Zelda", "a"))
    found = {r.doc_id: r for r in disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    words = {i: {s.value for s in r.spans if s.kind == 4} for i, r in found.items()}
    assert {i for i, w in words.items() if w} == {*range(0, 201, 20), 7} and words[0] == {"Zelda", "Quorn"} and words[7] == {"Quorn"}
    assert "[removed] [removed], " in found[0].clean_text and " at [email], " in found[0].clean_text and found[7].clean_text.endswith(" noon [removed]!")


def all_segmentations(word, weights):
    """Every way to cut a short marked word into weighted pieces, with its log-weight; single characters always have one."""
    if not word:
        return {(): 0.0}
    found = {}
    for end in range(1, len(word) + 1):
        if word[:end] in weights:
            found |= {(word[:end], *rest): weights[word[:end]] + log for rest, log in all_segmentations(word[end:], weights).items()}
    return found


@pytest.mark.parametrize("text, count", [("of", 2), ("a", 2), ("there", 4), ("in the", 3)])
def test_segmentations_equal_all_paths(spark, text, count):
    """Over many keys, the first segmentation comes up as often as its weight says; samples differ and have exact probabilities."""
    with open(vocabulary.vocabulary_path().replace(vocabulary.DEFAULT_FILE, segmentations.DEFAULT_FILE), "rb") as f:
        model = segmentations.Vocabulary(f.read())
    weights = {model.processor.id_to_piece(int(i)): float(w) for i, w in zip(model.ids, model.weights, strict=True)}
    paths = {(): 0.0}
    for word in text.split():
        ways = all_segmentations("▁" + word, weights)
        paths = {(*a, *b): x + y for a, x in paths.items() for b, y in ways.items()}
    total = np.logaddexp.reduce(list(paths.values()))
    frame = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    samples, first = defaultdict(set), Counter()
    for r in segmentations.sample_segmentations(frame, count=count).collect():
        path = tuple(model.processor.id_to_piece(i) for i in np.frombuffer(r.ids, np.int32).tolist())
        assert abs(r.log_prob - (paths[path] - total)) < 1e-4 and r.text_crc32 == zlib.crc32(text.encode())
        samples[r.doc_id].add(path)
        first[path] += r.sample == 0
    assert {len(s) for s in samples.values()} == {min(count, len(paths))}
    for path, log in paths.items():
        share = np.exp(log - total)
        assert abs(first[path] / 3000 - share) < 5 * np.sqrt(share * (1 - share) / 3000) + 1e-3


def test_lattices_list_only_pieces_that_exist():
    """Few of the lengths that a piece may have give one at any character of ordinary prose."""
    with open(vocabulary.vocabulary_path().replace(vocabulary.DEFAULT_FILE, segmentations.DEFAULT_FILE), "rb") as f:
        model = segmentations.Vocabulary(f.read())
    lattices = segmentations.Lattices(model, ["the segmentation of a sentence into pieces", prose(3)])
    assert len(lattices.sums) <= lattices.ids.size < 4 * len(lattices.sums)
    for text in [t for t in ODD if t] + ["▁ a", "  \n", "\na"]:
        pieces = model.processor.encode(text)
        assert model.decode(pieces) == model.processor.decode(pieces)


def test_pieces_cross_any_place_of_a_text_without_spaces(spark):
    text = "international" * 9
    frame = spark.range(40).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    lengths = [r.n_pieces for r in segmentations.sample_segmentations(frame).collect()]
    assert min(lengths) < 40 and len(lengths) == 80


def test_common_forms_of_known_licences(spark):
    """Made-up copyright holders above real licence texts."""
    heads = ["Copyright Foo Inc.", "Copyright The X Authors", "Copyright Foo Inc. 2020", "Copyright (c) 2020 A. Person\nAll rights reserved.", "The {} License ({})\n\n© Foo"]
    rows = []
    for name in ("MIT", "ISC", "BSD-3-Clause"):
        body = (licences.Path(licences.__file__).parent / "licences" / f"{name}.txt").read_text().split("holders>", 1)[1]
        wrapped = "\n".join(textwrap.wrap(body, 60))
        rows += [(name, f"{head.format(name, name)}\n\n{text}") for head in heads for text in (body, wrapped)] + [(None, body.replace("software", "hardware", 1))]
    frame = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(rows)], "doc_id long, name string, text string")
    assert [(r.name, r.license, r.text[:60]) for r in licences.scan_licences(frame).collect() if r.name != r.license] == []


def test_section_menus_are_cut_from_pages_of_one_paragraph(spark):
    """Made-up pages: a tenth has the same five menu lines above one long paragraph of its own."""
    menu = "\n".join(prose(-i, 6) for i in range(1, 6))
    texts = [(f"{menu}\n" if i % 10 == 0 else "") + prose(i, 80) for i in range(400)]
    frame = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(frame).collect()}
    assert all(got[i] == prose(i, 80) for i in range(400))


def test_every_term_of_a_large_lexicon_is_found():
    """Made-up terms; hits equal those of edit distance over all words."""
    rng = random.Random(8)
    terms = sorted({"".join(rng.choices("abcdefghij", k=rng.randint(5, 9))) for _ in range(1000)})

    def near(a, b):
        if a == b:
            return 2
        if abs(len(a) - len(b)) > 1:
            return 0
        i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return int(a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:])

    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(150)] + terms[::40] + [t[1:] for t in terms[::50]]
    text = " ".join(words)
    starts, _, outcome = toxicity.find_all_terms(toxicity.build_automata(terms), np.frombuffer(text.encode("utf-32-le"), np.uint32))
    places = np.cumsum([0, *(len(w) + 1 for w in words)])
    wanted = {int(at): max(near(w, t) for t in terms) for at, w in zip(places, words, strict=False)}
    assert dict(zip(starts.tolist(), outcome.tolist(), strict=True)) == {at: n for at, n in wanted.items() if n}
