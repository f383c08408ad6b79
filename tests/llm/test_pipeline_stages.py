"""Each stage of the corpus pipeline on made-up documents: what it keeps, drops and changes."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in texts], DOCS)


@pytest.fixture()
def labelled(spark, scratch):
    """A folder whose labels call documents divisible by three bad and toxic."""
    spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_bad_documents_go(spark, labelled):
    docs = frame(spark, [(i, "\n".join((prose(9 * i + j, 12) + ".") if i % 3 else "$$ | 77 >> ## 0" for j in range(5))) for i in range(150)])
    kept = corpus_pipeline.keep_good(spark, docs, labelled)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(150) if i % 3}


def test_toxic_documents_go(spark, labelled):
    docs = frame(spark, [(i, prose(i) + ("" if i % 3 else f" grubblek {prose(-i, 4)} grubblek")) for i in range(150)])
    kept = corpus_pipeline.drop_toxic(spark, docs, labelled)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(150) if i % 3}


def test_menus_are_cut_and_lengths_follow(spark, scratch):
    docs = frame(spark, [*((i, f"home about\n{prose(i)}") for i in range(60)), (60, None)])
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_boilerplate(spark, docs, scratch).collect()}
    assert got == {**{i: (prose(i), len(prose(i))) for i in range(60)}, 60: (None, None)}


def test_one_of_each_group_of_copies_stays(spark, scratch):
    texts = [(1, prose(1)), (2, prose(1).upper()), (3, prose(1) + " more"), (4, prose(4)), (5, None), (6, None), (7, ""), (4, prose(4))]
    kept = corpus_pipeline.keep_one_copy(spark, frame(spark, texts), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 4, 5, 6, 7]


def test_every_document_is_packed(spark, scratch):
    packed = corpus_pipeline.pack_sequences(spark, frame(spark, [(1, prose(1, 900)), (2, None), (3, "a")]), scratch).collect()
    assert {r.doc_id for r in packed} == {1, 2, 3}
    for i in (1, 2, 3):
        assert sum(r.length for r in packed if r.doc_id == i) == next(r.doc_tokens for r in packed if r.doc_id == i)
