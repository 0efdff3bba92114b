"""The stages of the corpus pipeline on small made-up documents, odd rows and empty tables."""

import os

import pyarrow as pa
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "The weather was fine and we went for a walk along the river with friends number {}."
GERMAN = "Das Wetter war schön und wir gingen mit Freunden am Fluss spazieren, Nummer {}."
PASSAGE = " ".join(f"Repeated sentence {i} of a long notice." for i in range(20))


def documents(spark, texts):
    rows = [(i, text, lang, "s", len(text or "")) for i, (text, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    plain = [(ENGLISH.format(i), "en") for i in range(60)] + [(GERMAN.format(i), "de") for i in range(60)]
    return documents(spark, [*plain, (None, "en"), ("", None), ("12 ½", "de"), (ENGLISH.format(0).upper(), None), (PASSAGE + " First.", "en"), ("Second. " + PASSAGE, "en")])


def test_unknown_languages_go_and_missing_ones_are_filled_in(spark, docs):
    found = {row.doc_id: row.lang for row in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert not {120, 121, 122} & set(found)
    assert {found.get(i, "en") for i in range(60)} == {"en"} and {found.get(i, "de") for i in range(60, 120)} == {"de"}


def test_one_of_equal_texts_stays(spark, docs):
    found = {row.doc_id for row in corpus_pipeline.drop_exact_copies(spark, docs, "").collect()}
    assert found == set(range(126)) - {0, 120}  # the largest id of each group stays


def test_one_of_nearly_equal_texts_stays(spark):
    words = " ".join(f"word{i}" for i in range(400))
    found = corpus_pipeline.drop_near_copies(spark, documents(spark, [(words, "en"), (words, "en"), ("something else entirely", "en"), (None, None)]), "")
    assert len(found.collect()) == 3 and found.where("text like 'word%'").count() == 1


def test_repeated_passages_are_cut_and_sizes_follow(spark, docs):
    found = {row.doc_id: row for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert len(found) == 126
    assert (found[124].text.strip(), found[125].text.strip()) == ("First.", "Second.")
    assert found[124].n_chars == len(found[124].text) and found[5].text == ENGLISH.format(5)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_keep_the_columns(spark, docs, name, stage):
    empty = stage(spark, docs.limit(0), "")
    assert empty.count() == 0
    if name != "packing":
        assert empty.columns == docs.columns and dict(empty.dtypes) == dict(docs.dtypes)


def test_all_stages_in_order(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    ids = {row.doc_id for row in packed}
    assert {124, 125} <= ids and not {120, 121, 122} & ids
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(packed)


def test_a_stage_removes_the_tables_of_the_one_before(spark, docs, scratch):
    first = corpus_pipeline.drop_exact_copies(spark, docs, scratch)
    tables = {path.rpartition("/")[0].removeprefix("file://") for path in first.inputFiles()}
    assert tables and all(map(os.path.isdir, tables))
    first.write.parquet(f"{scratch}/first")
    second = corpus_pipeline.cut_repeated_passages(spark, spark.read.parquet(f"{scratch}/first"), scratch)
    assert not any(map(os.path.isdir, tables))
    assert second.count() == 124 and os.path.isdir(f"{scratch}/first")


def test_stages_hand_few_texts_to_python_at_once(spark):
    @corpus_pipeline.stage
    def sizes(spark, docs, sf_dir):
        return docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(batch)]}) for batch in batches), "n long")

    spark.conf.set(corpus_pipeline.ROWS_AT_ONCE, 10_000)
    found = [row.n for row in sizes(spark, spark.range(0, 5000, 1, 1), "").collect()]
    assert sum(found) == 5000 and max(found) <= 1000
