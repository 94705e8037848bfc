"""The whole corpus pipeline on a few made-up documents."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

# Made up for the test: no real key has this form and value.
SECRET = "AKIA" + "QWERTYUIOPASDFGH"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, odd_texts, make_prose):
    """Odd texts, then one with a copy, one with a secret, and clean ones of two sources."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [*odd_texts, make_prose(50, 300), make_prose(50, 300), f"{make_prose(51, 200)} {SECRET} {make_prose(52, 200)}", *(make_prose(n, 250) for n in range(60, 90))]
    rows = [(i, t, [None, "a", "b"][i % 3], "en", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_each_stage_takes_effect(spark, stored, tokenizer_file):
    folder, texts = stored
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    good, single, masked, mixed = seen.values()
    first = len(texts) - 33
    assert good.keys() >= set(range(first, len(texts))) and not good.keys() & set(range(5))
    # Of equal texts the first stays, and clean texts all do; the tenth is a long text without its end.
    assert good.keys() - single.keys() - {10} == {6, first + 1}
    assert masked.keys() == single.keys() and SECRET not in masked[first + 2]
    assert all(masked[i] == texts[i] for i in masked if i != first + 2)
    assert mixed.keys() <= masked.keys() and all(mixed[i] == masked[i] for i in mixed)

    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in encoded} == mixed.keys()
    assert all(list(r.ids) == tokenizer.encode(mixed[r.doc_id], add_special_tokens=False).ids for r in encoded)


def test_an_empty_corpus_gives_no_rows(spark, stored, tmp_path):
    spark.read.parquet(f"{stored[0]}/documents.parquet").where("doc_id < 0").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
