"""The whole corpus pipeline on a few documents that are made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, languages string"


def _write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")


def test_from_documents_to_token_ids(spark, scratch_dir):
    from tokenizers import Tokenizer

    from ratingforge.llm.tables import tokenizer_file

    english = [" ".join(f"the house{i} and garden{k} of them" for k in range(30)) for i in range(8)]
    german = [" ".join(f"der garten{i} und haus{k} von ihnen" for k in range(30)) for i in range(8)]
    texts = english + german + [english[0], None, "", "12 34", "call +1 (555) 010-2030 and the house", "word " * 5000]
    rows = [(i, t, "en" if i < 8 else "de" if i < 16 else None, None, None if t is None else len(t), "kept") for i, t in enumerate(texts)]
    _write(spark, scratch_dir, rows + [rows[3]])
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        found.setdefault(r.doc_id, []).extend(r.ids)
    assert sorted(found) == [*range(16), 20, 21]  # copies and texts without a letter go
    want = {i: texts[i] for i in found} | {20: "call <PHONE> and the house"}
    assert found == {i: library.encode(t, add_special_tokens=False).ids + [0] for i, t in want.items()}


def test_languages_are_learnt_and_other_columns_stay(spark):
    rows = [(i, "the house and the garden " * 5, "en", "s", 1, "x") for i in range(8)] + [(9, "the garden", None, None, None, None), (10, "!", "en", "s", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert sorted(kept) == [*range(8), 9] and kept[9].lang == "en" and kept[9].languages is None and kept[0].languages == "x"
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_languages(spark, unlabelled, "").count() == len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, None)]])
def test_nothing_to_train_on(spark, scratch_dir, rows):
    _write(spark, scratch_dir, rows)
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(rows)  # without labels, no document can be rejected
