"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratingforge.llm import identifiers, language_id, near_text, packing
from ratingforge.llm.tables import documents, keep_matching, settle, tokenizer_file
from ratingforge.session import work_folder


def send_few_texts(spark: SparkSession) -> None:
    """Lets Spark send 1,000 rows at a time to Python in this session.

    Its usual 10,000 rows of whole texts, held by the executor and its workers at once, take hundreds of megabytes.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Labels each document with its main language and drops those that have none.

    A document without a text or a letter has no language.  If no document is labelled, there is
    nothing to learn from and all stay as they are.
    """
    send_few_texts(spark)
    model = language_id.fit_languages(docs.where(~language_id.held_out()))
    if not model.languages:
        return docs
    into = "_".join(["languages", *docs.columns])  # the name of no column
    found = language_id.identify_languages(docs, model, into=into)
    return found.where(F.size(into) > 0).withColumn("lang", F.col(into)[0]["lang"]).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, which share 80 percent or
    more of their shingles.

    Of rows that repeat an id, one stays.  Rows with a null id all stay.
    """
    send_few_texts(spark)
    groups = near_text.near_duplicates(docs, percent=80).where("doc_id is not null")
    rows = settle(groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"))
    rest = keep_matching(docs, rows.select("doc_id"), "doc_id", others=True)
    repeated = rows.where("kept").select("doc_id")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    return rest.select(docs.columns).union(
        keep_matching(docs, repeated, "doc_id").select(docs.columns).dropDuplicates(["doc_id"]))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal identifiers by the names of their kinds; no document goes."""
    send_few_texts(spark)
    masked = identifiers.mask_identifiers(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens, with the token ids of each piece."""
    send_few_texts(spark)
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language identification", keep_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``.

    Each result is written to the shared work folder and read again by the next stage, so a lost
    executor never repeats an earlier one.
    """
    docs, target = documents(spark, folder), work_folder(spark, "corpus-pipeline", folder, uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
