"""Turn a table of documents into packed training sequences.

Every stage works on all documents that the one before it kept: toxic documents
go, one document of each group of near-duplicates stays, documents that hold a
benchmark passage go, secrets are blanked out, and what is left is packed into
sequences.  The result of each stage is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import decontamination, neardup, packing, secrets, storage, toxicity
from meteoframe.llm.records import column_of


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, learnt from ``labels``, does not call toxic."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    return toxicity.judged(whole, storage.read(spark, sf_dir, "labels")).where(~F.col("toxic")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near-duplicates."""
    others = neardup.near_duplicates(docs, "doc_id", "text").where("class_id < doc_id")
    return storage.without(docs, storage.stored(others, "duplicates"), "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = storage.read(spark, sf_dir, "benchmark")
    found = storage.stored(decontamination.contaminated(docs, "doc_id", "text", benchmark, "item_id", "text"), "contaminated")
    return storage.without(docs, found, "doc_id")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars`` kept in step."""
    blanked = docs.select(F.struct("*").alias("doc"), column_of(secrets.redact, "string", "text").alias("blanked"))
    n_chars = F.when(F.col("blanked") != F.col("doc.text"), F.length("blanked")).otherwise(F.col("doc.n_chars"))
    new = {"text": F.col("blanked"), "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}
    return blanked.select([new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in pieces, with the place of each piece in a sequence."""
    return packing.pack_texts(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = storage.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, sf_dir), name)
    return docs
