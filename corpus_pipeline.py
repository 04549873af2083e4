"""From raw documents to packed training sequences.

STAGES are applied in order; each takes (spark, docs, data_dir) and returns what the next one works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanes.llm import decontamination, jobs, near_duplicates, packing, secrets, toxicity
from lanes.llm.common import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity classifier rejects.

    Without labels of both kinds nothing can be learnt, and all documents stay.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~jobs.held_out(F.col("doc_id"))))
    if not model.informed:
        return docs
    return docs.where(toxicity.toxicity(model, F.col("text")) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold benchmark items."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials within the texts; all documents stay."""
    return secrets.without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences, with their token ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of `data_dir`; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
