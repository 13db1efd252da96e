"""A corpus cleaned and packed for training: quality, near copies, repeats, personal data, windows.

NULL and empty texts hold no words, so they go in the first stage. Repeated rows are near copies,
of which one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.llm.near_duplicates import drop_near_duplicates
from caudal.llm.packing import pack_corpus
from caudal.llm.personal_data import redact_documents
from caudal.llm.quality import keep_good_documents
from caudal.llm.repeated_text import cut_repeated_passages
from caudal.session import fresh_folder

STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_documents),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to `documents`; each result is stored before the next stage reads it."""
    store = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
    return docs
