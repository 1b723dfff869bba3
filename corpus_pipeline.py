"""Preparation of a training corpus: five stages from raw documents to packed batches.

Each stage takes the documents that the stage before it has written, all of
them, and its decisions take effect: toxic documents, near copies and documents
with benchmark passages go, personal data is generalised, and what is left is
packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelwise.llm.decontamination import without_benchmark
from panelwise.llm.packing import pack_documents
from panelwise.llm.personal_data import sanitised
from panelwise.llm.simhash import one_of_each
from panelwise.llm.toxicity import without_toxic
from panelwise.session import shared_dir

STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", one_of_each),
    ("benchmark_decontamination", without_benchmark),
    ("personal_data", sanitised),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; each result is a table in the cluster's shared folder."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, documents, sf_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
