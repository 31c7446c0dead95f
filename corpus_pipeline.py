"""From raw documents to a tokenized training mix, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All but the last keep
the columns of the documents; the last adds token ids. The documents may have
further columns of any name, which pass through unchanged; null texts stay null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.llm.bpe import encode_documents
from tidygrid.llm.common import documents
from tidygrid.llm.graph import saved
from tidygrid.llm.mixing import mixed_documents
from tidygrid.llm.quality import judge_quality, learn_quality
from tidygrid.llm.simhash import drop_near_duplicates
from tidygrid.llm.suffix_dedup import remove_repeats
from tidygrid.sources.tables import read_table


def stand_in_names(docs: DataFrame) -> dict[str, str]:
    """Names for the columns while a stage works, which none of its own columns has."""
    return {name: f"document_column_{i}" for i, name in enumerate(docs.columns)}


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that are low-quality or toxic."""
    model = learn_quality(docs.select("doc_id", "text"), read_table(spark, folder, "labels"))
    names = stand_in_names(docs)
    return judge_quality(docs.toDF(*names.values()), model, text=names["text"]).where("keep").select(*names.values()).toDF(*names)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, words=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without passages of 100 bytes and more that occur earlier."""
    names = stand_in_names(docs)
    text, size = names["text"], names["n_chars"]
    rest = remove_repeats(docs.toDF(*names.values()), doc_id=names["doc_id"], text=text, as_text=True) \
        .withColumn(text, F.when(F.col(text).isNotNull(), F.col("kept"))) \
        .withColumn(size, F.length(text).cast(docs.schema["n_chars"].dataType))
    return rest.select(*names.values()).toDF(*names)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights; documents of scarce sources repeat."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With the token ids of each text."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
