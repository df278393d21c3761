"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns a table; all but the last return the columns of ``documents``.
``run`` applies them to a folder of tables and stores each result before the
next step reads it, so a lost executor costs one step's tasks at most.

Rows are told apart by id and text, so ids may repeat or be null.  Null texts are
empty ones; the first four steps keep at most one row of an id without words.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lanestat.llm import decontaminate, ngram_join, packing, substring_dedup, toxicity
from lanestat.session import new_run_folder

# Shorter test items also stand in texts that never saw the benchmark.
PROOF_WORDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity.with_score(docs, model, score_col="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a key that only rows with the same id and text share."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    keyed = with_row_key(docs)
    kept = ngram_join.join_similar(keyed, id_col="_row").where("doc_id = group_id").select(F.col("doc_id").alias("_row"))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in several places; drop documents of nothing else."""
    keyed = with_row_key(docs)
    cleaned = substring_dedup.remove_repeated_passages(keyed, id_col="_row").where("n_removed = 0 or n_removed < n_words")
    texts = cleaned.select(F.col("doc_id").alias("_row"), "text").dropDuplicates(["_row"])
    joined = keyed.drop("text", "n_chars").join(texts, "_row")
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of at least ``PROOF_WORDS`` words."""
    keyed = with_row_key(docs)
    leaks = decontaminate.find_leaks(keyed, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col="_row",
                                     min_words=PROOF_WORDS)
    return keyed.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all pieces in training sequences.

    The tokenizer's folder is named by the environment variable TOKENIZER_DIR.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
