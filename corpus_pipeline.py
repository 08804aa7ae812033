"""From raw documents to tokenized training data.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps, with all their columns;
the last one adds their tokens. `data_dir` holds the tables `labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.llm import bpe, decontamination, near_duplicates, quality, toxicity
from gapmap.llm.jobs import ACCEPTED_SCORE, tokenizer_file
from gapmap.storage import read_table, run_folder, write_and_reload


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that the language models don't take for toxic."""
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels"), "toxic")
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < ACCEPTED_SCORE)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that the quality classifier accepts; all of them if it had nothing to learn from."""
    weights = quality.train_quality(docs, read_table(spark, data_dir, "labels"), "quality")
    if not weights.value.any():
        return docs
    return docs.where(quality.quality_score(F.col("text"), weights) >= ACCEPTED_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents of which benchmark passages make up less than a twentieth."""
    found = decontamination.find_benchmark_passages(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return docs.where(~decontamination.is_contaminated(found))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds token_ids, n_tokens and round_trip: whether the ids decode to the very text."""
    automaton = bpe.load_automaton(spark, tokenizer_file("byte_bpe_50k.json"))
    encoded = docs.withColumn("token_ids", bpe.encode_text(F.col("text"), automaton))
    decoded = bpe.decode_ids(F.col("token_ids"), automaton)
    return encoded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "round_trip": decoded == F.coalesce("text", F.lit(""))})


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`, each to what the one before it has written."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, data_dir), run_folder(spark, name.replace(" ", "-")))
    return docs
