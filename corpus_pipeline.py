"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs. All stages but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.llm.line_dedup import remove_repeated_lines
from skuflow.llm.near_duplicates import near_duplicates
from skuflow.llm.packing import pack_documents
from skuflow.llm.quality import learn_quality, score_quality
from skuflow.llm.queries import GOOD_SCORE, LANGUAGE_TARGETS, read_table, reviewed_languages, vocabulary_file
from skuflow.llm.source_mix import mix_documents
from skuflow.session import cut_lineage


def row_key(docs: DataFrame) -> Column:
    """A key of doc_id and text, as ids may be missing or stand on several texts."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    scores = score_quality(docs.select(row_key(docs).alias("doc_id"), "text"), model)
    bad = scores.filter(F.col("score") < GOOD_SCORE).select(F.col("doc_id").alias("bad_row")).distinct()
    return docs.join(bad, row_key(docs) == bad["bad_row"], "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing is left."""
    kept = remove_repeated_lines(docs).filter((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return with_length(kept.select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id, or any if none has an id."""
    # Repeated rows count once, or the joins below would pair all copies.
    rows = cut_lineage(docs.groupBy(row_key(docs).alias("row")).agg(
        F.first(F.col("doc_id").cast("long")).alias("id"), F.first("text").alias("text")))
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select("row", "id")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))["row"]
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("kept_row")).select("kept_row")
    return docs.join(kept, row_key(docs) == kept["kept_row"], "left_semi").dropDuplicates(["doc_id", "text"])


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that languages meet their target shares."""
    return mix_documents(docs, reviewed_languages(docs, read_table(spark, data_dir, "labels")), LANGUAGE_TARGETS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences."""
    return pack_documents(docs, vocabulary_file())


def with_length(docs: DataFrame) -> DataFrame:
    """Bring the length column, if there is one, in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_languages),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
