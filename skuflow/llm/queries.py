"""The operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.llm import chat_format, license_scan, secret_scan
from skuflow.llm.near_duplicates import near_duplicates
from skuflow.llm.packing import pack_documents
from skuflow.llm.passage_index import find_passages, index_documents, store_index
from skuflow.llm.phrase_graph import mine_phrases
from skuflow.llm.quality import learn_quality, score_quality
from skuflow.llm.source_mix import mixing_rates
from skuflow.llm.text_search import search_texts
from skuflow.llm.vector_search import nearest_vectors
from skuflow.llm.whitening import fit_whitening, whiten
from skuflow.session import run_path, table_path

#: Share of tokens each language is to have in the mix.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
#: Texts that score lower count as bad.
GOOD_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_file() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring, a fixed quarter."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and statements per document, with where the phrases stand."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.array(*[F.lit(label) for label, _ in license_scan.PHRASES])

    def labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    base = F.filter("matches", lambda m: F.array_contains(phrases, m["label"]))
    starts = F.transform(base, lambda m: m["first_word"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col("matches")).alias("labels"), F.col("coverage").alias("score"))


def reviewed_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain): the language of each document that people have labelled."""
    return documents.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to repeat each document so that languages meet their target shares."""
    documents = read_table(spark, data_dir, "documents")
    labelled = reviewed_languages(documents, read_table(spark, data_dir, "labels"))
    return mixing_rates(documents, labelled, LANGUAGE_TARGETS, least_rate=1.0).drop("row")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), n_words=2, similarity=0.8)


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for every hundredth document's text."""
    documents = read_table(spark, data_dir, "documents")
    asked = documents.filter("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search_texts(asked, documents)


def conversation_digest(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the formatted text and its loss mask."""
    texts = chat_format.format_conversations(turns)
    said = F.array_join(F.transform(chat_format.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda p: p["loss"]), lambda p: chat_format.unescape(p["text"])), "")
    return texts.select("conv_id", F.size(chat_format.read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
                        F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.length(trained).cast("long").alias("loss_chars"),
                        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document, scanned with a ledger of its own."""
    found = secret_scan.scan_versions(read_table(spark, data_dir, "documents"), run_path(spark, "secret-ledger"), "doc_id", "text")
    base = ("assign", "access", "hex")

    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    own = F.filter("findings", lambda f: f["kind"].isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(spans(own).cast("binary"), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids in their place."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_file())
    kept = ["doc_id", "piece", "start", "length", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    return packed.select(*kept, "ids").mapInArrow(
        run, "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids_crc32 long")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.filter("vec_id % 50 = 0"), vectors)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score per document, learnt without the held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    model = learn_quality(documents, read_table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten or more words of a benchmark item, and of which items."""
    index = store_index(index_documents(read_table(spark, data_dir, "documents")))
    found = find_passages(index, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of each embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors, components=4)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return mine_phrases(read_table(spark, data_dir, "documents")).withColumn("rank", F.col("rank").cast("long"))
