"""Corpus jobs over the tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    chunks, containment, hamming, infilling, language, maintext, mixing, phrases, ppm, sharding, simhash, tokens, toxicity,
)
from orderflow.llm.common import stored, text_bytes
from orderflow.session import work_dir
from orderflow.sources.tables import read_table

#: Texts from this score on count as toxic.
TOXIC = 0.7


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, at 3 of 64 bits."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 40 shuffled shards with equal row counts."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", (text_bytes(F.col("text")) + 16).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shard_rows(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix at 150% of the corpus takes, with sources at 5 : 2 : 1."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "source", "text"]).select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.copies(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.Toxicity:
    """Train on the labelled documents, without the third that is held out."""
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"]).where(~_remainder(3, 1))
    return toxicity.fit(read_table(spark, base_dir, "documents", ["doc_id", "text"]), labels)


def _remainder(parts: int, which: int) -> Column:
    """Whether a document falls into one of ``parts`` folds by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == which, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out labels."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    scored = toxicity.score(docs.select("doc_id", _remainder(3, 1).alias("held_out"), "text"), toxicity_model(spark, base_dir))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain at least 80% of a benchmark item, with the items."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return containment.contained_items(docs, read_table(spark, base_dir, "benchmark", ["item_id", "text"]))


def ppm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a byte model of six sevenths of them."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return ppm.score(docs.select("doc_id", _remainder(7, 2).alias("held_out"), "text"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with passages that other documents have too, and where these stand."""
    found = chunks.repeated_passages(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    passage = F.struct("start", "end", "first_id")
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_list(passage)).alias("passages"), F.sum(F.col("end") - F.col("start")).alias("repeated_bytes"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document into binary token files and list what the files hold."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return tokens.read_tokens(tokens.write_tokens(docs, work_dir(spark, "tokens"), vocabulary, 1))


def nearest_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth vector, over all vectors."""
    codes = stored(hamming.binary_codes(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])), "codes")
    return hamming.nearest(codes.where(F.col("vec_id") % 100 == 0), codes, 10)


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page, with the documents as examples."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url", "html"])
    return language.identify(pages, read_table(spark, base_dir, "documents", ["text", "lang"]))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language among phrases that occur 100 times or more."""
    return phrases.collocations(read_table(spark, base_dir, "documents", ["lang", "text"]))


def infilling_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of all documents in fill-in-the-middle form, and of the texts restored from it."""
    made = infilling.fill_in_middle(read_table(spark, base_dir, "documents", ["doc_id", "text"]).select("doc_id", "text"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return maintext.extract(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]))
