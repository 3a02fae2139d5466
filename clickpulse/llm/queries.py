"""The text operators applied to whole tables, with production parameters.

Every function takes a session and the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import language, mixing, near_duplicates as duplicates, nearest, packing, personal_data, repeats, shards, top_scores, toxicity, url_filter
from clickpulse.sources.tables import read_table

#: Paths of whole domains that are allowed or blocked whatever the list says.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]
#: Host name parts that put a host on the block list.
LISTED_WORDS = ["casino", "farm", "pills", "porn", "spam", "viagra"]
#: Weights of the sources, in turn.
SOURCE_WEIGHTS = [5, 2, 1]


def tokenizer_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, sf_dir, "pages", ["page_id", "url"])
    return url_filter.judge_urls(pages, url_filter.hosts_with_words(pages, LISTED_WORDS), URL_RULES)


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold, from 0, that a document belongs to."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fold in four."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.filter(~held_out))
    return language.label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share 75 % of their five-word shingles."""
    return duplicates.near_duplicates(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth by inner product."""
    return nearest.nearest_vectors(read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)


def highest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exactly the 20 highest integer inner products of every twentieth vector."""
    return top_scores.top_scores(read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fold in five."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]).filter(~held_out)
    lexicon = toxicity.fit_lexicon(toxicity.labelled_sample(docs, labels))
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted", "total", "words")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in every document; the counts are of base spans."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    count = lambda no: F.size(F.filter("base", lambda s: s["kind"] == no)).cast("long")
    return found.select("doc_id", *(count(no).alias(f"n_{kind}") for no, kind in enumerate(personal_data.KINDS)),
                        F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"), personal_data.as_text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), tokenizer_ranks())


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every string of 200 bytes that occurs twice in the documents."""
    return repeats.remove_repeats(read_table(spark, sf_dir, "documents", ["doc_id", "text"])).drop("kept")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Choose each document's copies so that sources reach their shares."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents", ["doc_id", "source", "text"]), SOURCE_WEIGHTS)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes.  Adding a shard may move any of them, so no grown shard is named."""
    dealt = shards.deal_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
