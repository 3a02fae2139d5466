"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` has the columns of the
table ``documents``, and returns what it kept.  Any further columns stay as they
are, whatever their names.  The last stage returns the pieces of each sequence.  ``run`` writes every stage's result as Parquet in the shared
checkpoint folder and hands the files to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import language, mixing, near_duplicates, packing, personal_data
from clickpulse.llm.bloom import with_ids, without_ids
from clickpulse.llm.queries import SOURCE_WEIGHTS, tokenizer_ranks
from clickpulse.llm.working import working_table
from clickpulse.sources.tables import read_table


#: The columns of documents that stages read or change.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: The least score of a text's main language with which a document stays.
SURE = 0.65


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns beyond ``COLUMNS`` in one struct, so that no working column can take their names."""
    others = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in COLUMNS]
    return docs.select(*COLUMNS, F.struct(*others).alias("_others")) if others else docs.select(*COLUMNS)


def put_back(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """``kept``, made from ``set_apart(docs)``, with the columns of ``docs``."""
    return kept.select(*(F.col(name) if name.lower() in COLUMNS else F.col("_others").getField(name).alias(name) for name in docs.columns))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in one known language, and fill in ``lang`` where it is null.

    Texts that are null, have no letter, or mix or belong to no language, such
    as encoded data, go.  Where no document names its language, none is known
    and all texts with a letter stay.
    """
    lettered = set_apart(docs).filter(F.col("text").rlike(r"\p{L}"))
    model = language.fit_languages(docs)
    labelled = language.label_languages(lettered, model)
    if model.languages:
        labelled = labelled.filter(F.col("score") >= SURE)
    return put_back(labelled.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit("und")))), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies, once.  Documents without an id stay."""
    groups = working_table(near_duplicates.near_duplicates(docs).filter("doc_id IS NOT NULL"), "pipeline-groups")
    kept = without_ids(docs, groups.filter("doc_id != component_id").select("doc_id"), "doc_id")
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return without_ids(kept, repeated, "doc_id").unionByName(with_ids(kept, repeated, "doc_id").dropDuplicates(["doc_id"]))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    count = F.length("text").cast(docs.schema["n_chars"].dataType)
    return put_back(personal_data.redact(set_apart(docs)).withColumn("n_chars", count), docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source's words come near its target."""
    known = F.coalesce("doc_id", F.xxhash64("source", "text"))
    copies = mixing.mix_sources(docs.select(known.alias("doc_id"), "source", "text"), SOURCE_WEIGHTS)
    copies = copies.filter("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    repeated = (set_apart(docs).withColumn("_id", known).join(copies, "_id")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    return put_back(repeated, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_ranks())


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = working_table(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
