"""Routing KPI results to search-service indices.

Each KPI goes to its own index.  A batch job sends keyed targets by upsert on
their key (documents replaced in place) and time series by plain append.
``index_options`` builds the connector options; ``write_index_folder`` is the
offline stand-in, one folder per index, used where no search service is
reachable.

A stream may have to write a micro-batch again after a failure.  Its documents
therefore all have an id, a time series' too, and a repeated one replaces
itself.  ``SearchService`` and its stand-in ``IndexFolder`` send them so; either
one's ``send`` is an option of the KPI streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.schema import KPI_TARGETS
from clickpulse.streaming import store

INDEX_PREFIX = "interaction-agg_"
CONNECTOR = "org.elasticsearch.spark.sql"


def index_name(target: str, prefix: str = INDEX_PREFIX) -> str:
    return f"{prefix}{target}"


def index_options(nodes: str, target: str, prefix: str = INDEX_PREFIX) -> dict[str, str]:
    """Connector options: upsert keyed by the target's key column, or a plain
    append (``index``) for a time series."""
    key = KPI_TARGETS[target]
    opts = {"es.nodes": nodes, "es.nodes.wan.only": "true", "es.resource": index_name(target, prefix)}
    if key:
        opts.update({"es.write.operation": "upsert", "es.mapping.id": key})
    else:
        opts["es.write.operation"] = "index"
    return opts


def write_index(df: DataFrame, nodes: str, target: str) -> None:
    """Send a KPI result to its index; rows with a null key never reach it."""
    key = KPI_TARGETS[target]
    rows = df.where(F.col(key).isNotNull()) if key else df
    rows.write.format(CONNECTOR).options(**index_options(nodes, target)).mode("append").save()


def write_index_folder(docs: DataFrame, folder: str) -> None:
    """Offline stand-in: documents with ``index_name``, ``operation``,
    ``doc_id`` and ``source`` land in one sub-folder per index."""
    (docs.withColumn("index", F.concat(F.lit(INDEX_PREFIX), F.col("index_name")))
     .write.mode("append").partitionBy("index").parquet(folder))


def document_id(target: str) -> Column:
    """The key of a KPI row as text: its key column, or the start of its window in UTC."""
    if KPI_TARGETS[target]:
        return F.col(KPI_TARGETS[target])
    return F.date_format(F.to_utc_timestamp("window_start", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def fields(rows: DataFrame, target: str) -> DataFrame:
    """(index_name, doc_key, field, value, estimate) for each field of each KPI row.

    Approximate numbers (active users) stand in ``estimate``, all others in
    ``value``.  A field that is null keeps its row.
    """
    none, key = F.lit(None).cast("double"), KPI_TARGETS[target] or "window_start"

    def field(name: str) -> Column:
        number = F.col(name).cast("double")
        value, estimate = (none, number) if name == "active_users" else (number, none)
        return F.struct(F.lit(name).alias("field"), value.alias("value"), estimate.alias("estimate"))

    return rows.select(F.lit(target).alias("index_name"), document_id(target).alias("doc_key"),
                       F.inline(F.array(*(field(c) for c in rows.columns if c not in (key, "doc_id")))))


class SearchService:
    """Sends a stream's KPI rows to a search service (needs its connector)."""

    def __init__(self, nodes: str, prefix: str = INDEX_PREFIX):
        self.nodes, self.prefix = nodes, prefix

    def options(self, target: str) -> dict[str, str]:
        return index_options(self.nodes, target, self.prefix) | {"es.write.operation": "upsert", "es.mapping.id": "doc_id"}

    def send(self, target: str, rows: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one micro-batch; those with a null key are never sent."""
        documents = rows.withColumn("doc_id", document_id(target)).where("doc_id IS NOT NULL")
        documents.write.format(CONNECTOR).options(**self.options(target)).mode("append").save()


class IndexFolder:
    """A folder that stands in for a search service: per index, the last document sent under each id counts."""

    def __init__(self, folder: str, prefix: str = INDEX_PREFIX):
        self.folder, self.prefix = folder.rstrip("/"), prefix

    def path(self, target: str) -> str:
        return f"{self.folder}/{index_name(target, self.prefix)}"

    def send(self, target: str, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch, in place of those sent under the same number; no rows leave nothing."""
        documents = fields(rows, target).where("doc_key IS NOT NULL").select(F.col("doc_key").alias("doc_id"), "field", "value", "estimate")
        store.write_batch(documents, self.path(target), batch_id)

    def documents(self, spark: SparkSession) -> DataFrame:
        """(index_name, doc_id, field, value, estimate) of every document that the indices hold."""
        schema = T.StructType([T.StructField(n, T.StringType()) for n in ("doc_id", "field")] + [T.StructField(n, T.DoubleType()) for n in ("value", "estimate")])
        held = [store.latest(store.read_log(spark, self.path(t), schema), ("doc_id", "field")).select(F.lit(t).alias("index_name"), "*") for t in KPI_TARGETS]
        return reduce(DataFrame.unionByName, held)
