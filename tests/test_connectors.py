"""Connector option maps for the topic and the search indices (no live
service is needed to check what would be sent)."""

from __future__ import annotations

from clickpulse.sources.search_index import index_name, index_options
from clickpulse.sources.topic import topic_writer_options


def test_topic_writer_options():
    opts = topic_writer_options("broker:9092", "shop_interactions")
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["topic"] == "shop_interactions"
    assert opts["kafka.acks"] == "all"
    assert opts["kafka.linger.ms"] == "300"
    assert opts["kafka.batch.size"] == str(16 * 1024)
    assert "key" not in opts


def test_index_options_upsert_and_append():
    keyed = index_options("http://search:9200", "funnel")
    assert keyed["es.resource"] == index_name("funnel")
    assert keyed["es.write.operation"] == "upsert" and keyed["es.mapping.id"] == "item_id"
    series = index_options("http://search:9200", "rps")
    assert series["es.write.operation"] == "index" and "es.mapping.id" not in series
    assert all(index_options("n", t)["es.nodes.wan.only"] == "true"
               for t in ("item", "user", "avg", "funnel", "active_users", "revenue", "category", "rps"))
    assert index_options("n", "avg")["es.mapping.id"] == "doc_id"
