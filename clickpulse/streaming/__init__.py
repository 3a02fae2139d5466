"""Structured Streaming: the keyed changelog store and the KPI stream runners."""
