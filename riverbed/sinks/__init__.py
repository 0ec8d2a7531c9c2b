"""Sinks: topic-layout folders and Kafka topics, JSON-lines archives, and
per-micro-batch folders that a replayed batch overwrites."""
