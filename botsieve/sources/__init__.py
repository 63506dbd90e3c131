"""Readers for landed tables, the Kafka topic and JSON-line files."""
