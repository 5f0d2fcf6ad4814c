"""Structured Streaming building blocks: the reliable consumer and stateful operators."""
