"""Structured Streaming forms of the operators: readers, stateful steps and sinks."""
