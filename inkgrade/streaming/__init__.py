"""Streaming jobs that apply the batch operators to incoming essays, uploads and marks."""
