"""Batch jobs for the question assistant: embedding, indexing, retrieval and answering."""
