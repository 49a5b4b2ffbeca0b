"""Batch jobs that read and write paths. Each validates its input and returns its result or report."""
