"""Batch jobs that read and update a store. Each is safe to rerun after an interruption."""
