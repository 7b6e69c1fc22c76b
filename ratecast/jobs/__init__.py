"""Batch jobs that read input tables and write to the lake. Each is safe to rerun after an interruption."""
