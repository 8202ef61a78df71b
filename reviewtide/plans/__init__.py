"""Batch jobs that write to a store or folder and are safe to rerun after an interruption."""
