"""Batch jobs that apply operators to warehouse tables. Every job is safe to rerun after an interruption."""
