"""Structured Streaming forms of the jobs.

Each stream reads an append-only folder of Parquet files (an archived topic, or
files landing over time) and keeps its offsets and state under a checkpoint
location, so a stopped query resumes where it left off without losing or
repeating input. The final state of each stream equals the batch job's result.
"""
