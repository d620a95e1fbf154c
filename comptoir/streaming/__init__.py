"""Structured Streaming versions of the incremental jobs.

Inputs are folders where files land (daily invoice CSV files, text files,
Parquet parts of order lines).  Every query keeps a checkpoint, so a stop and
a restart from it neither loses nor repeats a file.
"""
