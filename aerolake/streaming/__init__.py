"""Structured Streaming versions of the measurement load, silver and the gold tables.

Each stream reads newly landed files, keeps its progress in a checkpoint under
the lakehouse, and ends with the same tables as the batch job over all files:
micro-batch boundaries and order never change the result, and a stop and
restart from the checkpoint neither loses nor repeats a row.
"""
