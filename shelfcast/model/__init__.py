"""Tweedie gradient-boosted trees: training, persistence, scoring and recursive forecasting.

Spark partitions the rows and aggregates the task results. NumPy processes one bounded batch of rows
at a time, so no task ever loads a store's full history into memory.
"""
