"""Operators that prepare text for training language models.

Each module holds one operator: functions from DataFrames to DataFrames, and one job
that applies the operator to the tables of a folder.
"""
