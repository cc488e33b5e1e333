"""DataFrame transforms of the login registry and the failure ledger.

Operators take and return DataFrames and touch no storage, so they compose with
``DataFrame.transform`` and work alike on batch and streaming frames (except those
that aggregate, which the streaming jobs express with windows and state).
"""
