"""Login-audit analytics on Spark.

The package turns exported capture events from a fleet of database servers into
two tables: a registry of who connects (one row per connection identity, with the
time it was first seen and the first login of its latest active day) and a ledger
of failed logins (one row per failure, with the attempted login name and client
address cut out of the message). It works in batch and with Structured Streaming.

Layout:

* ``functions`` - column expressions (XML field access, folding, hashing, time).
* ``sources``   - reading capture exports and catalog tables, versioned stores.
* ``operators`` - DataFrame -> DataFrame transforms; no storage access.
* ``plans``     - jobs over a folder of tables: backfills, incremental runs, reports.
* ``streaming`` - the same jobs as streaming queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
