"""Jobs over a folder of capture and catalog tables.

Each job takes ``(spark, root)``, where ``root`` holds ``login_capture``,
``failure_capture``, ``server_databases``, ``capture_bookmarks`` and
``program_rules`` as Parquet, and returns a DataFrame. Jobs that must store
something (rejects, registry snapshots, the ledger, bookmarks) write it to a new
folder under the session's ``spark.checkpoint.dir`` and return what they wrote, read
back.
"""
