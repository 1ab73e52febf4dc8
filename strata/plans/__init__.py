"""Jobs: functions of (spark, root) that read a folder of tables and run operators.

``root`` is a folder holding ``<table>.parquet`` for each input table. Jobs
that must write (loads, ingest, refreshes) write under the session's shared
warehouse folder (see ``strata.session.warehouse_root``).
"""
