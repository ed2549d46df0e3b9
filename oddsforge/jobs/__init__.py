"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet dataset per table (``odds_snapshots.parquet``,
``fct_odds_snapshots.parquet``, ``bronze_files.parquet``, ``captures.parquet``,
``processed_files.parquet``).  Jobs that write (landing, refining, gold
tables, streams) write under a fresh run folder inside the session's shared
work folder (:func:`oddsforge.session.new_run_folder`) and return what they
wrote, read back.
"""
