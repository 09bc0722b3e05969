"""Streaming jobs that incrementally update a stored table as files arrive.

Each job processes the files that have arrived since its last run and then stops, so a scheduler can trigger it
whenever new dumps land. Its table and checkpoint are stored under ``<out>/<job name>``, or in scratch space if
``out`` is not set. ``files_per_batch`` limits the micro-batch size. Arrival order, batch boundaries and restarts never
change the result, and late data is never dropped.

Jobs track what they have seen as keyed state in RocksDB, so the cost of a batch scales with its own size, not the
table's. The state keeps the number of shuffle partitions used on the job's first run.
"""
