"""Structured Streaming jobs over arriving ledger rows, export files and restatements.

Every job writes each micro-batch with ``foreachBatch`` into a ``batch_id=<n>`` folder of its output
table, overwriting that folder. A batch that is re-run after a failure (the checkpoint had not yet
recorded it) therefore replaces its own earlier output instead of adding to it, which with the
streaming checkpoint gives exactly-once tables across stops and restarts."""
