"""Incremental merges and Structured Streaming jobs over arriving export shards.

* ``tables``      - ``StepTable``, whose steps count once their commit is
  written.
* ``incremental`` - the daily volume table and the address activity table,
  merged shard by shard.
* ``jobs``        - streaming daily volume (with its quarantine), address
  labels and large-transfer alerts, all resumable from their checkpoints.
"""
