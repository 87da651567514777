"""Lake writers.

* ``land``: replace the partitions a write holds and leave all others
  (dynamic partition overwrite); used for the four overwrite-on-rerun jobs.
* ``publish_absent``: insert-only; keys already published are filtered out
  per key before an append, so a second run never replaces a document.
* ``Staging``: generations of saved lap pages; a run writes a new one without
  the keys that are now published, and only finished ones are read.
* ``export_objects``: one object per document at its exact lake key.

Writes are preceded by a ``rebalance`` hint on the partition columns, so
adaptive execution splits a partition key that holds a large share of rows
across tasks instead of writing it from one task.
"""
