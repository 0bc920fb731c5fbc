"""tessera: Spark jobs for exports and change logs of non-relational stores.

The library covers four store shapes, each as a set of DataFrame jobs:

* documents (``tessera.plans.documents``): a sharded document store's export,
  its change stream (oplog), chunk routing, and the current or historical
  state rebuilt from both;
* wide-column cells (``tessera.plans.cells``): sstable rows of several replicas,
  compacted, read at a point in time, repaired and rolled up;
* key-value commands (``tessera.plans.kv``): a cache's command log replayed
  into final state and profiled;
* property graphs (``tessera.plans.graph``): node and relationship exports,
  cleaned and analysed with iterative DataFrame algorithms.

Streaming variants live in ``tessera.streaming``.
"""

__version__ = "0.1.0"
