"""holdlens: portfolio concentration analytics on Spark.

From account holdings, trades and market quotes, holdlens computes each
account's market value and the weight of its largest positions, both as a
daily batch report and as an intraday pipeline (net positions, as-of
valuation, minute snapshots, hourly reports) in batch and in Structured
Streaming.

Subpackages:

* ``functions``  - column expressions (time parsing, signed volumes, weights)
* ``sources``    - declared schemas, readers, ingestion with quarantine, writers
* ``operators``  - reusable DataFrame operators (as-of join, interval join,
  top-N, cumulating minute snapshots, keyed merge)
* ``plans``      - the jobs: daily report family, intraday pipeline,
  reconciliation and data-quality jobs
* ``streaming``  - Structured Streaming versions of the intraday jobs
"""

__version__ = "0.1.0"
