"""cardledger: loyalty-card point-of-sale exports turned into tested analytics tables on Spark.

Layers:

* ``sources``   - landed gzip JSON-lines exports and the raw feed tables (bronze input).
* ``functions`` - Column-returning helpers: extended-JSON decoding, Tokyo period keys.
* ``plans``     - declarative DataFrame builds: staging, current tables, marts, reports,
                  data-quality checks, member history.
* ``operators`` - reusable table operators: top-1-per-key, the two upsert semantics,
                  partition publishing.
* ``streaming`` - Structured Streaming merges that keep silver and gold current.
* ``jobs``      - the daily native run and the model-path build, end to end.
"""

__all__ = ["sources", "functions", "plans", "operators", "streaming", "jobs"]
