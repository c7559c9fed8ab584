"""Product-review analytics and recommendation as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - readers and writers for review, product and rating data;
* ``functions`` - Column-level helpers (flags, lengths, tokens, hashes);
* ``operators`` - DataFrame-in, DataFrame-out building blocks;
* ``plans``     - end-to-end jobs that read stored tables and compose operators;
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
