"""lootaudit: revenue, fairness and abuse audits for a game with paid random-item draws.

Every analysis is a plain function from Spark DataFrames to a DataFrame, built
from Spark's own expressions so that Catalyst can prune, push down and plan it
for a cluster.  The modules are:

* ``sources``    -- read the eight game tables (Parquet or CSV) with their
                    declared schemas.
* ``functions``  -- column helpers: exact half-away-from-zero rounding,
                    distributed exact ``ntile`` ranking, wall-clock time parts.
* ``operators``  -- the analyses: data quality, shared features, segmentation
                    and retention, drop-rate checks, payment anomalies, revenue
                    restatement, account graphs, approximate sketches, scoring.
* ``plans``      -- jobs that read a folder of tables, run an analysis and,
                    where needed, store tables (load, quarantine, layout,
                    merge, full audit).
* ``streaming``  -- Structured Streaming jobs over the payment feed.
"""

__version__ = "0.1.0"
