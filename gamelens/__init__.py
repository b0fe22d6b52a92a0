"""gamelens: player analytics for game event logs on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators over a game's event
log (one row per logged event, payload as JSON text).  Sub-packages:

* ``sources``   -- schemas, readers, writers and the stored events table.
* ``functions`` -- column expressions shared by the operators (payload access,
  rounding, hashing, distribution tails).
* ``operators`` -- the analyses: engagement, retention, monetization, funnels,
  experiments, traffic quality, forecasting, run comparison, rollups, audits.
* ``streaming`` -- incremental ingest and rollup maintenance.
* ``plans``     -- ready-made jobs that read a folder of tables and run one
  operator with its standard parameters.
"""

__version__ = "0.1.0"
