"""meteoframe: hourly weather analytics on Spark DataFrames.

The package turns landed weather-service replies into typed readings, a keyed
observation fact, marts (trends, rankings, daily statistics), Data Vault hubs,
links and satellites, type-2 code history, data-quality reports and
streaming jobs that keep those results current.

Layout:

* ``functions`` -- ``Column -> Column`` building blocks (safe casts, hash keys,
  text rendering).
* ``sources`` -- declared schemas, readers and writers.
* ``operators`` -- generic DataFrame operators (rolling windows, ranks,
  incremental merges, SCD2, checks, vault shapes).
* ``plans`` -- the weather jobs built from those operators.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
