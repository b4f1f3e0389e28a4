"""marketlens: marketplace and experiment analytics as Spark jobs.

The package is organised by layer:

* ``sources``    -- typed readers and writers for the marketplace tables.
* ``functions``  -- Column-level helpers (NaN handling, names, formats) and
  the vectorised tail probabilities used by the statistical tests.
* ``operators``  -- reusable ``DataFrame -> DataFrame`` building blocks:
  latest-version merges, skew-safe neighbour lookups, profiling, ranks,
  hypothesis tests, densities and sketches.
* ``plans``      -- the named reports and jobs; each takes a SparkSession and
  the folder holding the tables and returns a lazy DataFrame.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
