"""trailcast: forecast whether trails will be open, as Spark jobs.

The package turns irregular trail status posts and weather feeds into dense
daily panels, model features and labels, trains one boosted-tree classifier
per trail, and keeps a history of predictions from which the current outlook
is reported, in batch or as a stream.

Layout:

* ``functions``  -- column expressions (dates, labels, weather, report bands)
* ``sources``    -- declared-schema readers, payload parsers, sinks
* ``operators``  -- reusable ``DataFrame -> DataFrame`` building blocks
* ``plans``      -- the named jobs over the project's tables
* ``streaming``  -- the same results kept current from streams
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
