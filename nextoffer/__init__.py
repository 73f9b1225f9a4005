"""Spark-native next-purchase analytics for offer and policy histories.

The package turns raw offer, party and client extracts into a cleaned
purchase history and builds on it: data-quality findings, client records,
point-in-time features, transition and basket statistics, ranking labels,
score fusion, temporal evaluation and Spark ML models.

Layout:

* ``sources``   -- typed reads of the source extracts and raw-zone landing.
* ``functions`` -- reusable column expressions (flags, hashes, id decoding).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- whole jobs over a source folder, one function per job.
* ``streaming`` -- Structured Streaming jobs over the offer feed.
"""

__version__ = "0.1.0"
