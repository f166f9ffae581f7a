"""Spark jobs for preparing and evaluating labelled photo-and-metadata datasets.

Subpackages:

- ``sources``: declared schemas, table readers and writers.
- ``functions``: column expressions (text cleanup, paths, keyed random draws).
- ``operators``: DataFrame-to-DataFrame operators (cleaning, matching,
  splitting, features, images, mixing, models, metrics, thresholds, history).
- ``plans``: end-to-end jobs over a data folder, one function per job.
- ``streaming``: the same work on tables read as streams.
"""
