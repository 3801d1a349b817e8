"""cwelake: vulnerability analytics as Spark DataFrame jobs.

The package turns raw security inputs (CVE, NVD and GitHub advisory files,
labelled code corpora, repository source trees, saved model scores and saved
scan findings) into keyed tables, profiles, features, trained models and
deduplicated findings.  Every operator is a function from DataFrame to
DataFrame built on the DataFrame API, so Catalyst can prune, push down and
fuse it.

Layout:

* ``sources``   - readers and parsers of the raw inputs.
* ``functions`` - column expressions shared by operators (Python-compatible
  text semantics, hashing, regex helpers).
* ``operators`` - the reusable building blocks (chunkers, rules, features,
  metrics, dataset construction, models).
* ``plans``     - end-to-end jobs over a folder of input tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the keyed ingest jobs.
"""

__version__ = "0.1.0"
