"""hireflow: Spark-native analytics for a job marketplace.

The package turns behaviour events, job postings, surveys, career documents
and model replies into nightly reports, machine-learning features, search
indexes and recommendation lists.  Every job is a DataFrame transformation
that Spark partitions and shuffles; Python only runs inside tasks where a
built-in expression cannot state the rule.

Layout:

* ``sources``    declared schemas, table readers, tolerant JSON-lines scans, sinks
* ``functions``  reusable column expressions (text rules, ids, tokens, time parsing)
* ``operators``  pure ``DataFrame -> DataFrame`` operators grouped by domain
* ``plans``      runnable jobs: read the tables under a folder, apply operators,
                 perform the writes a job owns, return the result
* ``streaming``  Structured Streaming jobs (live window counts, ingest landing,
                 event replay)
"""

__version__ = "0.1.0"
