"""Customer analytics over shop orders and free-text reviews, built on Apache Spark.

Stages are plain ``DataFrame -> DataFrame`` functions:

* ``operators.summary``      per-customer and per-product order summaries (silver)
* ``operators.enrichment``   sentiment, topic and one-line summary for each review
* ``operators.analytics``    the joined customer table (gold) and review breakdowns
* ``operators.selection``    unhappy customers and top spenders
* ``operators.outreach``     prompts and drafted outreach emails
* ``plans.refresh``          the full batch refresh that stores the five tables
* ``streaming``              the same stages kept current from streaming feeds
* ``jobs``                   one ready-to-run job per query over a data folder
"""

