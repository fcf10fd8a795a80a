"""jobscope: job-posting analytics on Spark.

The package turns landed search-result pages or flat raw postings into a
clean, skill-tagged posting table, loads it idempotently into a small star
schema (``companies``, ``jobs``, ``job_skills``) and answers the market
questions a recruiting or analytics team asks of that store: which skills,
cities, categories and employers lead, what each employer's skill gap is
against the market, and how much of the data backs every figure.

Every operator is a plain function from DataFrames to a DataFrame, so
Catalyst sees one declarative plan per question and the work runs on the
cluster.  Input and output happen only at the edges (``sources``,
``plans`` and ``streaming``).

Modules
-------
``functions``  column expressions: missing tokens, skill matching, dates, ratios
``sources``    result-page, posting, CSV and store readers and writers
``operators``  paging, flattening, cleaning, quality, loading, analytics, gap
``plans``      whole jobs: the batch load and the full refresh
``streaming``  the same jobs driven by a landing folder
"""

__version__ = "0.1.0"
