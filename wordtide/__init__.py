"""wordtide: topic mining over dated short texts, written as Spark DataFrame jobs.

Raw posts are cleaned into baskets (a post's distinct content words and its day), word sets
that occur together in enough baskets are mined over the whole corpus and within sliding
day windows, and the results feed reports on persistence, drift, vocabulary and users.

Sub-packages:

- ``functions``: Column-level text and date rules.
- ``sources``: readers and writers of posts, baskets, CSV exports and reports.
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, windows, mining, ...).
- ``plans``: end-to-end jobs that read a folder of tables and return a result DataFrame.
- ``streaming``: Structured Streaming and incremental versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
