"""termloom: a Spark-native inverted-index builder.

Documents come in from tables, text files or message streams; termloom
tokenizes them, counts term frequencies, builds sorted and gap-encoded posting
lists and computes collection statistics.  Every job is a DataFrame-to-DataFrame
function built from Spark's own SQL expressions, so batch and Structured
Streaming share the same code and Catalyst plans it end to end.

Layout:

* ``functions``  column expressions: tokenizer, field counter, gap encoding,
  text renderings.
* ``sources``    readers and writers: tables, line corpora, posting tuple
  files, message topics, text sinks.
* ``operators``  DataFrame operators: postings, posting lists, ordered scans
  over blocks, statistics, scoring, search, duplicate detection, sketches.
* ``streaming``  Structured Streaming jobs over message and file streams.
* ``plans``      named end-to-end jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
