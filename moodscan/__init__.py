"""moodscan: lexicon-based sentiment analytics for large tables of posts, on Spark.

The package is organised by role:

* ``functions`` -- column expressions (tokeniser, punctuation strip, moods, quantiser, UTC calendar helpers).
* ``sources``   -- readers and writers with declared schemas (feed tables, lexicon text files, stored tables).
* ``operators`` -- DataFrame-to-DataFrame transformations (posts, lexicon, tagging, scoring, moods, search,
  places, analytics, approximate summaries, incremental state).
* ``streaming`` -- Structured Streaming jobs over an arriving post feed.
* ``plans``     -- end-to-end jobs that read a folder of input tables and return one result DataFrame each.
"""

__version__ = "0.1.0"
