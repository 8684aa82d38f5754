"""postlens: keyword, engagement and sentiment analytics over archives of social-media statuses.

The library is a set of Spark DataFrame jobs. ``functions`` holds Column
expressions (time parsing, text cleaning, engagement metrics, a Porter
stemmer), ``sources`` reads landed statuses and the small word and keyword
lists, ``operators`` turns them into tables, ``plans`` chains operators into
restartable runs, and ``streaming`` keeps the same tables current from a
stream of landed files.
"""

__version__ = "0.1.0"
