"""Business jobs.  Each public job takes ``(spark, data_dir)`` and returns a lazy
DataFrame; the ``*_of`` functions take DataFrames so jobs compose.  The
``*_SQL`` constants state the same results in portable SQL and serve as test
oracles."""
