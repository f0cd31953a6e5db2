"""shoplens: sales reports and chat moderation for a phone shop, built on Spark DataFrames.

The package turns three shop tables (an order feed with baskets of phone ids, a phone
catalogue and a table of buyer locations) into period reports, history tables and data
quality checks, and screens chat messages against a word blocklist in batch or as a
stream.  Every operator is a DataFrame-to-DataFrame function made of built-in Spark
expressions, so Catalyst can push filters into the scans and plan the shuffles.

Subpackages:

* ``sources``    -- reading the shop tables (files or JDBC) and checking their columns.
* ``functions``  -- column expressions: period labels, message tokens, map projection.
* ``operators``  -- the relational building blocks (explode, price, aggregate, rank, ...).
* ``plans``      -- end-to-end jobs: reports, stored reports, loads, moderation.
* ``streaming``  -- Structured Streaming versions of the moderation and order jobs.
"""

__version__ = "0.1.0"
