"""Point-of-sale export and analytics on Spark.

The package turns the landed databases of many tills (stores) into the daily
sales exports each till delivers: ticket lines joined to their ticket and
cashier, cancelled and zero-value lines dropped, unit price and VAT split
computed in exact decimal arithmetic, one CSV file per store and day.  Around
that core it offers backfills, delivery accounting, command-stream handling
and sales reports, all as DataFrame plans.

Sub-packages:

* ``sources``   - typed readers for the till tables (Parquet snapshots, JDBC)
                  and the command stream.
* ``functions`` - column expressions: money, time text, command decoding,
                  schedule parsing.
* ``operators`` - DataFrame to DataFrame building blocks: sale-line
                  extraction, export order, CSV rendering, outcome accounting,
                  reports.
* ``plans``     - composite jobs: daily, scheduled, backfill and full-history
                  exports.
* ``sinks``     - export files and HTTP delivery.
* ``streaming`` - Structured Streaming jobs over commands, outcomes and lines.
"""

__version__ = "0.1.0"
