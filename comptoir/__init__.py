"""comptoir: batch and streaming analytics for a small retailer's files, built on Spark.

The package prices daily invoice lines, joins order lines to their orders and
products to total sales by state and city, derives calendar, time-bucket and
string features, counts words in text files, and reads and writes the CSV,
TSV, ORC and text files these jobs exchange.

Layout:

* ``functions``  - Column builders (parsing, money, dates, tokens, arrays).
* ``operators``  - DataFrame -> DataFrame transformations.
* ``sources``    - readers for delimited files, text folders and file listings.
* ``sinks``      - writers for CSV, ORC and text output, and dataset copies.
* ``plans``      - whole jobs bound to a folder of tables or files.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
