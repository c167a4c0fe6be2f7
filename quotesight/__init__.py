"""quotesight: RFQ enrichment with trade statistics on Spark.

The main entry point is :func:`quotesight.operators.enrich.decorate`, which
adds every metric to every RFQ in one set-based plan; ``quotesight.plans``
holds ready-made jobs over a folder of the desk's tables.
"""

__version__ = "0.1.0"
