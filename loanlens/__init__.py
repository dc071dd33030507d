"""loanlens: credit-risk analytics for single-family mortgage data on Spark.

The library reads loan origination and monthly performance records, labels
every loan by whether it ever defaulted, builds model features, trains and
evaluates default classifiers, and reports portfolio analytics.  Every step is
a DataFrame transformation planned by Catalyst; MLlib does the model fitting.

Layout:
    functions/  column expressions (status parsing, feature formulas, periods)
    sources/    table, delimited-text and Parquet readers and writers
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs and named queries taking (spark, base_dir)
    streaming/  Structured Streaming jobs over arriving performance records
"""

__version__ = "0.1.0"
