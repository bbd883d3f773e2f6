"""stockflow: warehouse stock analytics on Spark.

From a SKU catalogue and daily demand, stockflow cleans and loads a star
schema, sizes a static (s, S) reorder policy per SKU, backtests it day by day
into a stock ledger, and reports service levels, ABC revenue classes and the
stockouts and overstock that cost the most money.

Every operator is a plain function from DataFrames to a lazy DataFrame, so
Catalyst plans the whole job and the work scales out by SKU.

Layout:

- ``stockflow.schema``: star table schemas, raw column lists, policy defaults.
- ``stockflow.functions``: column helpers (exact rounding, day parsing).
- ``stockflow.sources``: raw table readers, star publishing, CSV export.
- ``stockflow.operators``: cleaning, validation, policy, replay, ledger and
  report operators.
- ``stockflow.plans``: end-to-end jobs that take ``(spark, data_dir)``.
- ``stockflow.streaming``: streaming jobs that keep results current.
"""

__version__ = "0.1.0"
