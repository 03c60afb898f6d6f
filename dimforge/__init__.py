"""dimforge: dimensional analytics on Spark.

Cleans CRM, order and click-stream extracts, matches people across systems by
normalized email, derives Type 2 customer versions from a tier change log,
keys every order to the version valid when it was placed, and computes the
daily and lifetime rollups, data checks and reports on top of that star
schema. Everything is expressed as DataFrame transformations so Catalyst can
prune, push down and plan the shuffles.

Layout:
    functions/  column expressions (email normalization, keys, dates)
    operators/  reusable DataFrame operators (SCD2 intervals, as-of join,
                gap sessions, connected components, latest-per-key, checks)
    sources/    raw schemas, readers, CSV ingest and table publishing
    plans/      the models, checks and reports composed from operators
    streaming/  Structured Streaming jobs (CDC upsert, event dedupe,
                sessions, hourly counts)
    jobs.py     runnable jobs taking (spark, data_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
