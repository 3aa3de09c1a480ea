"""recordsync: extract and load business records at scale with Spark.

The package splits tables or an external service into ranges without losing
rows, decodes raw service records into typed DataFrames, applies batched
inserts, updates and upserts with a per-record result ledger, and keeps the
surrounding data-quality and change-feed jobs on Spark executors.

Subpackages:
    functions  column expressions (type classes, timestamps, numbers, messages)
    sources    readers: tables, describe documents, raw query pages, payloads,
               caller-supplied remote fetches
    operators  DataFrame-to-DataFrame operators (ranges, extract, load, ledger,
               change feeds, hierarchies, profiles, relations, model)
    plans      runnable jobs that read the input tables and compose operators
    streaming  Structured Streaming versions of the ledger, sync and decode jobs
"""

__version__ = "0.1.0"
