"""furrow: Spark jobs for farm-program payment records.

The library loads and cleans payment sheets, builds address keys, enriches
addresses with stored lookup answers, classifies payees with ordered keyword
rules and manual overrides, and summarizes payments by year, program, payee
type, state and census tract. Every stage is a ``DataFrame -> DataFrame``
function so stages compose with ``DataFrame.transform``.

Subpackages:

* ``furrow.functions`` - column expressions (cleaning, keys, parsing).
* ``furrow.operators`` - DataFrame stages (ingest, enrich, classify, summaries).
* ``furrow.plans`` - table-level jobs that read a folder of Parquet tables: payments,
  summaries, places and loans, further descriptives, stored outputs, the live lookup
  stage, the enrichment stream, and their reference SQL.
* ``furrow.sources`` - stage storage, guarded writes, CSV audits, and the workbook and
  boundary-archive load jobs.
* ``furrow.streaming`` - incremental enrichment over a stream of payments.
"""

__version__ = "0.1.0"
