"""patrolstat: Spark analytics for police incident and census geography data.

The package turns delivered police and census files into typed tables,
gives each neighbourhood (LSOA) its dominant census classification,
enriches street crimes with it, builds frequency-ranked reports on crimes
and stop-and-search events, exports them as CSV, text or JSON documents,
keeps them current from streams and incremental deliveries, and trains a
decision tree that predicts whether an investigation closes without a
suspect.

Layout:

- ``functions``: column expressions (blank handling, CSV line splitting,
  local hour, force names).
- ``operators``: reusable DataFrame operators (frequency reports, vote
  tallies, latest-row merges, repeatable hash sampling).
- ``sources``: readers and writers (project tables, CSV trees, report
  text, JSON document collections, raw delivered lines).
- ``plans``: the jobs, each a function from DataFrames to a DataFrame,
  plus a wrapper that reads a folder of tables.
- ``streaming``: Structured Streaming versions of the reports and loads.
"""

__version__ = "0.1.0"
