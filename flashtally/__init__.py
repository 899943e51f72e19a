"""flashtally: event-stream and table jobs for a bookshop's live sales data, on Spark.

The package turns raw topic exports, text logs, JDBC tables, wide-column cell
exports and document exports into typed tables, counts, rankings and keyed
writes. Every job is a DataFrame transformation planned by Catalyst; streaming
jobs use Structured Streaming with checkpoints.

Layout:

- ``functions``: column expressions (trimming, splitting, time parsing).
- ``sources``: readers for topic envelopes, files, JDBC, cells and documents.
- ``operators``: reusable DataFrame-to-DataFrame steps (windows, ranking, text,
  records, keyed state).
- ``sinks``: writers for JDBC, key-value stores, wide-column stores, topics and
  document stores.
- ``plans``: the jobs, one function per job, each taking a session and the
  folder that holds the input tables.
- ``streaming``: the restartable streaming jobs.
"""

from flashtally.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
