"""A shared Parquet folder as the destination of a job.

Jobs that feed a store write to such a folder where no store is at hand; the
writers in this package's other modules take the same rows to a live store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flashtally.session import scratch_dir


def delivered(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to ``folder``, by default a new one for ``name``, and return what it then holds.

    A folder that already has content is an error, so no run mixes with another.
    """
    folder = folder or scratch_dir(rows.sparkSession, name)
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.parquet(folder)
