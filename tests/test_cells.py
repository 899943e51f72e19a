import pytest

from flashtally.plans import cells, cells_sql
from tests.oracle import assert_matches

CASES = [
    (cells.cell_snapshot, cells_sql.CELL_SNAPSHOT_SQL),
    (cells.cell_column_scan, cells_sql.CELL_COLUMN_SCAN_SQL),
    (cells.cell_range_scan, cells_sql.CELL_RANGE_SCAN_SQL),
    (cells.cells_to_row, cells_sql.CELLS_TO_ROW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cell_jobs_match_expected_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


def test_range_uses_byte_order(spark):
    df = spark.createDataFrame(
        [(k, "cf1", "age", "1", 1) for k in ["1000", "1001", "10010", "1003", "1004", "101"]],
        "row_key string, family string, qualifier string, value string, version long")
    from flashtally.sources.cells import range_scan

    keys = sorted(r[0] for r in range_scan(df, "cf1", "1001", "1004").collect())
    assert keys == ["1001", "10010", "1003"]


def test_line_to_puts_then_row(spark):
    from flashtally.sources.cells import rows_as_lines

    lines = spark.createDataFrame([("1001,ann,20",), ("8,,",)], "line string")
    puts = cells.lines_to_puts(lines)
    got = sorted(tuple(r) for r in puts.collect())
    assert got == [("1001", "cf1", "age", "20"), ("1001", "cf1", "name", "ann"),
                   ("8", "cf1", "age", ""), ("8", "cf1", "name", "")]
    row = dict((r[0], r[1]) for r in rows_as_lines(puts).collect())
    assert row["1001"] == "20,ann"


def test_put_cells_batches_per_partition(spark):
    from flashtally.sinks.cells import put_cells

    lines = spark.createDataFrame([(f"{i},n{i},{i}",) for i in range(25)], "line string").repartition(3)
    puts = cells.lines_to_puts(lines)
    sent = spark.sparkContext.accumulator(0)
    batches = spark.sparkContext.accumulator(0)

    class Client:
        def put(self, table, rows):
            assert table == "t" and 0 < len(rows) <= 4
            sent.add(len(rows))
            batches.add(1)

        def close(self):
            pass

    put_cells(puts, "t", Client, batch_size=4)
    assert sent.value == 50 and batches.value >= 13
