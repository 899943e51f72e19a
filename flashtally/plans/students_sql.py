"""Expected-result SQL (DuckDB dialect) for the student table replay."""

TABLE_TO_STREAM_SQL = "SELECT id, name, sex, age, department FROM student_rows"
