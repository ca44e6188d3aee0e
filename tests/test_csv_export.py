import csv

import pytest
from pyspark.errors import AnalysisException

from barkeep.schemas import BAR_COLUMNS
from barkeep.sources.tables import InputTables
from barkeep.storage.csv_export import export_sorted, read_export
from tests.support import list_data_files, collect_sorted_tuples


def test_export_is_sorted_across_files_and_round_trips(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stocks = InputTables(session, awkward_dir).stocks
    export_dir = str(tmp_path / "export")
    expected = collect_sorted_tuples(stocks)
    export_sorted(stocks, export_dir)

    paths = sorted(list_data_files(export_dir))
    exported_rows = []
    for path in paths:
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == list(BAR_COLUMNS)
        exported_rows += rows
    assert len(paths) > 1
    assert exported_rows == [
        ["" if value is None else str(value) for value in row] for row in expected
    ]
    assert collect_sorted_tuples(read_export(session, export_dir)) == [
        (*row, row_number) for row_number, row in enumerate(expected, 1)
    ]


def test_export_fails_if_directory_exists(spark, awkward_dir, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        export_sorted(InputTables(spark, awkward_dir).stocks, str(tmp_path))
