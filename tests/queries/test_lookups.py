from corpusflow import schemas
from corpusflow.plans import companies, lookups
from corpusflow.sources.catalog import Warehouse
from corpusflow.sql import calls
from tests.support import assert_same_rows, make_df, count_scanned_rows


def test_installed_functions_avoid_repeated_full_log_scans(spark, data, monkeypatch):
    overwrite_table = Warehouse.overwrite_table
    input_files = {}

    def capture_input_files(warehouse, name, df):
        input_files[name] = df.inputFiles()
        return overwrite_table(warehouse, name, df.limit(0))

    monkeypatch.setattr(Warehouse, "overwrite_table", capture_input_files)
    lookups.install_lookup_schema(spark, data.dir)
    assert input_files["answers"]
    assert not any("lookup_requests" in file for file in input_files["answers"])


def test_split_by_tool_preserves_supported_calls_and_prunes_scans(spark):
    extract_calls = [(1, "extract", "a"), (1, "extract", "a"), (None, "extract", None)]
    supported = [*extract_calls, (2, "get_dividends", "")]
    unsupported = [(3, None, "a"), (4, "", "a"), (5, "EXTRACT", "a")]
    split_df = calls.split_by_tool(
        make_df(spark, schemas.LOOKUP_REQUEST, supported + unsupported)
    )
    assert_same_rows(split_df, make_df(spark, schemas.LOOKUP_REQUEST, supported))
    assert count_scanned_rows(split_df.filter("tool = 'extract'")) == len(extract_calls)
    assert calls.split_by_tool(make_df(spark, schemas.LOOKUP_REQUEST, [])).isEmpty()
