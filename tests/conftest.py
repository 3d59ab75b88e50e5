import os
from pathlib import Path

import hypothesis
import pyarrow.parquet as pq
import pytest

from corpusflow.session import session_builder
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import Dataset, make_arrow_table

hypothesis.settings.register_profile("corpusflow", deadline=None, database=None)
hypothesis.settings.load_profile("corpusflow")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("corpusflow-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        # A time zone with DST and a half-hour offset exposes any reliance on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLES", "sf0.01,awkward").split(",")
)
def data(request, spark, tmp_path_factory) -> Dataset:
    """Provide each dataset in TEST_TABLES: `awkward`, `empty` or a directory in TEST_DATA_DIR."""
    if request.param not in ("awkward", "empty"):
        return Dataset(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    data_dir = tmp_path_factory.mktemp(request.param)
    for name, (schema, rows) in EDGE_CASE_TABLES.items():
        table = make_arrow_table(schema, rows if request.param == "awkward" else [])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return Dataset(data_dir)
