"""The working memory of Python workers must not scale with Spark's Arrow batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.util import PythonEvalType

from corpusflow.functions.chunking import DEFAULT_SPLITTER
from corpusflow.functions.embedders import HASHING_EMBEDDER
from corpusflow.functions.vectors import to_vectors
from corpusflow.functions.wikitext import markup_to_text
from corpusflow.models import axes
from corpusflow.models.term_vectors import TermVectorModel
from tests.support import make_df

NUM_ROWS = 10_000


@pytest.fixture
def peak_mb(spark, monkeypatch):
    """Return a function that measures the peak memory, in MB, of the most recently defined UDF.

    The UDF is run on a single batch, as it would be on a worker.
    """
    captured_udfs = []
    original_arrow_udf = arrow_udf

    def capture_udf(func, return_type=None):
        if return_type is None:
            return lambda decorated_func: capture_udf(decorated_func, func)
        captured_udfs.append(original_arrow_udf(func, return_type))
        return captured_udfs[-1]

    def measure_peak_mb(batch):
        udf = captured_udfs[-1]
        is_iterator_udf = udf.evalType == PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF
        tracemalloc.start()
        try:
            results = udf.func(iter([batch])) if is_iterator_udf else [udf.func(batch)]
            assert sum(map(len, results)) == len(batch)
            return tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(F, "arrow_udf", capture_udf)
    return measure_peak_mb


@pytest.mark.parametrize(
    "function", [markup_to_text, DEFAULT_SPLITTER, HASHING_EMBEDDER.embed]
)
def test_text_udf_peak_memory_is_below_batch_size(peak_mb, function):
    function(col("text"))
    batch = pa.array(["watercourse " * 80] * NUM_ROWS)
    assert peak_mb(batch) < batch.nbytes / 1e6


def test_axis_ranker_peak_memory_is_below_batch_size(spark, peak_mb):
    batch = to_vectors(np.random.default_rng(0).standard_normal((NUM_ROWS, 256)))
    sample_df = make_df(spark, "vector array<double>", zip(batch[:20].to_pylist()))
    axes.make_axis_ranker(axes.coordinate_sums(sample_df))(16)
    assert peak_mb(batch) < batch.nbytes / 1e6


def test_trained_embedder_peak_memory_is_below_batch_size(spark, tmp_path, peak_mb):
    word_ids = np.random.default_rng(0).integers(2000, size=(NUM_ROWS, 200)).tolist()
    batch = pa.array([" ".join(f"w{word_id}" for word_id in row) for row in word_ids])
    model = TermVectorModel(spark, str(tmp_path))
    model.train(make_df(spark, "text string", zip(batch[:100].to_pylist())), "text")
    model.embedder()
    assert peak_mb(batch) < batch.nbytes / 1e6
