"""Read MediaWiki XML dumps, plain or bz2, laid out as ``<location>/dump_date=<date>/<files>``.

Files are read as text with ``</page>`` as the delimiter. Spark's XML source would assign a whole
file to one task; the text source splits even a single bz2 file across the cluster. A record ends at
its closing tag or at the next page's opening tag, so a truncated record does not corrupt adjacent
ones. Any content between records is emitted as a separate malformed record.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

from corpusflow.operators.pages import parse_pages
from corpusflow.sources.files import glob_paths

_PAGE_END = "</page>"
_FILE_FOOTER = "</mediawiki>"
_READ_OPTIONS = {"lineSep": _PAGE_END, "recursiveFileLookup": "true"}

_OPENING = r"<page[\s/>]"
_CLOSING = r"</page\s*+>"
_CDATA_OR_COMMENT_PATTERN = r"<!\[CDATA\[.*?\]\]>|<!--.*?-->"
_RECORD_PATTERN = rf"{_OPENING}(?:[^<]++|{_CDATA_OR_COMMENT_PATTERN}|(?!{_OPENING}|{_CLOSING})<)*+(?:{_CLOSING})?"
_RECORD_OR_REMAINDER_PATTERN = rf"(?s){_RECORD_PATTERN}|(?:[^<]++|(?!{_OPENING})<)++"
# Matches anything except whitespace and the file header. The last chunk has no real closing tag.
_IS_RECORD_PATTERN = r"\A[\s\uFEFF]*+(?!\z|</page>\z|<(?:\?xml|mediawiki)\b)"


def list_dumps(spark: SparkSession, location: str) -> dict[date, str]:
    """Return the dump folders under a location, keyed by date, oldest first."""
    if not glob_paths(spark, location):
        raise FileNotFoundError(f"There is no dump location {location}")
    folders = glob_paths(spark, f"{location}/dump_date=*")
    return {date.fromisoformat(folder.rsplit("=", 1)[1]): folder for folder in folders}


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record, with ``dump_date``, ``file_path``, ``page_xml`` and the parsed page.

    ``dump_date`` is null for files outside a date partition.
    """
    return parse_pages(_extract_records(spark.read.options(**_READ_OPTIONS).text(path)))


def stream_dump(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_dump``, processing each file once."""
    reader = spark.readStream.options(**_READ_OPTIONS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return parse_pages(_extract_records(reader.text(path)))


def _extract_records(chunks_df: DataFrame) -> DataFrame:
    dump_date = regexp_extract("_metadata.file_path", r".*/dump_date=([^/]+)/", 1)
    chunk = col("value")
    is_last_chunk = btrim(chunk, lit(" \t\r\n")).endswith(_FILE_FOOTER)
    restored_xml = when(is_last_chunk, replace(chunk, lit(_FILE_FOOTER))).otherwise(
        concat(chunk, lit(_PAGE_END))
    )
    return chunks_df.select(
        dump_date.try_cast("date").alias("dump_date"),
        "_metadata.file_path",
        explode(
            regexp_extract_all(restored_xml, lit(_RECORD_OR_REMAINDER_PATTERN), 0)
        ).alias("page_xml"),
    ).filter(col("page_xml").rlike(_IS_RECORD_PATTERN))
