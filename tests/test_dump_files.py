import bz2
import random
from datetime import date

import pytest

from corpusflow.operators.pages import (
    summarize_page_outcomes,
    parse_pages,
    select_revision,
    to_articles,
)
from corpusflow.sources.dumps import list_dumps, read_dump
from tests.awkward_tables import make_dump_file, make_page_xml, revision
from tests.support import make_df, settings, values


@pytest.mark.parametrize("name", ["dump.xml", "dump.xml.bz2"])
def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, name):
    rng = random.Random(0)
    texts = [f" {rng.randbytes(150).hex()} </page> é\n" for _ in range(2000)]
    content = make_dump_file(
        *(
            make_page_xml(n, f"Page {n}", revision(1, text))
            for n, text in enumerate(texts)
        )
    )
    (tmp_path / name).write_bytes(
        bz2.compress(content, 1) if name.endswith("bz2") else content
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        pages_df = read_dump(spark, str(tmp_path / name))
        assert pages_df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert pages_df.filter("NOT well_formed OR dump_date IS NOT NULL").isEmpty()
        assert values(to_articles(pages_df), "page_id", "text") == list(
            enumerate(texts)
        )


def test_truncated_record_does_not_affect_adjacent_records(spark, tmp_path):
    # The middle record is intentionally truncated.
    records = [make_page_xml(n, "Title", revision(1)) for n in range(3)]
    (tmp_path / "dump_date=2025-01-01").mkdir()
    file = tmp_path / "dump_date=2025-01-01" / "dump.xml"
    file.write_bytes(make_dump_file(records[0], records[1][:50], records[2]))
    assert list(list_dumps(spark, str(tmp_path))) == [date(2025, 1, 1)]
    pages_df = read_dump(spark, str(tmp_path)).filter("dump_date = '2025-01-01'")
    assert values(pages_df, "page_id", "well_formed") == [
        (None, False),
        (0, True),
        (2, True),
    ]


def test_tag_variants_and_truncated_records_do_not_drop_pages(spark, tmp_path):
    # These records are intentionally modified and truncated.
    valid_xml = make_page_xml(1, "Title", revision(1, "TEXT"))
    records = [
        valid_xml.replace("<page>", tag) for tag in ("<page >", '<page\nxml:lang="en">')
    ]
    records += [
        valid_xml.replace("</page>", "</page >"),
        valid_xml.replace("<title>", "<pages/><title>"),
    ]
    records += [valid_xml.replace("TEXT", "<![CDATA[a <page> b]]><!-- <page> -->")]
    records += [
        record
        for end in range(1, len(valid_xml))
        for record in (valid_xml[:end], valid_xml)
    ]
    (tmp_path / "dump.xml").write_bytes(
        make_dump_file(*records, valid_xml.removesuffix("</page>"))
    )
    records_df = make_df(
        spark, "dump_date date, page_xml string", [(None, xml) for xml in records]
    )
    in_memory_counts = values(
        summarize_page_outcomes(parse_pages(records_df)), "outcome", "record_count"
    )
    assert in_memory_counts == [
        ("article", len(valid_xml) + 4),
        ("malformed", len(valid_xml) - 1),
    ]
    dump_counts = values(
        summarize_page_outcomes(read_dump(spark, str(tmp_path))),
        "outcome",
        "record_count",
    )
    assert dump_counts == [in_memory_counts[0], ("malformed", len(valid_xml))]


def test_select_revision_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="pick"):
        select_revision(spark.range(1), "best")
