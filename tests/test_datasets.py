"""Test per-shard header detection for large CSV extracts. The file contents are synthetic."""

import gzip

from tests.support.rows import assert_same_rows
from tillhouse.sources.datasets import read_dataset

COLUMNS = {"id": "bigint", "name": "string"}


def test_header_detection_handles_unusual_file_names_and_leading_bytes(spark, tmp_path):
    files = {
        "plain.csv": b"id,name\n1,a\n",
        "café 100% #2+[x].csv": b"\xef\xbb\xbfname,id\r\nb,2\r\n",
        "blank_start.csv": b"\n\nname,id\nc,3",
        "packed.csv.gz": gzip.compress(b"id\n4\n"),
        "blank.csv": b"\n",
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    df = read_dataset(spark, str(tmp_path), COLUMNS, "csv", line_breaks_in_cells=False)
    assert_same_rows(df, [(1, "a"), (2, "b"), (3, "c"), (4, None)])


def test_header_detection_reads_only_start_of_file(spark, tmp_path):
    content = gzip.compress(
        b"id,name\n" + b"".join(b"%d,x\n" % row_id for row_id in range(500_000))
    )
    # Truncate the file so that any attempt to read it in full fails.
    (tmp_path / "cut.csv.gz").write_bytes(content[:-1000])
    assert read_dataset(spark, str(tmp_path), COLUMNS, "csv").columns == list(COLUMNS)
