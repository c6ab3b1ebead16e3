"""Compare multi-split CSV reads with Python's csv module, using synthetic data."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from starstreak.session import session_settings
from starstreak.sources.csv_records import read_csv_records
from tests.support.compare import collect_tuples

HEADINGS = ["tag", "two\nlines", "note"]


def make_edge_case_csv(line_end: str) -> str:
    """Build a CSV with embedded quotes and newlines, fields that span splits, and malformed rows."""
    rng = random.Random(4)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(HEADINGS)
    tokens = ['"', '""', ",", "\n", "\r\n", "\n\n", "é", "a.fits,Vega", " ", "\\"]
    for i in range(150):
        fields = (
            "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 9]))) for _ in range(2)
        )
        writer.writerow([i, *fields])
        if i % 40 == 7:
            writer.writerow([i, "x.fits,Deneb,9\n" * 60, '"\n' * 150])
            buffer.write(
                f'{i},5" lens,"a, b"{line_end * 2}short{line_end}1,2,3,4{line_end}'
            )
    return buffer.getvalue() + "last,without,an end"


@pytest.mark.parametrize(
    ("line_end", "split_bytes"),
    [("\n", 2**20), ("\n", 311), ("\r\n", 400), ("\r", 900)],
)
def test_records_and_order_are_independent_of_split_size(
    spark, tmp_path, line_end, split_bytes
):
    text = make_edge_case_csv(line_end)
    csv_path = tmp_path / "log [1].csv"
    csv_path.write_bytes(text.encode())
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = ([field or None for field in [*row, "", ""][:3]] for row in rows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        header, records_df = read_csv_records(spark, str(csv_path))
        n_partitions = (
            spark.read.text(str(tmp_path))
            .select(spark_partition_id())
            .distinct()
            .count()
        )
    assert n_partitions >= len(text) // split_bytes
    assert header == HEADINGS
    assert collect_tuples(records_df) == [
        (i, *row) for i, row in enumerate(expected, start=1)
    ]


def test_empty_file_raises_and_header_only_file_has_no_records(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    with pytest.raises(ValueError, match="header"):
        read_csv_records(spark, str(tmp_path))
    (tmp_path / "header.csv").write_text("\ntag,target\n")
    header, records_df = read_csv_records(spark, str(tmp_path))
    assert (header, records_df.collect()) == (["tag", "target"], [])
