"""Test parsing of purchase CSV lines. The malformed lines are synthetic."""

import csv
import re
from datetime import date

import pytest

from retailrec.plans import tables
from retailrec.queries.preparation import ingest_purchase_files
from retailrec.sources import schemas
from retailrec.sources.inputs import read_input
from retailrec.sources.purchase_lines import HEADER, parse_purchase_lines
from retailrec.sources.warehouse import Warehouse
from tests.support import make_dataframe, collect_sorted_rows, write_inputs

DAY = date(2024, 2, 29)
VALID_LINES = {
    "2024-02-29,c,007,0.5,1": (DAY, "c", "007", 0.5, 1),
    '"2024-02-29","c,""d""","","-1.5E-2","-128"': (DAY, 'c,"d"', None, -0.015, -128),
    "2024-02-29, C ,,,+127": (DAY, " C ", None, None, 127),
    '2024-02-29,5"\\,a,.5,01': (DAY, '5"\\', "a", 0.5, 1),
    "2024-02-29,c,a,0.,2": (DAY, "c", "a", 0.0, 2),
}
INVALID_LINES = [
    *(
        f"{day},c,a,0.5,1"
        for day in ("", "2023-02-29", "2024-2-9", "0000-01-01", " 2024-02-29")
    ),
    *(
        f"2024-02-29,c,a,{price},1"
        for price in ("NaN", "Infinity", "1d", '"0,5"', " 1", ".", "1e")
    ),
    *(
        f"2024-02-29,c,a,0.5,{channel}"
        for channel in ("", "128", "1.0", "1 ", "1\n", "web")
    ),
    "2024-02-29,c,a,0.5",
    "2024-02-29,c,a,0.5,1,",
    '2024-02-29,c,a,0.5,1,"open',
    '2024-02-29,"c,a,0.5,1',
    "2024-02-29;c;a;0.5;1",
    " ",
    '"' + 'x""' * 20_000,
]
NULL_FIELDS = (None,) * 5


@pytest.fixture(scope="module")
def outcomes(spark):
    lines = [[line] for line in (*VALID_LINES, *INVALID_LINES, None, "", HEADER)]
    parsed = parse_purchase_lines(make_dataframe(spark, "raw_line string", lines))
    return {row.raw_line: row for row in parsed.collect()}


@pytest.mark.parametrize("line", VALID_LINES)
def test_valid_lines_parse_to_expected_values(outcomes, line):
    assert outcomes[line][1:] == (True, *VALID_LINES[line], None)


@pytest.mark.parametrize("line", INVALID_LINES, ids=lambda line: line[:40])
def test_invalid_lines_have_null_fields_and_rejection_reason(outcomes, line):
    assert outcomes[line][1:-1] == (False, *NULL_FIELDS) and outcomes[line].reason


def test_empty_lines_and_headers_are_skipped(outcomes):
    assert outcomes.keys() == {*VALID_LINES, *INVALID_LINES}


def reference_parse_line(line):
    try:
        day, customer, article, price, channel = next(csv.reader([line], strict=True))
        values = date.fromisoformat(day), customer or None, article or None
        values += float(price) if price else None, int(channel)
    except (ValueError, csv.Error):
        return False, *NULL_FIELDS
    is_valid = re.fullmatch(r"\d{4}-\d\d-\d\d", day) and -128 <= int(channel) <= 127
    return (True, *values) if is_valid else (False, *NULL_FIELDS)


def test_file_ingestion_matches_stdlib_csv_parser(spark, retail_dir):
    lines = (
        read_input(spark, retail_dir, "purchase_csv")
        .select("line_id", "raw_line")
        .collect()
    )
    expected = sorted(
        (n, *reference_parse_line(line)) for n, line in lines if line and line != HEADER
    )
    assert (
        collect_sorted_rows(ingest_purchase_files(spark, retail_dir).drop("reason"))
        == expected
    )


def test_rerun_overwrites_quarantine_table(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for run_index, invalid_line in enumerate(["first junk", "second junk"]):
        lines = {"purchase_csv": [(1, "north.csv", 4, invalid_line)]}
        ingest_purchase_files(
            spark, write_inputs(tmp_path / str(run_index), lines), output_dir
        )
    quarantine = Warehouse(spark, output_dir).read(tables.QUARANTINED_LINES)
    assert (
        collect_sorted_rows(quarantine.select(schemas.PURCHASE_LINES.names))
        == lines["purchase_csv"]
    )
