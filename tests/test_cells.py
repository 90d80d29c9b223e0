import pyarrow as pa

from kinsift.functions.cells import select_cell_ranges, has_min_cells, try_cast_numeric

# Maps each input cell to its expected (bigint, double) values.
NUMERIC_PARSE_CASES = {
    "0": (0, 0.0),
    "1": (1, 1.0),
    " -12 ": (-12, -12.0),
    "+007": (7, 7.0),
    "9223372036854775807": (2**63 - 1, 2.0**63),
    "9223372036854775808": (None, 2.0**63),
    "1.": (None, 1.0),
    ".5": (None, 0.5),
    "6.5E-05": (None, 0.000065),
    **dict.fromkeys(
        ["NA", "", ".", "nan", "Infinity", "1d", "0x1p3", None], (None, None)
    ),
    **dict.fromkeys(["0/1", "0.12,0.4", "1\r", "1\n", "٣"], (None, None)),
}


def test_try_cast_numeric_accepts_only_decimal_literals(spark):
    df = spark.createDataFrame(pa.table({"cell": list(NUMERIC_PARSE_CASES)}))
    rows = df.selectExpr(
        "cell", try_cast_numeric("cell", "bigint"), try_cast_numeric("cell", "double")
    ).collect()
    assert {
        cell: (integer, double) for cell, integer, double in rows
    } == NUMERIC_PARSE_CASES


def test_cell_counts_and_ranges_match_str_split(spark):
    lines = ["", "a", "\t", "\t\t\t", "a\t\té\t", "\tb\tc\td", "a\tb\tc\td\te"]
    ranges = "array(named_struct('last', 1, 'n', 1), named_struct('last', 4, 'n', 2))"
    df = spark.createDataFrame(pa.table({"line": lines})).selectExpr(
        "line",
        has_min_cells("line", 2),
        has_min_cells("line", 4),
        select_cell_ranges("line", ranges),
    )
    for line, has_two, has_four, selected in df.collect():
        cells = line.split("\t")
        assert (has_two, has_four) == (len(cells) >= 2, len(cells) >= 4)
        assert not has_four or selected.split("\t") == [cells[0], *cells[2:4]]
