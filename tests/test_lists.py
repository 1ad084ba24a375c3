"""Ticker list parsing on lines the tests build, odd lines included."""

from marketlens.sources import lists


def test_bullets_and_shards(spark):
    # made-up list lines with odd bullets, padding, case and a carriage return
    lines = spark.createDataFrame([
        ("symbols-A.md", 1, "# Symbols Starting with A"),
        ("symbols-A.md", 2, ""),
        ("symbols-A.md", 3, "Symbols listed with `.NS` suffix."),
        ("symbols-A.md", 5, "- ABC.NS"),
        ("symbols-A.md", 6, "*   abc.ns  \r"),
        ("symbols-A.md", 7, "-A&B.NS"),
        ("symbols-A.md", 8, "  - A-1.NS"),
        ("symbols-0-9.md", 5, "- 3M.NS"),
        ("sector/IT.md", 1, "# It"),
        ("sector/IT.md", 5, "- ABC.NS"),
        ("sector/real_estate.md", 5, "* ABC.NS"),
        ("sector/IT.md", 6, "- abc.ns"),
    ], "path string, line_no long, text string")
    syms = {(r.symbol, r.shard) for r in lists.symbol_lists(lines).collect()}
    assert syms == {("ABC.NS", "A"), ("A-1.NS", "A"), ("3M.NS", "0-9")}
    secs = {(r.symbol, r.sector_list) for r in lists.sector_lists(lines).collect()}
    assert secs == {("ABC.NS", "IT"), ("ABC.NS", "real_estate")}


def test_list_overlap_counts_each_pair(spark):
    # made-up memberships: two symbols in the same three lists, one in four
    rows = [("A.NS", x) for x in ("IT", "power", "renewables")] + \
           [("B.NS", x) for x in ("IT", "power", "renewables")] + \
           [("C.NS", x) for x in ("IT", "power", "renewables", "defence")] + [("D.NS", "IT")]
    m = spark.createDataFrame(rows, "symbol string, sector_list string")
    got = {(r.sector_a, r.sector_b): r.shared for r in lists.list_overlap(m).collect()}
    assert got == {("IT", "power"): 3, ("IT", "renewables"): 3, ("power", "renewables"): 3,
                   ("IT", "defence"): 1, ("defence", "power"): 1, ("defence", "renewables"): 1}
