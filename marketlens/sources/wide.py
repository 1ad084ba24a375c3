"""Wide price tables: one column per (field, ticker), as spreadsheet and provider
downloads deliver several tickers at once.

A column is ``<Field>_<ticker>``: the field is the text before the first ``_``
(any case) and the ticker everything after it, so tickers may hold ``.``, ``&``,
``-`` and ``_`` or start with a digit. The unpivot reads only column names on the
driver; the rows are turned long on the executors with one ``inline`` of an array
holding one struct per ticker.

A market has more tickers than a table can have columns, so it comes as many wide
tables. ``unpivot_stacked`` turns them long together: their rows lie under common
column names, and each table's header says which ticker a column holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.schemas import OHLCV


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def wide_columns(columns, time_col: str = "ts") -> dict:
    """Map ticker -> {field: column name} for every ``<field>_<ticker>`` column."""
    out: dict = {}
    for name in columns:
        if name == time_col or "_" not in name:
            continue
        field, ticker = name.split("_", 1)
        field = field.lower()
        if field in OHLCV and ticker:
            out.setdefault(ticker, {})[field] = name
    return out


def unpivot_bars(wide: DataFrame, time_col: str = "ts", keep: Sequence[str] = ()) -> DataFrame:
    """Long bars ``(symbol, ts, open, high, low, close, volume)`` from a wide table.

    A (symbol, ts) is kept when at least one of its five fields is non-NULL.
    Column order in the wide table does not matter. The columns ``keep`` go with
    every bar, in front.
    """
    groups = wide_columns(wide.columns, time_col)
    types = {"volume": "bigint"}
    structs = []
    for ticker in sorted(groups):
        cols = groups[ticker]
        fields = [F.lit(ticker).alias("symbol")]
        for f in OHLCV:
            c = _quoted(cols[f]) if f in cols else F.lit(None)
            fields.append(c.cast(types.get(f, "double")).alias(f))
        structs.append(F.struct(*fields))
    if not structs:
        raise ValueError(f"no <field>_<ticker> columns among {wide.columns}")
    long = wide.select(*keep, _quoted(time_col).alias("ts"), F.inline(F.array(*structs)))
    present = F.lit(False)
    for f in OHLCV:
        present = present | F.col(f).isNotNull()
    return long.filter(present).select(*keep, "symbol", "ts", *OHLCV)


def unpivot_stacked(wide: DataFrame, headers: DataFrame, table_col: str = "sheet", time_col: str = "ts") -> DataFrame:
    """Long bars from many wide tables stacked in ``wide``, told apart by ``table_col``.

    Their columns are ``<Field>_<place>``; ``headers`` has the ``symbol`` of each
    ``(table_col, place)``.
    """
    names = headers.select(table_col, F.col("place").cast("string").alias("place"), "symbol")
    bars = unpivot_bars(wide, time_col, keep=[table_col]).withColumnRenamed("symbol", "place")
    return bars.join(names, [table_col, "place"]).select("symbol", "ts", *OHLCV)
