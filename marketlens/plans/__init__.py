"""Jobs over the input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per input table (``daily_bars.parquet``,
``trade_ticks.parquet`` and so on). Jobs that write tables put them under the
session's shared work folder (see ``marketlens.session``).
"""
