"""Table lifecycle of the full rebuild."""

import pytest

from contrail.plans import pipeline
from contrail.sources.landing import parse_flights
from contrail.sources.tables import read_input


def test_full_refresh_twice_and_teardown(spark, data_root):
    lines = read_input(spark, f"{data_root}/sf0.001", "landing_lines")
    layout = pipeline.fresh_layout(spark)
    first = {(r.LAYER, r.TABLE_NAME): r.ROW_COUNT for r in pipeline.full_refresh(spark, lines, layout).collect()}
    second = {(r.LAYER, r.TABLE_NAME): r.ROW_COUNT for r in pipeline.full_refresh(spark, lines, layout).collect()}
    assert len(first) == 9 and first == second
    assert first[("bronze", "flights")] == parse_flights(lines).count()
    broken = lines.drop("line")
    with pytest.raises(Exception):
        pipeline.full_refresh(spark, broken, layout)
    tables = {t.name.lower() for t in spark.catalog.listTables(layout.bronze)}
    assert "flights" not in tables and "airlines" not in tables
