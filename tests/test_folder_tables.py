import pytest

from flashtally.functions import json as J
from flashtally.plans import hits
from flashtally.sinks.folder import delivered


def test_parsing_rejects_text_after_the_value(spark):
    texts = ['{"a": 1}', '{"a": 1} xyz', '{"a": 1', "", None, '{"a": 1}, 0', ' {"b": [1, 2]} ']
    rows = J.with_parsed(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "v")
    assert [r[0] for r in rows.select(J.is_object("v")).collect()] == [True, False, False, False, False, False, True]


def test_delivery_writes_once(spark, tmp_path):
    folder = str(tmp_path / "store")
    assert delivered(spark.range(3), "x", folder).count() == spark.read.parquet(folder).count() == 3
    with pytest.raises(Exception):
        delivered(spark.range(3), "x", folder)


def test_click_filter_reaches_the_scan(spark, sf0001, capsys):
    hits.click_filter(spark, sf0001).explain("formatted")
    assert "EqualTo(key," in capsys.readouterr().out
