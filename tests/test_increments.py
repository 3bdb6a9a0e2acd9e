"""Incremental gold refreshes equal full ones, whoever writes the orders and wherever a refresh stops."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows
from ordertally.operators import cleaning, metrics
from ordertally.plans import increments, inputs, refresh
from ordertally.sources import tables


@pytest.fixture(scope="module")
def parts(spark, data_root):
    """The orders of the smallest folder, in six parts."""
    return inputs.orders(spark, str(data_root / "sf0.001")).randomSplit([1.0] * 6, seed=3)


def assert_gold_is_whole(spark, orders_path, root):
    clean = cleaning.clean_orders(spark.read.parquet(orders_path))
    for name, direct in (("kpi", metrics.kpi(clean)), ("product_sales", metrics.product_sales(clean)), ("revenue_trend", metrics.revenue_trend(clean))):
        assert_same_rows(spark.read.parquet(refresh.gold_paths(root)[name]).toPandas(), direct.toPandas())


def test_refreshes_read_new_files_only(spark, parts, tmp_path, monkeypatch):
    orders, root = f"{tmp_path}/orders", f"{tmp_path}/out"
    read = []
    monkeypatch.setattr(increments.cleaning, "clean_orders", lambda df, plain=cleaning.clean_orders: (read.append(df.count()), plain(df))[1])
    sizes = []
    for part in parts[:5]:
        part.coalesce(1).write.mode("append").parquet(orders)
        sizes.append(part.count())
        increments.refresh_gold(spark, orders, root, merged_after=3)
    assert read == sizes  # merging, after the third refresh, reads no orders again
    assert len(increments._log(spark, f"{root}/staged")) == 2
    increments.refresh_gold(spark, orders, root)
    assert read == sizes
    monkeypatch.undo()
    assert_gold_is_whole(spark, orders, root)


@pytest.mark.parametrize("stop", ["before the log", "after the log"])
def test_a_stopped_refresh_is_made_good(spark, parts, tmp_path, monkeypatch, stop):
    orders, root = f"{tmp_path}/orders", f"{tmp_path}/out"
    parts[0].write.parquet(orders)
    increments.refresh_gold(spark, orders, root)
    parts[1].write.mode("append").parquet(orders)

    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr(*((tables, "append_table") if stop == "before the log" else (refresh, "publish_gold")), stopped)
    with pytest.raises(InterruptedError):
        increments.refresh_gold(spark, orders, root)
    monkeypatch.undo()
    increments.refresh_gold(spark, orders, root)
    assert_gold_is_whole(spark, orders, root)


def test_a_rewritten_table_is_read_anew(spark, parts, tmp_path):
    orders, root = f"{tmp_path}/orders", f"{tmp_path}/out"
    parts[0].write.parquet(orders)
    increments.refresh_gold(spark, orders, root)
    parts[2].write.mode("overwrite").parquet(orders)
    increments.refresh_gold(spark, orders, root)
    assert_gold_is_whole(spark, orders, root)
