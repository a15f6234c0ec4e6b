"""The orders table at the end of a trading session."""

from tidewater.plans import trading


def test_close_outs_are_in_the_orders_table_once(spark, sf001, tmp_path):
    table = str(tmp_path / "orders")
    first = {tuple(r) for r in trading.order_close_out(spark, sf001, table).collect()}
    again = {tuple(r) for r in trading.order_close_out(spark, sf001, table).collect()}
    assert first and first == again
    orders = trading.read_session_orders(spark, table)
    closing = orders.where("bar_end IS NULL").collect()
    assert sorted((r.instrument, r.units) for r in closing) == sorted((r[0], r[2]) for r in first)
    assert {r[1] for r in orders.groupBy("instrument").sum("units").collect()} == {0}
