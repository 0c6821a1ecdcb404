import os

from salestally.__main__ import main
from salestally.plans import daily
from salestally.schemas import WAREHOUSE_TOTALS
from salestally.sinks.warehouse import WarehouseTable
from tests import plain_python as pp


def test_daily_refresh_from_the_command_line(spark, sf001, out_dir, capsys):
    warehouse = os.path.join(out_dir, "warehouse")
    main(["daily-refresh", "--tables", sf001, "--run-date", "2025-06-01",
          "--warehouse", warehouse, "--store-state", os.path.join(out_dir, "state")])
    assert "products" in capsys.readouterr().out
    got = WarehouseTable(spark, warehouse, WAREHOUSE_TOTALS).read().collect()
    want = daily.daily_refresh(spark, sf001, run_date="2025-06-01").collect()
    assert pp.multiset(got) == pp.multiset(want)
