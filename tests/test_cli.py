"""The command line lists the reports and parses its commands."""

from __future__ import annotations

import pytest

from diecast.__main__ import EXTRA_REPORTS, main
from diecast.plans import REPORTS


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in [*REPORTS, *EXTRA_REPORTS]:
        assert f"{name}: " in out


def test_report_needs_tables():
    with pytest.raises(SystemExit):
        main(["report", "payment_summary"])


def test_report_and_check_run_end_to_end(data_root, scratch):
    import os
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    tables = f"{data_root}/sf0.001"
    out = f"{scratch}/receipts"
    subprocess.run(
        [sys.executable, "-m", "diecast", "report", "receipts_by_office_city",
         "--tables", tables, "--out", out],
        check=True, env=env, capture_output=True, timeout=600,
    )
    assert any(name.endswith(".parquet") for name in os.listdir(out))
    checked = subprocess.run(
        [sys.executable, "-m", "diecast", "check", "--tables", tables],
        check=True, env=env, capture_output=True, text=True, timeout=600,
    )
    assert "customer_orders.customerNumber" in checked.stdout
