"""End-to-end batch tests, from files to views, on synthetic data with hand-computed results."""

from __future__ import annotations

import json

import pytest

from ordermill import cli

FILES = {
    "items.csv": """sku,order_id,line_no,quantity,unit_price,category
LAMP,11,1,2,20.25,Lighting
BULB,11,2,0,3,Lighting
LAMP,12,1,1.0,-20.25,Lighting
SAW,13,1,1,9.995,"Tools, Fixings"
SAW,14,1,5,10,
SAW,15,1,5,10,
SAW,16,1,5,10,
GIFT,13,2,1,0,
""",
    "orders.jsonl": """\
{"order_id": 11, "customer_id": 1, "order_ts": "2025-05-01T00:30:00+02:00", "status": "Complete"}
{"order_id": 12, "customer_id": 1, "order_ts": "2025/05/02 09:00:00", "status": "refunded"}
{"order_id": "13", "customer_id": 3, "order_ts": "2025-05-03", "status": "processing"}
{"order_id": 14, "customer_id": 2, "order_ts": "2025-05-04", "status": "placed"}
{"order_id": 15, "customer_id": 3, "order_ts": "2025-05-05", "status": "lost"}
{"order_id": 16, "customer_id": 3, "order_ts": "2025-05-06", "status": "cancelled"}
""",
    "customers.csv": """customer_id,email,Full Name,signup_date,country_code,is_active
1, Ida@Shop.test ,"Ida ""I"" Wren",2025-01-05,NA,yes
2,OLE@shop.test,Ole Again,2025-03-01,DE,true
3,ole@shop.test,Ole Fenn,2025-02-01,,off
4,no address,Pia Lund,2025-02-02,SE,true
""",
    "tickets.csv": "email,created_at\n IDA@shop.test,2025/06/01\n",
}


def build_manifest(input_dir, files):
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_text(content, encoding="utf-8")
    return {name.partition(".")[0]: str(input_dir / name) for name in files}


@pytest.fixture
def manifest(tmp_path):
    return build_manifest(tmp_path / "first", FILES)


def run_from_command_line(warehouse, tmp_path, tables, *extra_args):
    (path := tmp_path / "manifest.json").write_text(json.dumps({"tables": tables}))
    warehouse_args = ["--target", warehouse.root, "--prefix", warehouse.prefix]
    return cli.main(["run", "--manifest", str(path), *warehouse_args, *extra_args])


def test_command_line(spark, manifest, warehouse, tmp_path, capsys):
    def run(*args):
        return cli.main(
            [*args, "--target", warehouse.root, "--prefix", warehouse.prefix]
        )

    path = tmp_path / "manifest.json"
    path.write_text(json.dumps({"tables": {"customers": "absent.csv"}}))
    assert (run("setup"), run("publish"), run("run", "--manifest", str(path))) == (
        0,
        0,
        1,
    )
    path.write_text(json.dumps({"tables": manifest}))
    assert (run("run", "--manifest", str(path)), run("show", "top_10_skus")) == (0, 0)
    assert "LAMP" in capsys.readouterr().out
