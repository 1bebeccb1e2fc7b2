from __future__ import annotations

from decimal import Decimal

from starkeep.cli import main
from starkeep.plans.facts.star import star_report
from starkeep.plans.index import discover_plans
from starkeep.retail import AUDITED_PRODUCTS
from tests.samples import FIRST_STAR_BATCH, make_star_batch
from tests.support import table, collect_tuples


def test_plans_are_listed_with_descriptions(capsys):
    assert main(["plans"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_plans())
    assert all(line.endswith(".") for line in lines)


def test_load_dimension_reports_actions_and_fails_on_invalid_batch(
    spark, tmp_path, capsys
):
    def run_load(name: str, loaded_at: str) -> int:
        warehouse = str(tmp_path / "warehouse")
        batch = str(tmp_path / name)
        return main(
            ["load-dimension", warehouse, "products", batch, "--loaded-at", loaded_at]
        )

    products = table(
        spark, AUDITED_PRODUCTS.member_columns, [(1, "Pan", None, Decimal(5), None)]
    )
    products.write.parquet(str(tmp_path / "sound"))
    products.union(products).write.parquet(str(tmp_path / "doubled"))

    assert (
        run_load("sound", "2025-01-01T02:00")
        == run_load("sound", "2025-01-01T02:00")
        == 0
    )
    assert capsys.readouterr().out == "loaded\nINSERT\t1\nalready loaded\n"
    assert run_load("doubled", "2025-01-02T02:00") == 1
    assert "repeated_ids=1" in capsys.readouterr().err


def test_star_schema_refresh_report_and_incremental_file_load(spark, tmp_path, capsys):
    warehouse, batch, report = (
        str(tmp_path / name) for name in ("the star", "batch", "report")
    )
    for name, df in make_star_batch(spark, **FIRST_STAR_BATCH).items():
        df.write.parquet(f"{batch}/{name}.parquet")

    assert main(["refresh-star", warehouse, report]) == 1
    assert main(["set-up", warehouse, "--namespace", "from_cli"]) == 0
    assert main(["refresh-star", warehouse, batch]) == 0
    assert main(["show", warehouse]) == 0
    assert main(["run", "star_report", warehouse, "--output", report]) == 0
    assert "fact_sales_rejects" in capsys.readouterr().out
    assert spark.table("from_cli.fact_sales").count() == 3
    assert collect_tuples(spark.read.parquet(report), "total_amount") == [
        (150,),
        (500,),
        (1500,),
    ]

    (tmp_path / "tills").mkdir()
    (tmp_path / "tills" / "monday.csv").write_text("1,103,201,2025-11-03,2\n")
    for _ in range(2):
        assert main(["ingest", warehouse, "sales", str(tmp_path / "tills")]) == 0
        assert main(["load-sales", warehouse]) == 0
    (tmp_path / "tills" / "tuesday.csv").write_text("1,103,201,2025-11-04,1\n")
    assert main(["load-sales", warehouse, str(tmp_path / "tills")]) == 0
    report = collect_tuples(star_report(spark, warehouse), "sale_id", "total_amount")
    assert [amount for _, amount in report[3:]] == [100, 50]
    assert spark.table("from_cli.stg_products_clean").count() == 3
