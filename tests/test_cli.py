"""End-to-end tests of the warehouse CLI, using synthetic input files."""

from pathlib import Path

from tests.support import collect_rows
from vitrine.cli import main
from vitrine.ingest.lookups import LOOKUP_SCHEMAS
from vitrine.ingest.queries import file_schema_inference

FILES = {
    "landing/cosmetics_products/1.csv": (
        'Label,Brand,Name,Price,Ingredients\nGel,Acme,Aloe Gel,12.5,"Water,\nLead, Aloe*"\n'
    ),
    "landing/skincare_products/1.csv": (
        "product_name,product_type,clean_ingreds,price\nVela Mist,Mist,\"['a', 'b']\",£4\n"
    ),
    "landing/sales_data/1.csv": "Country,Product,Date,Amount ($),Boxes Shipped\nUK,aloe gel,2023-01-05,30,3\n",
    "landing/annex_ii/1.csv": "Entry No.;INCI name\n1;LEAD\n",
    **{
        f"lookups/{name}.csv": ",".join(
            column.split()[0] for column in schema.split(",")
        )
        + "\n"
        for name, schema in LOOKUP_SCHEMAS.items()
    },
    "lookups/brand_mapping.csv": "Pattern,Brand\nvela,Vela\n",
}


def test_pipeline_runs_end_to_end(spark, tmp_path: Path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, "utf-8")
    root = str(tmp_path)
    recall_path = str(tmp_path / "recall")
    warehouse_args = ["--warehouse", root]
    landing_args = ["--landing", str(tmp_path / "landing")]

    assert main(["lookups", *warehouse_args, "--files", str(tmp_path / "lookups")]) == 0
    assert main(["ingest", *warehouse_args, *landing_args]) == 0
    assert main(["build", *warehouse_args, "--models", "+tag:gold"]) == 0
    assert main(["test", *warehouse_args]) == 0
    assert main(["publish", *warehouse_args, "--prefix", "shop_"]) == 0
    assert (
        main(
            [
                "query",
                "--name",
                "prohibited_product_recall",
                "--data",
                root,
                "--output",
                recall_path,
            ]
        )
        == 0
    )
    assert collect_rows(
        spark.sql(
            "SELECT brand, ingredients_list FROM shop_marts.mart_unified_products"
        )
    ) == [
        ("Acme", "Water,Lead,Aloe"),
        ("Vela", "a,b"),
    ]
    assert (
        spark.table("shop_marts.mart_sales")
        .schema["price"]
        .metadata["comment"]
        .startswith("Dollars")
    )
    assert len(list((tmp_path / "docs" / "dictionary").glob("*.json"))) == 1
    assert collect_rows(
        spark.read.parquet(recall_path).select("product", "substances", "boxes")
    ) == [("aloe gel", "lead", 3)]
    assert file_schema_inference(spark, root).filter("feed = 'sales_data'").count() == 5

    (tmp_path / "landing/sales_data/2.csv").write_text("Country,Amount ($)\nUK,-1\n")
    assert (
        main(["refresh", *warehouse_args, *landing_args, "--run-date", "2023-01-07"])
        == 0
    )
    assert main(["test", *warehouse_args]) == 1


def test_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)
