"""End-to-end CLI tests, from input files to exit codes. All records and malformed files are synthetic."""

import pytest

from lakeferry.cli import main
from lakeferry.jobs import JOBS
from lakeferry.storage.lake import Lake
from tests.compare import read_data_lines, rows
from tests.odd_shop import make_contract_yaml


@pytest.fixture
def contract(spark, tmp_path):
    (tmp_path / "people.json").write_text(
        '[{"id": "1", "age": 30}, {"id": "2", "age": "41"}, {"age": 5}]'
    )
    (tmp_path / "contracts").mkdir()
    path = tmp_path / "contracts/people.yaml"
    source = {"file_path": str(tmp_path / "people.json")}
    path.write_text(
        make_contract_yaml("people", {"id": "string", "age": "integer"}, ["id"], source)
    )
    return path


def test_dataset_lifecycle_from_legacy_lake_adoption_to_reset(
    spark, contract, lake_dir, tmp_path, capsys
):
    legacy_partition = tmp_path / "earlier/bronze/people/year=2020/month=01/day=01"
    legacy_partition.mkdir(parents=True)
    (legacy_partition / "20200101000000-0-0-1-a.jsonl").write_text(
        '{"id": "1", "age": 29}\n{"id": "3", "age": 7}\n'
    )
    lake_args = ["--lake", lake_dir]

    assert main(["adopt", str(contract), str(tmp_path / "earlier"), *lake_args]) == 0
    assert main(["ingest", str(contract.parent), *lake_args]) == 0
    assert main(["adopt", str(contract), str(tmp_path / "earlier"), *lake_args]) == 2
    assert main(["audit", str(contract), *lake_args]) == 0
    assert main(["silver", str(contract), *lake_args]) == 0
    assert main(["compact", str(contract), *lake_args]) == 0
    assert Lake(spark, lake_dir).bronze.lines().count() == 5

    capsys.readouterr()
    assert (
        main(["sql", "SELECT concat('ages ', sum(age)) FROM silver_people", *lake_args])
        == 0
    )
    assert main(["peek", str(contract), *lake_args]) == 0
    assert main(["locate", str(contract), *lake_args]) == 0
    stdout = capsys.readouterr().out
    assert (
        "ages 78" in stdout
        and '{"id":"2"}' in stdout
        and len(read_data_lines(stdout.splitlines()[-1])) == 5
    )

    assert main(["reset", str(contract), *lake_args]) == 0
    assert Lake(spark, lake_dir).bronze.lines().isEmpty()


def test_invalid_contracts_return_nonzero_exit_codes(contract, lake_dir):
    assert main(["validate", str(contract.parent)]) == 0
    contract.write_text("producer: [")
    assert main(["validate", str(contract.parent)]) == 1
    assert main(["ingest", str(contract.parent), "--lake", lake_dir]) == 2
    assert main(["peek", str(contract.parent / "absent.yaml"), "--lake", lake_dir]) == 2


def test_csv_files_load_into_a_table(spark, tmp_path, lake_dir):
    (tmp_path / "till.csv").write_bytes(
        "Any,Header\r\n1,A,MUG,6,1/1/2023 8:09 AM,£2.55,17,Norvalia\r\n".encode()
    )
    assert (
        main(["load-csv", str(tmp_path / "*.csv"), "--repair", "--lake", lake_dir]) == 0
    )
    loaded_df = Lake(spark, lake_dir).read("source/repaired_exports")
    assert rows(loaded_df.selectExpr("string(invoicedate)", "string(unitprice)")) == [
        ("2023-01-01 08:09:00", "2.5500")
    ]


def test_jobs_are_listed_and_run_by_name(spark, shop_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert (
        main(
            [
                "run",
                "column_profile",
                "--data",
                shop_dir,
                "--output",
                str(tmp_path / "profile"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 8
