from pathlib import Path

import pytest

from duebook.cli import main
from duebook.plans.catalog import QUERIES
from tests.books import installment, statement, write_book


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    return write_book(
        tmp_path_factory.mktemp("cli"),
        installments=[installment(month=month, paid=0) for month in (1, 2, 3)],
        account_months=[statement(month=month) for month in (1, 2, 3)],
    )


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        main(command_line.split())
        return capsys.readouterr().out.strip()

    return run_command


def test_list_describes_every_query(run):
    lines = run("list").splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_prints_or_saves_results(spark, run, book, tmp_path):
    assert "skipper-1" in run(f"query penalty_report --book {book}")
    assert (
        spark.read.parquet(run(f"query scorecard --book {book} --save {tmp_path}"))
        .first()
        .sum_points
        == 2
    )


def test_export_to_reports_end_to_end(run, book, tmp_path):
    loans_dir, spend_dir = (
        run(f"export {table} --book {book} --output {tmp_path}/{table}") + "/files"
        for table in ("installments", "account_months")
    )
    feed_args = f"--loans {loans_dir} --spend {spend_dir}"
    [part_file] = Path(
        run(f"penalty-report {feed_args} --output {tmp_path}/a --rules documented")
    ).glob("report/*.csv")
    assert (
        part_file.read_text().splitlines()[1]
        == "C1, debtor-3 skipper-1 not full paid-1 , 5"
    )
    assert "payment_amount_in_usd" in run(f"inspect --source {loans_dir}")
    assert "points_rank" in run(f"scorecard {feed_args} --output {tmp_path}/b")
    for i, command in enumerate(
        [
            f"reject-report {feed_args}",
            f"load installments-csv --strict --source {loans_dir}",
            f"ingest --source {loans_dir}",
        ]
    ):
        assert any(Path(run(f"{command} --output {tmp_path}/{i}")).rglob("*.parquet"))


def test_exported_avro_can_be_inspected(run, book, tmp_path):
    output_dir = run(
        f"export installments --format avro --book {book} --output {tmp_path}"
    )
    assert "{loan_category, enum, [enum]}" in run(
        f"inspect --format avro --source {output_dir}/files"
    )


@pytest.mark.parametrize(
    "command",
    [
        "export-dimensions --years 1",
        "schedule --format avro",
        "panel",
        "merge-corrections --delivery june",
        "upsert-statements",
        "refresh-scores",
        "score-history --months 2021-02-01",
        "close --month-end 2021-02-28",
        "provisions --month-end 2021-03-31",
        "warehouse",
        "stream scorecard",
    ],
)
def test_book_commands_write_their_output(run, book, tmp_path, command):
    assert any(
        Path(run(f"{command} --book {book} --output {tmp_path}")).rglob("part-*")
    )
