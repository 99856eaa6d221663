"""Tests for physical plan properties that affect cluster performance, and for behaviour under data skew."""

import random
import re
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from duebook import workspace
from duebook.jobs import exports, maintenance
from duebook.layouts import LOANS
from duebook.operators import components, journal, scoring
from duebook.operators.relational import lookup_join
from duebook.plans import accounting_sql, feeds_sql, updates_sql
from duebook.plans.catalog import QUERIES
from duebook.sources.book import Book
from tests.books import installment, statement, write_book
from tests.comparison import assert_matches_sql, rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def output_row_counts(node, node_type: str) -> list[int]:
    """Return the output row count of each node of the given type in an executed plan subtree."""
    counts = (
        [node.metrics().apply("numOutputRows").value()]
        if node.nodeName().endswith(node_type)
        else []
    )
    children = node.children()
    return counts + [
        count
        for i in range(children.size())
        for count in output_row_counts(children.apply(i), node_type)
    ]


def group_counts(node) -> list[int]:
    """Return the number of groups produced by each aggregate in an executed plan subtree."""
    return output_row_counts(node, "Aggregate")


def shuffle_metrics(node, metric: str = "shuffleRecordsWritten") -> list[int]:
    """Return a metric (records written by default) for each shuffle in an executed plan subtree, last shuffle first."""
    values = (
        [node.metrics().apply(metric).value()] if node.nodeName() == "Exchange" else []
    )
    children = node.children()
    return values + [
        value
        for i in range(children.size())
        for value in shuffle_metrics(children.apply(i), metric)
    ]


def test_scorecard_scans_each_input_once_and_parses_each_date_once(
    spark, sample_book, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(QUERIES["scorecard"](spark, sample_book))
    assert (plan.count("FileScan"), plan.count("RLIKE"), plan.count("Exchange")) == (
        2,
        3,
        3,
    )
    assert not re.search("Join|Python|SortAggregate|first_name|loan_id", plan)


def test_cleaned_scorecard_shuffles_record_id_once(spark, sample_book):
    plan = get_executed_plan(QUERIES["cleaned_scorecard"](spark, sample_book))
    shuffle_input = re.search(r"Exchange hashpartitioning\(loan_id.*\n(.*)", plan)[1]
    assert shuffle_input.count("record_id") == 1


def test_cleaned_scorecard_reshuffles_only_underpaid_months(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    customer_months = [(f"C{i}", month) for i in range(50) for month in range(1, 13)]
    base_rows = [
        installment(customer, month, paid=5 if month == 1 else 100)
        for customer, month in customer_months
    ]
    hot_key_rows = [installment("C0", paid=5, loan_id=str(i)) for i in range(600)]
    tables = {
        "installments": base_rows + hot_key_rows,
        "account_months": [
            statement(customer, month) for customer, month in customer_months
        ],
        "borrowers": [{"customer_id": f"C{i}"} for i in range(50)],
    }
    scores = QUERIES["cleaned_scorecard"](spark, write_book(tmp_path, **tables))
    assert len(scores.collect()) == 50
    reshuffled_rows = sum(
        shuffle_metrics(scores._jdf.queryExecution().executedPlan())
    ) - sum(map(len, tables.values()))
    assert reshuffled_rows < len(customer_months)
    assert "SortMergeJoin" in get_executed_plan(scores)


@pytest.mark.parametrize("name", ["tier_transitions", "tier_mix_projection"])
def test_latest_tier_selection_avoids_sort_aggregate(spark, sample_book, name):
    assert "SortAggregate" not in get_executed_plan(QUERIES[name](spark, sample_book))


def test_rollup_avoids_per_customer_groups_for_each_subtotal(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    installments = [installment(f"C{i}", month) for i in range(200) for month in (1, 2)]
    totals = QUERIES["portfolio_rollup"](
        spark, write_book(tmp_path, installments=installments)
    )
    assert [row["customers"] for row in totals.collect()] == [200] * 8
    assert max(group_counts(totals._jdf.queryExecution().executedPlan())) == len(
        installments
    )


def test_rollup_sorts_customer_months_once_without_duplicating_them(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    installments = [installment(f"C{i}", month) for i in range(200) for month in (1, 2)]
    totals = QUERIES["portfolio_rollup"](
        spark, write_book(tmp_path, installments=installments)
    )
    assert (
        sorted(row["installment_count"] for row in totals.collect())
        == [200] * 4 + [400] * 4
    )
    assert max(
        output_row_counts(totals._jdf.queryExecution().executedPlan(), "Generate")
    ) == len(installments)
    assert get_executed_plan(totals).count("Sort [customer_id") == 1


@pytest.mark.parametrize("hot", ["nothing", "copies", "corrections", "restatements"])
def test_month_end_close_shuffles_twice_and_preaggregates_hot_keys(
    spark, tmp_path, configure, hot
):
    configure({"spark.sql.adaptive.enabled": "false"})
    base_rows = [installment(f"C{i}", month) for i in range(200) for month in (1, 2)]
    hot_rows = {
        "copies": base_rows[:1] * 2000,
        "restatements": [installment("C0", paid=paid) for paid in range(2000)],
    }
    upserts = [
        base_rows[0] | {"correction_id": i, "change_type": "upsert"}
        for i in range(2000)
    ]
    tables = {
        "installments": base_rows + hot_rows.get(hot, []),
        "installment_corrections": upserts if hot == "corrections" else [],
    }
    book_dir = write_book(tmp_path, **tables)
    entries = journal.entries(
        *map(Book(spark, book_dir).table, tables),
        spark.createDataFrame([], journal.SCHEMA),
        None,
    )
    assert_matches_sql(entries, accounting_sql.MONTH_END_CLOSE, book_dir)
    record_count = len({row["record_id"] for row in tables["installments"]})
    loan_month_count = len(base_rows)
    extra_rows = (
        sum(shuffle_metrics(entries._jdf.queryExecution().executedPlan()))
        - record_count
        - loan_month_count
    )
    assert 0 <= extra_rows < loan_month_count / 2


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_book):
    assert re.search(
        r"WindowGroupLimit .* 25, Partial",
        get_executed_plan(QUERIES["audit_sample"](spark, sample_book)),
    )


def test_head_tail_shuffles_only_lowest_and_highest_ids_per_partition(
    spark, sample_book
):
    plan = get_executed_plan(QUERIES["installment_head_tail"](spark, sample_book))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(record_id#\w+, \d+\).*\n.*\n\W*(\w+)", plan
    )
    assert set(shuffle_inputs) == {"MapInArrow"}


def test_statement_join_branches_share_one_payments_scan(spark, sample_book, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_executed_plan(QUERIES["join_account_month"](spark, sample_book))
    assert (
        plan.count("FileScan parquet [record_id"),
        plan.count("ReusedExchange"),
    ) == (1, 1)


def test_lookup_join_splits_skewed_partition_when_lookup_is_aggregated(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    row_id = F.col("id")
    facts = spark.range(0, 90_000, numPartitions=8).withColumn(
        "key", F.when(row_id % 3 == 0, 0).otherwise(row_id)
    )
    joined = lookup_join(facts, facts.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 30_000 for row in joined.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined)


def test_funded_pairs_are_counted_without_materializing_them(spark, tmp_path):
    book = Book(
        spark,
        write_book(
            tmp_path, installments=[installment(paid=5)], account_months=[statement()]
        ),
    )
    copy_id = F.explode(F.sequence(F.lit(1), F.lit(1_000_000)))
    inputs = (
        df.withColumn("copy", copy_id)
        for df in (book.installments(), book.statements())
    )
    assert rows(scoring.count_funded_pairs(*inputs)) == [("C1", 1, 10**12)]


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    nodes = random.Random(1).sample(range(1500), 1500)
    chain, star = nodes[:1000], nodes[1000:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star), (9999, 9999)]
    iterations = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda *args: iterations.append(1) or workspace.materialize(*args),
    )
    actual = rows(
        components.connected_components(spark.createDataFrame(edges, "a int, b int"))
    )
    assert actual == sorted(
        (node, min(component)) for component in (chain, star) for node in component
    )
    assert len(iterations) <= 12


def test_task_retries_do_not_lose_or_duplicate_rows(spark, awkward_book, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    installments, corrections = (
        df.mapInArrow(fail_first_attempt, df.schema)
        for df in map(
            Book(spark, awkward_book).table, ("installments", "installment_corrections")
        )
    )
    exported = exports.export_avro(installments, LOANS, str(tmp_path / "avro")).accepted
    assert_matches_sql(exported, feeds_sql.EXPORT_INSTALLMENTS_AVRO, awkward_book)
    merged = maintenance.merge_corrections(
        installments, corrections, str(tmp_path / "table"), "all"
    )
    assert_matches_sql(merged, updates_sql.MERGE_INSTALLMENT_CORRECTIONS, awkward_book)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir") + "/")


@pytest.mark.parametrize("master", ["yarn", "k8s://example", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)
