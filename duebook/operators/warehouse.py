"""Star schema for the loan book, with customer and loan dimensions and installment and statement fact tables."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.domain import DUE, PAID
from duebook.functions.arithmetic import zero_if_null
from duebook.functions.dates import parse_month
from duebook.functions.text import trim
from duebook.operators.cleaning import widen_amounts


@dataclass(frozen=True)
class Warehouse:
    customers: DataFrame
    loans: DataFrame
    installments: DataFrame
    statements: DataFrame

    def broken_keys(self) -> DataFrame:
        """Return the ``key`` and ``value`` of each orphaned foreign key or duplicate dimension key."""

        def find_violations(
            key: str, dimension: DataFrame, *referencing_dfs: DataFrame
        ) -> DataFrame:
            all_keys = _union_by_name(
                dimension.select(key, F.lit(1).alias("listed")),
                *(df.select(key) for df in referencing_dfs)
            )
            key_counts = all_keys.groupBy(F.col(key).alias("value")).agg(
                F.count("listed").alias("dimension_rows")
            )
            return key_counts.filter("dimension_rows != 1").withColumn(
                "key", F.lit(key)
            )

        customer_violations = find_violations(
            "customer_id",
            self.customers,
            self.loans,
            self.installments,
            self.statements,
        )
        return customer_violations.union(
            find_violations("loan_id", self.loans, self.installments)
        )

    def customer_summary(self) -> DataFrame:
        """Aggregate loan, installment and statement counts and total amounts due and paid by customer ID."""
        unioned = _union_by_name(
            self.customers.select("customer_id", "registered"),
            self.loans.select("customer_id", "contracted"),
            self.installments.select("customer_id", DUE, PAID),
            self.statements.select("customer_id", "month"),
        )
        return unioned.groupBy("customer_id").agg(
            F.bool_or("registered").alias("registered"),
            F.count("contracted").alias("loans_held"),
            F.count_if(~F.col("contracted")).alias("uncontracted_loans"),
            F.count(DUE).alias("installment_count"),
            zero_if_null(F.sum(DUE)).alias("total_due"),
            zero_if_null(F.sum(PAID)).alias("total_paid"),
            F.count("month").alias("statement_count"),
        )


def loan_dimension(contracts: DataFrame, installments: DataFrame) -> DataFrame:
    """Build the dimension of all loans, including the terms of ``contracted`` ones.

    The customer ID comes from the loan's latest installment, falling back to the contract.
    """
    terms = widen_amounts(contracts).drop("first_name", "last_name")
    terms = terms.withColumn("start_month", parse_month("start_month"))
    holders = installments.groupBy("loan_id").agg(
        F.max_by("customer_id", "due_month").alias("holder")
    )
    loans = terms.join(holders, "loan_id", "full").withColumn(
        "contracted", F.col("customer_id").isNotNull()
    )
    return loans.withColumn("customer_id", F.coalesce("holder", "customer_id")).drop(
        "holder"
    )


def build_customer_dimension(
    borrowers: DataFrame, *referencing_dfs: DataFrame
) -> DataFrame:
    """Return one row per customer ID in any input, with a ``registered`` flag and the name that sorts first."""
    name = F.struct(
        trim("first_name").alias("first_name"), trim("last_name").alias("last_name")
    )
    borrower_names = borrowers.select("customer_id", name.alias("name"))
    referenced_ids = _union_by_name(
        *(df.select("customer_id") for df in referencing_dfs)
    ).distinct()
    customers = (
        _union_by_name(borrower_names, referenced_ids)
        .groupBy("customer_id")
        .agg(F.min("name").alias("name"))
    )
    return customers.select(
        "customer_id", F.col("name").isNotNull().alias("registered"), "name.*"
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
