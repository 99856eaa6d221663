"""Identity resolution: invalid customer ids, conflicting names and linked customers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.arrays import explode_records
from duebook.functions.identifiers import is_valid, is_well_formed, single_edits
from duebook.functions.text import trim
from duebook.operators.components import connected_components
from duebook.operators.relational import lookup_join, with_columns_once
from duebook.workspace import materialize

_CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name")


def _union_tables(tables: tuple[DataFrame, ...], *columns: str) -> DataFrame:
    return reduce(DataFrame.union, (table.select(*columns) for table in tables))


def validate_ids(
    borrowers: DataFrame, installments: DataFrame, statements: DataFrame
) -> DataFrame:
    """Return one row per customer id and failed check, with counts of the affected installment and account rows."""
    sources = {
        "names": borrowers.select(*_CUSTOMER_COLUMNS).distinct(),
        "installment_rows": installments,
        "account_rows": statements,
    }
    tagged = tuple(
        df.withColumn("source", F.lit(index))
        for index, df in enumerate(sources.values())
    )
    counts = (
        F.count_if(F.col("source") == index).alias(name)
        for index, name in enumerate(sources)
    )
    id_counts = (
        _union_tables(tagged, "customer_id", "source")
        .groupBy("customer_id")
        .agg(*counts)
    )
    customer_id = F.col("customer_id")
    checks = {
        "format": ~is_well_formed(customer_id),
        "check_digit": is_well_formed(customer_id) & ~is_valid(customer_id),
        "unregistered": F.col("names") == 0,
        "shared": F.col("names") > 1,
    }
    results = explode_records(
        {"problem": problem, "found": failed} for problem, failed in checks.items()
    )
    return (
        id_counts.select("customer_id", results, "installment_rows", "account_rows")
        .filter("found")
        .drop("found")
    )


def repair_ids(installments: DataFrame, borrowers: DataFrame) -> DataFrame:
    """For each invalid id, count the valid registered ids one edit away and return the match if it is unique.

    Each id has few single-edit variants, so these are joined to ``borrowers`` to avoid pairwise comparison.
    """
    id_counts = installments.groupBy("customer_id").agg(
        F.count("*").alias("installment_rows")
    )
    invalid_ids = with_columns_once(
        id_counts, valid=is_valid(F.col("customer_id"))
    ).filter(~F.col("valid"))
    # Append a null so that ids with no valid variant are not filtered out.
    edits = F.array_append(
        single_edits(F.col("customer_id")), F.lit(None).cast("string")
    )
    variant = F.col("guess")
    variants = invalid_ids.withColumn("guess", F.explode_outer(edits)).filter(
        variant.isNull() | is_valid(variant)
    )
    registered_ids = borrowers.select(
        F.col("customer_id").alias("registered")
    ).distinct()
    match_count = F.count("registered")
    return (
        variants.join(registered_ids, variant == F.col("registered"), "left")
        .groupBy("customer_id")
        .agg(
            match_count.alias("candidates"),
            F.when(match_count == 1, F.max("registered")).alias("repaired_id"),
            F.max("installment_rows").alias("installment_rows"),
        )
    )


def replace_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace customer ids using a mapping of unique old ids to new ids. Unmapped ids are unchanged."""
    joined = lookup_join(df, id_mapping.toDF("customer_id", "new_id"), ["customer_id"])
    return joined.withColumn("customer_id", F.coalesce("new_id", "customer_id")).select(
        *df.columns
    )


def find_name_conflicts(*tables: DataFrame) -> DataFrame:
    """Return customers with multiple name spellings across the tables, along with the most common spelling."""
    raw_name_counts = (
        _union_tables(tables, *_CUSTOMER_COLUMNS)
        .dropna()
        .groupBy(*_CUSTOMER_COLUMNS)
        .count()
    )
    spelling = F.concat_ws(" ", trim("first_name"), trim("last_name")).alias("spelling")
    spelling_counts = raw_name_counts.groupBy("customer_id", spelling).agg(
        F.sum("count").alias("uses")
    )
    customers = spelling_counts.groupBy("customer_id").agg(
        F.count("*").alias("spellings"),
        F.min(F.struct(-F.col("uses"), "spelling"))["spelling"].alias("usual_name"),
        F.max("uses").alias("usual_rows"),
        (F.sum("uses") - F.max("uses")).alias("other_rows"),
    )
    return customers.filter(F.col("spellings") > 1)


def find_linked_groups(*tables: DataFrame) -> DataFrame:
    """Return customers transitively linked by shared loans, with their group's smallest id, size and loan count.

    Each loan's holders are linked only to its anchor, the holder with the smallest id. This yields one edge per
    holder, and each loan is counted once through its anchor.
    """
    customer_loans = materialize(
        _union_tables(tables, "customer_id", "loan_id").distinct(), "holdings"
    )
    anchors = customer_loans.groupBy("loan_id").agg(
        F.min("customer_id").alias("anchor")
    )
    edges = lookup_join(customer_loans, anchors, ["loan_id"]).select(
        "customer_id", "anchor"
    )
    members = connected_components(edges).toDF("customer_id", "group_id")
    loan_counts = anchors.groupBy(F.col("anchor").alias("customer_id")).count()
    groups = (
        members.join(loan_counts, "customer_id", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), F.sum("count").alias("group_loans"))
    )
    return lookup_join(members, groups, ["group_id"]).select(
        "customer_id", *groups.columns
    )
