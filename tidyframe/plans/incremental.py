"""Batch-by-batch loading of landed transactions, resumable after a stop.

Landing batches (``load_batch`` values) are processed in ascending text order. A run takes the next
unfinished batch, or several at once, de-duplicates, validates and standardises it (exact copies
always share a batch, so this equals de-duplicating the whole table), and writes valid rows to the
clean table and invalid rows to the quarantine table. One commit adds both and notes the batches as
loaded. So a stop at any point leaves no partial batch visible, the next run takes the batch again,
and of two runs that load the same batch at once only one succeeds.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyframe.functions.columns import col
from tidyframe.functions.roles import bind_roles
from tidyframe.operators.quality import ERRORS
from tidyframe.operators.rules import any_rule, default_rules
from tidyframe.operators.standardize import standardize_frame
from tidyframe.plans.pipeline import clean
from tidyframe.plans.transactions import transactions
from tidyframe.plans.workspace import job_folder
from tidyframe.sinks.folders import Conflict, FolderTables

BATCH = "load_batch"
CLEAN, QUARANTINE = "clean", "quarantine"


class BatchLoader:
    """The clean and quarantine tables under ``root``, and the batches loaded into them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.tables = spark, FolderTables(spark, root)
        self.clean_path = posixpath.join(root, CLEAN)

    def loaded(self) -> list[str]:
        """Labels of the batches loaded so far, in ascending order."""
        return sorted(self.tables.state().get("batches", []))

    def run(self, source: DataFrame, max_batches: int | None = 1) -> list[str]:
        """Process the next unfinished batches, all of them if ``max_batches`` is None; return their labels.

        Labels are few: their number grows with the calendar, not with the data. The batches are
        read by a range of labels, which Parquet statistics can prune.
        """
        finished = set(self.loaded())
        found = {row[0] for row in source.select(BATCH).where(F.col(BATCH).isNotNull()).distinct().collect()}
        labels = sorted(found - finished)[:max_batches]
        if not labels:
            return []
        todo = source.where(F.col(BATCH).between(labels[0], labels[-1]))
        between = sorted(label for label in finished if labels[0] < label < labels[-1])
        if between:
            todo = todo.where(~F.col(BATCH).isin(between))
        result = clean(todo).persist()
        try:
            written = {CLEAN: self.tables.write(CLEAN, result.standardized), QUARANTINE: self.tables.write(QUARANTINE, result.invalid)}
        finally:
            result.unpersist()

        def add(state: dict) -> dict:
            if again := set(labels) & set(state.get("batches", [])):
                raise Conflict(f"loaded by another run meanwhile: {sorted(again)}")
            tables = {name: [*state["tables"].get(name, []), folder] for name, folder in written.items()}
            return state | {"tables": state["tables"] | tables, "batches": [*state.get("batches", []), *labels]}

        self.tables.commit(add)
        return labels

    def release(self, mend: Callable[[DataFrame], DataFrame], schema: StructType) -> DataFrame:
        """Mend quarantined records, and move those that then pass the rules to the clean table.

        ``mend`` rewrites columns of records with ``schema``. Records that still fail stay in
        quarantine as they came, with their reasons. Returns the released records, standardised, with
        the reasons that had held them back. Both tables change in one commit.
        """
        labelled = StructType([*schema.fields]).add(ERRORS, "string")
        consumed = self.tables.state()["tables"].get(QUARANTINE, [])
        records = self.tables.read(QUARANTINE, labelled)
        passes = ~any_rule(default_rules(bind_roles(schema)))
        raw = F.struct(*[col(c) for c in labelled.fieldNames()]).alias("_raw")
        checked = mend(records.select("*", raw)).withColumn("_passes", passes)
        released = standardize_frame(checked.where("_passes").drop("_raw", "_passes"), bind_roles(labelled))
        order = [c for c in released.columns if c != ERRORS]
        folder = self.tables.write(CLEAN, released.select(*[col(c) for c in order], ERRORS))
        found = self.spark.read.parquet(folder)
        if found.isEmpty():
            return found
        rest = self.tables.write(QUARANTINE, checked.where("not _passes").select("_raw.*"))

        def move(state: dict) -> dict:
            held = state["tables"].get(QUARANTINE, [])
            if not set(consumed) <= set(held):
                raise Conflict("another run has changed the quarantined records meanwhile")
            moved = {CLEAN: [*state["tables"].get(CLEAN, []), folder], QUARANTINE: [*(f for f in held if f not in consumed), rest]}
            return state | {"tables": state["tables"] | moved}

        self.tables.commit(move)
        return found

    def clean_table(self, schema: StructType) -> DataFrame:
        return self.tables.read(CLEAN, schema)

    def quarantine_table(self, schema: StructType) -> DataFrame:
        return self.tables.read(QUARANTINE, schema)


def incremental_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the transaction table batch by batch, then read the clean table.

    The first run takes the first batch alone, the second all the rest in one write.
    """
    source = transactions(spark, tables_dir)
    loader = BatchLoader(spark, job_folder(spark, "incremental_batch_load", fresh=True))
    loader.run(source)
    loader.run(source, max_batches=None)
    return loader.clean_table(clean(source).standardized.schema)


def mend_misspellings(records: DataFrame) -> DataFrame:
    """Mend well-known misspellings of amounts and booking dates; nothing else is changed.

    An amount loses its outer spaces, then one leading ``+`` or ``$``, then its commas if they part
    the digits before the decimal point into threes. A date ``dd/mm/yyyy`` becomes ``yyyy-mm-dd``.
    """
    amount = F.regexp_replace(F.trim("amount"), r"^[+$]", "")
    grouped = amount.rlike(r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$")
    return records.withColumns(
        {
            "amount": F.when(grouped, F.replace(amount, F.lit(","), F.lit(""))).otherwise(amount),
            "txn_date": F.regexp_replace("txn_date", r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
        }
    )


def repair_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the transaction table, mend what is in quarantine, and return the records released from it."""
    source = transactions(spark, tables_dir)
    loader = BatchLoader(spark, job_folder(spark, "repair_quarantine", fresh=True))
    loader.run(source, max_batches=None)
    return loader.release(mend_misspellings, source.schema)
