"""Jobs that apply consumer opt-outs and export de-identified data for analysts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute
from feedmill.frames import create_local_df, union_all
from feedmill.functions.folding import collapse_numeric_columns
from feedmill.functions.sql import count_true, literal, quoted
from feedmill.operators.deidentification import deidentify
from feedmill.operators.maintenance import update_scd2_history
from feedmill.operators.suppression import (
    OptOuts,
    erase_consumers,
    publish_excluding_opt_outs,
)
from feedmill.plans.as_of import AS_OF
from feedmill.sources.delimited import numeric_fields_as_strings
from feedmill.sources.stored_table import PartitionedTable
from feedmill.sources.tables import INDIVIDUAL, INTERESTS, FeedTables
from feedmill.workspace import save_table

HISTORY_TABLE = "individual_history"


def publish_with_suppression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish all tables excluding opted-out consumers, and erase them from the history table.

    Returns row and non-null cell counts per stored table and consumer. The number of rows removed
    from each table is written to the ``suppression_report`` output.
    """
    tables = FeedTables(spark, data_dir, output_dir)
    subjects = tables.dictionary.subjects
    individual = tables.dictionary.subject(INDIVIDUAL)
    history = PartitionedTable(spark, tables.output(HISTORY_TABLE))
    empty_history_df = update_scd2_history(
        tables.feed, individual.attributes, history
    ).limit(0)

    opt_outs = OptOuts(tables.read("opt_out_requests"), load_time)
    removed_counts = publish_excluding_opt_outs(
        opt_outs, tables.raw_zone, subjects, tables.product, load_time
    )
    removed_counts[HISTORY_TABLE] = erase_consumers(opt_outs, history)
    report_df = create_local_df(
        spark, removed_counts.items(), "table_name string, rows_removed bigint"
    )
    save_table(report_df, tables.output("suppression_report"))

    count_dfs = [
        _count_populated_attributes(
            history.read() or empty_history_df,
            HISTORY_TABLE,
            "consumer_key",
            individual.attributes,
        )
    ]
    for subject in subjects:
        snapshot_df = tables.product.read(
            subject.name, numeric_fields_as_strings(subject.schema)
        )
        count_dfs.append(
            _count_populated_attributes(
                snapshot_df, subject.name, subject.key, subject.attributes
            )
        )
    return (
        union_all(count_dfs)
        .groupBy("table_name", "consumer_key")
        .agg(F.count("*").alias("row_count"), F.sum("filled").alias("filled_cells"))
    )


def export_deidentified_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    least_group: int = 10,
    this_year: int = AS_OF.year,
) -> DataFrame:
    """Export de-identified interests, without names or link keys.

    Location and age are generalized until each group reaches the minimum size ``least_group``.
    Counts of consumers released per generalization level, and of those suppressed, are written to
    the ``extract_report`` output.
    """
    tables = FeedTables(spark, data_dir, output_dir)
    interests = tables.dictionary.subject(INTERESTS).attributes
    extract_df, report_df = deidentify(
        tables.current_rows, tables.dictionary, interests, least_group, this_year
    )
    save_table(report_df, tables.output("extract_report"))
    return collapse_numeric_columns(
        save_table(extract_df, tables.output("deidentified_interests")), interests
    )


def _count_populated_attributes(
    table: DataFrame, name: str, key: str, attributes: Sequence[Attribute]
) -> DataFrame:
    non_null_count = count_true(
        f"{quoted(attribute.column)} IS NOT NULL" for attribute in attributes
    )
    return table.selectExpr(
        f"{literal(name)} AS table_name",
        f"{quoted(key)} AS consumer_key",
        f"{non_null_count} AS filled",
    )
