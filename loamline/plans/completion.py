"""Jobs that export workbook sample lists for manual editing and load the completed workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.operators import edits, merging, samples, three_way
from loamline.operators.joins import semi_join
from loamline.operators.samples import METADATA_COLUMNS, SAMPLE_KEY
from loamline.plans import intake
from loamline.plans.extraction import decode_and_quarantine, decode_files
from loamline.schemas import MASTER, SAMPLE_METADATA, SAMPLE_OVERRIDES, create_empty_df
from loamline.sinks.batches import AppendOnlyTable
from loamline.sinks.master import open_run
from loamline.sources.returned_lists import lists_in_folder, read_returned_lists
from loamline.sources.sample_lists import read_exports, write_sample_lists
from loamline.sources.tables import Tables
from loamline.storage import materialize


def export_workbook_samples(
    spark: SparkSession, data_dir: str, lists_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Export the samples and their catalog metadata to one CSV file per workbook.

    Reads workbooks from ``drop_dir`` if given, otherwise from the table. Returns the exported rows.
    """
    tables = Tables(spark, data_dir)
    tables = tables.replace(sheet_rows=decode_files(tables, drop_dir).rows)
    matched = intake.get_matched_samples(tables, intake.get_block_ids(tables))
    return write_sample_lists(matched, lists_dir, per_delivery=True).drop("as_matched")


def load_completed_workbooks(
    spark: SparkSession,
    data_dir: str,
    lists_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Load workbooks of any profile, using their edited lists as the only sample metadata.

    ``exports_dir`` is the original export location; omit it if the lists were edited in place. A
    sample whose edit is not applied keeps its exported rows and is recorded in ``untaken_edits``
    with its ``outcome``. Unlike manual overrides, edits keep their time of day here. Returns the
    appended rows; ``edited`` flags those whose metadata matches no exported row of their sample.
    """
    tables = Tables(spark, data_dir)
    exported = _get_latest_export_lines(read_exports(spark, exports_dir or lists_dir))
    returned_lines = materialize(read_returned_lists(lists_in_folder(spark, lists_dir)))
    empty_input_schemas = (SAMPLE_METADATA, SAMPLE_OVERRIDES, three_way.TAKEN_EDITS)
    merge_results = materialize(
        three_way.merge_lists(
            three_way.with_exports(returned_lines, exported),
            exported,
            *(create_empty_df(spark, schema) for schema in empty_input_schemas),
        )
    )
    metadata_struct = F.struct(*METADATA_COLUMNS).alias("typed")
    overrides = merge_results.filter(F.col("outcome") == edits.ENTRY).select(
        *SAMPLE_KEY, metadata_struct
    )
    exported_samples = exported.join(
        tables.deliveries.select("delivery_id", "profile"), "delivery_id"
    )
    completed = samples.replace_metadata(exported_samples, overrides)

    with open_run(spark, "load_completed_workbooks", output_dir) as run:
        unapplied_edits = merge_results.filter(
            ~F.col("outcome").isin(edits.ENTRY, edits.UNCHANGED)
        )
        AppendOnlyTable(run.master.batches, "untaken_edits", edits.JUDGED).append(
            unapplied_edits, run.batch
        )
        decoded_tables = tables.replace(
            sheet_rows=decode_and_quarantine(tables, run, drop_dir).rows
        )
        attempts = intake.write_load(
            intake.validate_deliveries(decoded_tables, lambda *_: completed), run
        )

    changed_metadata = overrides.join(
        exported.select(*SAMPLE_KEY, metadata_struct), overrides.columns, "left_anti"
    )
    return (
        merging.filter_by_status(attempts, merging.APPENDED)
        .join(materialize(changed_metadata), SAMPLE_KEY, "left")
        .withColumn("edited", F.isnotnull("typed"))
        .select("delivery_id", "block_no", "row_no", "sample_id", *MASTER, "edited")
    )


def _get_latest_export_lines(exports: DataFrame) -> DataFrame:
    """Return the rows of each delivery's latest export."""
    latest_export_id = F.expr(
        "max(struct(exported_at, export_id)).export_id AS export_id"
    )
    latest_exports = exports.groupBy("delivery_id").agg(latest_export_id)
    return materialize(semi_join(exports, latest_exports, ["delivery_id", "export_id"]))
