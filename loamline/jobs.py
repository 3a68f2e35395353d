"""Registry of jobs by topic. Each job takes a SparkSession and the input table directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loamline.analytics import correlations, non_detects, quality, summaries, trends
from loamline.models import columns, sites, suspects, visits
from loamline.plans import (
    completion,
    corrections,
    databases,
    extraction,
    gating,
    laboratories,
    layouts,
    loading,
    maintenance,
    matching,
    merges,
    preflight,
    registration,
    reissues,
    repairs,
    resumable,
    upkeep,
)
from loamline.streaming import deliveries, metadata, statistics

Job = Callable[..., DataFrame]
Topics = dict[str, tuple[Job, ...]]

TOPICS: Topics = {
    "Setting up": (
        registration.register_deliveries,
        databases.fetch_lookups,
    ),
    "Loading": (
        loading.load_all_deliveries,
        loading.load_id_range,
        loading.load_three_blocks,
        loading.load_two_blocks,
        loading.load_hand_metadata,
        loading.load_non_detects,
        loading.load_workbook_files,
        loading.load_drop_folder,
        loading.load_audit,
        loading.reprocess_stopped_deliveries,
        repairs.repair_and_reload,
        resumable.load_in_batches,
        resumable.resume_interrupted_load,
        databases.append_to_database,
    ),
    "Reading sheets": (
        extraction.check_workbook_files,
        extraction.scan_workbooks,
        extraction.store_workbook_sheets,
        extraction.locate_anchors,
        extraction.cut_counted_blocks,
        extraction.cut_id_range_blocks,
        extraction.unpivot_parameters,
        extraction.parameter_counts,
        extraction.clean_values,
        extraction.reconcile_cells,
    ),
    "Matching samples to visits": (
        matching.sample_roster,
        matching.match_upland_events,
        matching.resolve_sample_events,
        matching.apply_overrides,
        matching.export_sample_metadata,
        corrections.import_sample_metadata,
        corrections.correct_loaded_samples,
        completion.export_workbook_samples,
        completion.load_completed_workbooks,
        matching.suggest_event_matches,
        matching.duplicate_lookup_keys,
        matching.visits_without_results,
        databases.read_wetland_catalog,
    ),
    "Checks before a load": (
        preflight.validate_inputs,
        gating.gate_summary,
        gating.layout_violations,
        gating.unresolved_samples,
        gating.unmapped_parameters,
        gating.orphan_measurements,
        gating.preview_load,
        gating.rejected_values,
    ),
    "Repairing layouts": (
        layouts.rows_outside_blocks,
        layouts.header_mismatches,
        layouts.propose_layout_fixes,
        layouts.read_unknown_layouts,
        layouts.read_foreign_sheets,
    ),
    "Reissues and laboratories": (
        reissues.diff_reissued_deliveries,
        reissues.reissue_chains,
        reissues.near_duplicate_sheets,
        reissues.sample_identity_groups,
        laboratories.rerun_precision,
        laboratories.lab_turnaround,
        laboratories.frequent_rejected_texts,
    ),
    "Maintaining the master table": (
        upkeep.maintain_master,
        upkeep.load_into_one_master,
        merges.upsert_measurements,
        merges.audit_merges,
        merges.retract_deliveries,
        merges.retract_by_id,
        merges.reconcile_audit,
        merges.unbalanced_results,
        maintenance.dedupe_master,
        maintenance.relabel_master,
        maintenance.refresh_event_dates,
        maintenance.validate_master,
        maintenance.flag_impossible_values,
        maintenance.compact_master,
        maintenance.read_master,
    ),
    "Streams": (
        deliveries.stream_load_workbooks,
        deliveries.stream_replace_reissues,
        deliveries.stream_assemble_blocks,
        deliveries.stream_weekly_intake,
        metadata.stream_resolve_late_events,
        metadata.stream_current_overrides,
        statistics.stream_site_statistics,
    ),
    "Reports": (
        summaries.replicate_statistics,
        summaries.publish_wide_table,
        summaries.area_year_summary,
        summaries.approx_value_quantiles,
        summaries.approx_coverage_counts,
        quality.check_derived_values,
        quality.robust_outliers,
        quality.parameter_completeness,
        quality.review_sample,
        non_detects.non_detect_summary,
        non_detects.censored_lognormal_fit,
        trends.revisit_changes,
        trends.site_trends,
        trends.method_change_shift,
        trends.site_adjusted_year_effects,
        correlations.parameter_correlations,
    ),
    "Models": (
        visits.predict_bulk_density,
        visits.predict_texture_class,
        suspects.predict_suspect_results,
        columns.recognize_columns,
        sites.similar_sites,
        sites.cluster_sites,
        sites.chemistry_components,
    ),
}


def index_jobs_by_name(topics: Topics) -> dict[str, Job]:
    return {job.__name__: job for jobs in topics.values() for job in jobs}


JOBS = index_jobs_by_name(TOPICS)
