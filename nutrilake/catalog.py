"""Registry of built-in queries by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from nutrilake.models.bmi import impute_bmi_z
from nutrilake.models.identities import resolve_child_identities
from nutrilake.models.levels import predict_visit_level
from nutrilake.models.parishes import cluster_parishes
from nutrilake.models.weights import fit_weight_for_height, trim_weight_outliers
from nutrilake.plans.cleaning import (
    approx_batch_medians,
    batch_medians,
    clean_visits,
    cleaning_funnel,
    dedupe_visits_keep_last,
    rejected_visits,
)
from nutrilake.plans.compaction import compact_measurements
from nutrilake.plans.deliveries import ingest_batch_folder, load_csv_deliveries
from nutrilake.plans.documents import sync_document_store
from nutrilake.plans.group_metrics import (
    group_totals,
    largest_groups,
    sex_distribution_by_groups,
    top_levels_by_groups,
)
from nutrilake.plans.grouping import (
    group_measurements,
    load_and_group,
    page_grouped_detail,
    unnest_grouped_detail,
)
from nutrilake.plans.history import child_status_history, measurement_change_feed
from nutrilake.plans.load import (
    bootstrap_store,
    load_batches,
    reload_batches,
    resume_interrupted_load,
)
from nutrilake.plans.refresh import refresh_changed_groups
from nutrilake.plans.snowflake import join_measurements, recalculate_age
from nutrilake.plans.upserts import (
    upsert_bands_and_levels,
    upsert_centres,
    upsert_children,
    upsert_geography,
    upsert_measurements,
)
from nutrilake.plans.validation import validate_batches
from nutrilake.plans.visits import normalize_visit_text, parse_visit_fields
from nutrilake.plans.withdrawal import withdraw_batches
from nutrilake.quality.cells import (
    conflicting_child_records,
    diagnosis_catalog,
    dimension_conflicts,
    parse_failure_report,
)
from nutrilake.quality.centres import centre_digit_preference, centre_reporting_gaps
from nutrilake.quality.files import (
    column_null_profile,
    duplicate_batches,
    header_drift_report,
)
from nutrilake.quality.integrity import band_mismatch_matrix, store_integrity_audit
from nutrilake.quality.losses import missed_children, salvage_rejected_visits
from nutrilake.reports.areas import (
    approx_children_by_area,
    geography_rollup,
    parish_prevalence,
    top_parishes_by_severe_children,
)
from nutrilake.reports.follow_up import overdue_follow_ups
from nutrilake.reports.growth import (
    approx_growth_percentiles,
    child_growth_velocity,
    level_transitions,
)
from nutrilake.reports.levels import (
    anthropometry_summary,
    category_level_crosstab,
    level_age_sex_cube,
    measurements_by_centre_type,
)
from nutrilake.reports.release import publish_protected_counts
from nutrilake.streaming.cases import stream_latest_child_status, stream_monthly_cases
from nutrilake.streaming.groups import stream_group_counts
from nutrilake.streaming.load import stream_load_batches

QUERIES = {
    query.__name__: query
    for query in (
        anthropometry_summary,
        approx_batch_medians,
        approx_children_by_area,
        approx_growth_percentiles,
        band_mismatch_matrix,
        batch_medians,
        bootstrap_store,
        category_level_crosstab,
        centre_digit_preference,
        centre_reporting_gaps,
        child_growth_velocity,
        child_status_history,
        clean_visits,
        cleaning_funnel,
        cluster_parishes,
        column_null_profile,
        compact_measurements,
        conflicting_child_records,
        dedupe_visits_keep_last,
        diagnosis_catalog,
        dimension_conflicts,
        duplicate_batches,
        fit_weight_for_height,
        geography_rollup,
        group_measurements,
        group_totals,
        header_drift_report,
        impute_bmi_z,
        ingest_batch_folder,
        join_measurements,
        largest_groups,
        level_age_sex_cube,
        level_transitions,
        load_and_group,
        load_batches,
        load_csv_deliveries,
        measurement_change_feed,
        measurements_by_centre_type,
        missed_children,
        normalize_visit_text,
        overdue_follow_ups,
        page_grouped_detail,
        parish_prevalence,
        parse_failure_report,
        parse_visit_fields,
        predict_visit_level,
        publish_protected_counts,
        recalculate_age,
        refresh_changed_groups,
        rejected_visits,
        reload_batches,
        resolve_child_identities,
        resume_interrupted_load,
        salvage_rejected_visits,
        sex_distribution_by_groups,
        store_integrity_audit,
        stream_group_counts,
        stream_latest_child_status,
        stream_load_batches,
        stream_monthly_cases,
        sync_document_store,
        top_levels_by_groups,
        top_parishes_by_severe_children,
        trim_weight_outliers,
        unnest_grouped_detail,
        upsert_bands_and_levels,
        upsert_centres,
        upsert_children,
        upsert_geography,
        upsert_measurements,
        validate_batches,
        withdraw_batches,
    )
}
