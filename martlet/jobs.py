"""All jobs by name, for the command line and for schedulers.

Every job takes ``(spark, folder_of_tables)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martlet.plans import archive_jobs, audit_jobs, contact_jobs, deposit_jobs, landing_jobs, mart_jobs, subscription_jobs
from martlet.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]

_JOBS: tuple[Job, ...] = (
    mart_jobs.audit_customer_kpis,
    mart_jobs.backfill_kpi_history,
    mart_jobs.build_customer_kpis,
    mart_jobs.build_customer_kpis_row_ids,
    mart_jobs.check_fewer_rows_than,
    mart_jobs.check_mart_equality,
    mart_jobs.conversion_alerts,
    mart_jobs.conversion_distribution,
    mart_jobs.daily_summary,
    mart_jobs.executive_summary,
    mart_jobs.explore_kpis,
    mart_jobs.export_reports,
    mart_jobs.incremental_kpis_upsert,
    mart_jobs.kpi_overview,
    mart_jobs.kpi_violation_counts,
    mart_jobs.segment_kpis,
    mart_jobs.test_customer_kpis,
    mart_jobs.top_customers,
    contact_jobs.approx_distinct_clients,
    contact_jobs.approx_duration_quantiles,
    contact_jobs.assign_row_ids,
    contact_jobs.blank_to_null,
    contact_jobs.check_accepted_range,
    contact_jobs.check_cardinality_equality,
    contact_jobs.check_equal_rowcount,
    contact_jobs.check_not_accepted_values,
    contact_jobs.check_not_null,
    contact_jobs.check_not_null_proportion,
    contact_jobs.column_values,
    contact_jobs.contact_date_spine,
    contact_jobs.contact_late_arrivals,
    contact_jobs.daily_contact_counts,
    contact_jobs.dedupe_raw_contacts,
    contact_jobs.flag_conversions,
    contact_jobs.generate_series,
    contact_jobs.pivot_contacts_by_month,
    contact_jobs.repeat_contact_intervals,
    contact_jobs.segment_by_age,
    contact_jobs.stage_contacts,
    contact_jobs.validate_raw_contacts,
    contact_jobs.width_bucket_duration,
    contact_jobs.with_surrogate_key,
    landing_jobs.approx_daily_visitors,
    landing_jobs.campaign_traffic_by_source,
    landing_jobs.check_not_empty_string,
    landing_jobs.check_unique,
    landing_jobs.hit_to_subscription,
    landing_jobs.url_host,
    landing_jobs.url_parameter,
    landing_jobs.url_path,
    audit_jobs.audit_gaps,
    audit_jobs.audit_incidents,
    audit_jobs.audit_summary,
    audit_jobs.audit_trend,
    audit_jobs.check_accepted_values,
    audit_jobs.check_not_constant,
    audit_jobs.check_recency,
    audit_jobs.explore_audits,
    audit_jobs.recent_audits,
    deposit_jobs.branch_deposit_book,
    deposit_jobs.branch_distance,
    deposit_jobs.check_at_least_one,
    deposit_jobs.check_deposit_ranges,
    deposit_jobs.check_expression_is_true,
    deposit_jobs.check_relationships,
    deposit_jobs.check_sequential_versions,
    deposit_jobs.check_unique_combination,
    deposit_jobs.deduplicate_deposit_terms,
    deposit_jobs.deposit_status_history,
    deposit_jobs.deposit_terms_current_upsert,
    deposit_jobs.select_star,
    deposit_jobs.unpivot_deposit_terms,
    deposit_jobs.with_safe_add,
    deposit_jobs.with_safe_divide,
    deposit_jobs.with_safe_subtract,
    subscription_jobs.campaign_call_response,
    subscription_jobs.reconcile_subscriptions,
    subscription_jobs.subscription_propensity,
    archive_jobs.ingest_contact_archives,
    archive_jobs.nightly_mart_run,
    archive_jobs.union_contact_layouts,
    streaming_jobs.stream_audit_trend,
    streaming_jobs.stream_customer_kpis,
    streaming_jobs.stream_landing_host_counts,
)


def all_jobs() -> dict[str, Job]:
    """Job name to job."""
    return {job.__name__: job for job in sorted(_JOBS, key=lambda job: job.__name__)}
