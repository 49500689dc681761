"""Compare every dataset query expressible in SQL against DuckDB on the same edge-case tables."""

import pytest

from lakeferry.queries import (
    copy_log,
    copy_log_sql,
    customers,
    customers_sql,
    lake,
    lake_sql,
    objects,
    objects_sql,
    requests,
    requests_sql,
    warehouse,
    warehouse_sql,
)
from tests.support.compare import assert_matches_sql

EXPECTED_SQL = {
    warehouse.read_source: warehouse_sql.ALL_REPORTS,
    warehouse.write_csv: warehouse_sql.CUSTOMERS_BY_STATUS,
    warehouse.extract_full_table: warehouse_sql.ALL_REPORTS,
    warehouse.extract_partitioned: warehouse_sql.REPORTS_BY_COUNTRY,
    warehouse.extract_rolling_average: warehouse_sql.ROLLING_AVERAGE,
    warehouse.extract_crawl_query: warehouse_sql.COUNTRY_TOTALS,
    warehouse.sql_transform: warehouse_sql.REGION_TOTALS,
    warehouse.preview: warehouse_sql.TOP_REPORTS,
    warehouse.record_count: warehouse_sql.REPORT_COUNT,
    warehouse.query_across_sources: warehouse_sql.COUNTRY_OVERVIEW,
    requests.validate_requests: requests_sql.REQUEST_ERRORS,
    requests.expand_manifest: requests_sql.MANIFEST,
    requests.resolve_options: requests_sql.OPTION_USE,
    requests.assign_encryption: requests_sql.KEY_USE,
    requests.render_uris: requests_sql.RENDERED_URIS,
    requests.split_uris: requests_sql.BUCKET_ROUTES,
    requests.stat_objects: requests_sql.NAMED_OBJECTS,
    requests.plan_transfer: requests_sql.STRATEGIES,
    requests.split_into_parts: requests_sql.PART_RANGES,
    requests.reconcile_sizes: requests_sql.SIZE_COMPARISON,
    requests.find_target_conflicts: requests_sql.TARGET_CONFLICTS,
    requests.audit_encryption: requests_sql.ENCRYPTION_OUTCOMES,
    requests.audit_part_limits: requests_sql.PART_LIMIT_VIOLATIONS,
    requests.estimate_egress: requests_sql.MONTHLY_EGRESS,
    objects.sync_mirror: objects_sql.MIRROR_COPIES,
    objects.diff_mirror: objects_sql.MIRROR_STATES,
    objects.build_mirror_requests: objects_sql.MIRROR_BATCHES,
    objects.find_duplicate_objects: objects_sql.DUPLICATE_GROUPS,
    objects.rollup_prefix_usage: objects_sql.PREFIX_USAGE,
    lake.sync_changed: lake_sql.PUBLICATION_ACTIONS,
    lake.discover_tables: lake_sql.TABLES,
    lake.infer_schemas: lake_sql.LAYOUT_SCHEMAS,
    lake.combine_schemas: lake_sql.COMBINED_SCHEMAS,
    lake.crawl_files: lake_sql.CATALOG_COLUMNS,
    lake.transfer_and_crawl: lake_sql.COPIED_TABLES,
    lake.run_named_query: lake_sql.CUSTOMER_COUNT,
    lake.query_partition_range: lake_sql.FEBRUARY_STATUSES,
    lake.read_drifted_table: lake_sql.ACCOUNTS,
    lake.compact_lake_table: lake_sql.ADDRESSES,
    lake.profile_lake_columns: lake_sql.COLUMN_PROFILES,
    lake.group_compatible_layouts: lake_sql.LAYOUT_GROUPS,
    customers.generate_publish_crawl_count: customers_sql.PUBLISHED_CUSTOMER_COLUMNS,
    customers.read_csv_table: customers_sql.TYPED_RECORDS,
    customers.validate_customers: customers_sql.RULE_VIOLATIONS,
    customers.reconcile_customers: customers_sql.LAKE_AGAINST_MASTER,
    customers.merge_customer_master: customers_sql.MERGED_MASTER,
    customers.build_customer_history: customers_sql.VERSION_HISTORY,
    customers.find_orphan_records: customers_sql.ORPHAN_COUNTS,
    customers.cluster_duplicate_customers: customers_sql.PERSON_CLUSTERS,
    copy_log.transfer_daily_report: copy_log_sql.DAILY_REPORT,
    copy_log.rank_failure_causes: copy_log_sql.FAILURE_CAUSES,
    copy_log.run_time_budget: copy_log_sql.TIME_BUDGET,
    copy_log.peak_copy_concurrency: copy_log_sql.PEAK_CONCURRENCY,
    copy_log.compare_copy_options: copy_log_sql.OPTION_COMPARISON,
    copy_log.retry_failed_copies: copy_log_sql.OPEN_FAILURES,
    copy_log.upsert_target_inventory: copy_log_sql.MERGED_LISTING,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
