"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from oracle import same_rows
from proxylens.plans import activity, audits, breakdowns, estimates, jobs, lines, reports, request_table, summaries, totals

CASES = {
    "top_sites_report": (reports.top_sites_report, reports.TOP_SITES_REPORT_SQL),
    "top_sites_report_deduplicated": (reports.top_sites_report_deduplicated, reports.TOP_SITES_REPORT_DEDUPLICATED_SQL),
    "top_sites_report_lenient": (reports.top_sites_report_lenient, reports.TOP_SITES_REPORT_LENIENT_SQL),
    "render_report_csv": (jobs.render_report_csv, jobs.RENDER_REPORT_CSV_SQL),
    "report_from_ranking_job": (jobs.report_from_ranking_job, jobs.REPORT_FROM_RANKING_JOB_SQL),
    "top_domains_lenient": (summaries.top_domains_lenient, summaries.TOP_DOMAINS_LENIENT_SQL),
    "report_from_saved_ranking": (reports.report_from_saved_ranking, reports.REPORT_FROM_SAVED_RANKING_SQL),
    "report_from_merged_summaries": (reports.report_from_merged_summaries, reports.REPORT_FROM_MERGED_SUMMARIES_SQL),
    "domain_summary_job": (jobs.domain_summary_job, jobs.DOMAIN_SUMMARY_JOB_SQL),
    "first_tab_field": (lines.first_tab_field, lines.FIRST_TAB_FIELD_SQL),
    "exclude_by_token": (lines.exclude_by_token, lines.EXCLUDE_BY_TOKEN_SQL),
    "exclude_by_pattern": (lines.exclude_by_pattern, lines.EXCLUDE_BY_PATTERN_SQL),
    "extract_requests_strict": (lines.extract_requests_strict, lines.EXTRACT_REQUESTS_STRICT_SQL),
    "extract_requests_lenient": (lines.extract_requests_lenient, lines.EXTRACT_REQUESTS_LENIENT_SQL),
    "url_domains": (lines.url_domains, lines.URL_DOMAINS_SQL),
    "requests_as_summaries": (lines.requests_as_summaries, lines.REQUESTS_AS_SUMMARIES_SQL),
    "dedupe_log_lines": (lines.dedupe_log_lines, lines.DEDUPE_LOG_LINES_SQL),
    "rejected_lines": (lines.rejected_lines, lines.REJECTED_LINES_SQL),
    "line_outcome_counts": (lines.line_outcome_counts, lines.LINE_OUTCOME_COUNTS_SQL),
    "line_outcomes_by_gateway": (lines.line_outcomes_by_gateway, lines.LINE_OUTCOMES_BY_GATEWAY_SQL),
    "summarize_domains": (summaries.summarize_domains, summaries.SUMMARIZE_DOMAINS_SQL),
    "summarize_domains_lenient": (summaries.summarize_domains_lenient, summaries.SUMMARIZE_DOMAINS_LENIENT_SQL),
    "merge_saved_summaries": (summaries.merge_saved_summaries, summaries.MERGE_SAVED_SUMMARIES_SQL),
    "parse_saved_summaries": (summaries.parse_saved_summaries, summaries.PARSE_SAVED_SUMMARIES_SQL),
    "keep_rankable": (summaries.keep_rankable, summaries.KEEP_RANKABLE_SQL),
    "label_unknown_domains": (summaries.label_unknown_domains, summaries.LABEL_UNKNOWN_DOMAINS_SQL),
    "rank_domains": (summaries.rank_domains, summaries.RANK_DOMAINS_SQL),
    "visit_tie_groups": (summaries.visit_tie_groups, summaries.VISIT_TIE_GROUPS_SQL),
    "top_domains": (summaries.top_domains, summaries.TOP_DOMAINS_SQL),
    "scaled_sizes": (summaries.scaled_sizes, summaries.SCALED_SIZES_SQL),
    "scaled_sizes_upper": (summaries.scaled_sizes_upper, summaries.SCALED_SIZES_UPPER_SQL),
    "scaled_size_sql": (summaries.scaled_size_sql, summaries.SCALED_SIZE_SQL_SQL),
    "report_lines": (summaries.report_lines, summaries.REPORT_LINES_SQL),
    "render_summary_text": (summaries.render_summary_text, summaries.RENDER_SUMMARY_TEXT_SQL),
    "saved_summary_rejects": (summaries.saved_summary_rejects, summaries.SAVED_SUMMARY_REJECTS_SQL),
    "rollup_summaries_by_day": (summaries.rollup_summaries_by_day, summaries.ROLLUP_SUMMARIES_BY_DAY_SQL),
    "upsert_domain_totals": (totals.upsert_domain_totals, totals.UPSERT_DOMAIN_TOTALS_SQL),
    "top_sites_by_day": (breakdowns.top_sites_by_day, breakdowns.TOP_SITES_BY_DAY_SQL),
    "hourly_domain_summary": (breakdowns.hourly_domain_summary, breakdowns.HOURLY_DOMAIN_SUMMARY_SQL),
    "top_sites_by_gateway": (breakdowns.top_sites_by_gateway, breakdowns.TOP_SITES_BY_GATEWAY_SQL),
    "status_summary": (breakdowns.status_summary, breakdowns.STATUS_SUMMARY_SQL),
    "excluded_traffic_summary": (breakdowns.excluded_traffic_summary, breakdowns.EXCLUDED_TRAFFIC_SUMMARY_SQL),
    "late_arrivals": (breakdowns.late_arrivals, breakdowns.LATE_ARRIVALS_SQL),
    "profile_disagreements": (breakdowns.profile_disagreements, breakdowns.PROFILE_DISAGREEMENTS_SQL),
    "approx_distinct_clients": (estimates.approx_distinct_clients, estimates.APPROX_DISTINCT_CLIENTS_SQL),
    "approx_distinct_domains_by_day": (estimates.approx_distinct_domains_by_day, estimates.APPROX_DISTINCT_DOMAINS_BY_DAY_SQL),
    "redirect_closure": (estimates.redirect_closure, estimates.REDIRECT_CLOSURE_SQL),
    "slow_request_outliers": (estimates.slow_request_outliers, estimates.SLOW_REQUEST_OUTLIERS_SQL),
    "user_sessions": (activity.user_sessions, activity.USER_SESSIONS_SQL),
    "new_domains_report": (activity.new_domains_report, activity.NEW_DOMAINS_REPORT_SQL),
    "peak_concurrent_requests": (activity.peak_concurrent_requests, activity.PEAK_CONCURRENT_REQUESTS_SQL),
    "category_usage_report": (activity.category_usage_report, activity.CATEGORY_USAGE_REPORT_SQL),
    "daily_rank_changes": (audits.daily_rank_changes, audits.DAILY_RANK_CHANGES_SQL),
    "audit_saved_summaries": (audits.audit_saved_summaries, audits.AUDIT_SAVED_SUMMARIES_SQL),
    "parent_domain_report": (audits.parent_domain_report, audits.PARENT_DOMAIN_REPORT_SQL),
    "pseudonymised_log": (lines.pseudonymised_log, lines.PSEUDONYMISED_LOG_SQL),
    "request_table_job": (request_table.request_table_job, request_table.REQUEST_TABLE_JOB_SQL),
}

# Where ties at a top-n cut may go either way, both engines order them by
# domain (nulls last), so these compare exactly as well.


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_sf001(spark, data_root, name):
    query, sql = CASES[name]
    tables = os.path.join(data_root, "sf0.01")
    same_rows(query(spark, tables), tables, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    query, sql = CASES[name]
    tables = os.path.join(data_root, "odd")
    same_rows(query(spark, tables), tables, sql)
