"""Key columns of each job's result: one row per key."""

KEYS = {
    "ingest_daily_csv": ["store", "biz_date", "unit_no"],
    "clean_numbers": ["row_ord"],
    "rejected_files": ["store", "folder", "file_name"],
    "prepare_facts": ["store", "biz_date", "unit_no"],
    "parse_hall_catalog": ["store"],
    "read_memos": ["store", "biz_date"],
    "upsert_memos": ["store", "biz_date"],
    "write_daily_files": ["store", "biz_date"],
    "export_labeled": ["store", "biz_date", "unit_no"],
    "daily_report": ["store", "biz_date"],
    "unit_history": ["store", "model", "unit_no", "biz_date"],
    "ace_search": ["store", "rank"],
    "search_listing": ["store", "biz_date", "unit_no"],
    "model_share": ["store", "model"],
    "unlucky_units": ["store", "biz_date", "unit_no"],
    "hot_run_members": ["store", "biz_date", "centre_unit", "unit_no"],
    "day_detail": ["store", "biz_date", "unit_no"],
    "selection_totals": ["store", "biz_date"],
    "model_performance": ["store", "model"],
    "filter_range": ["store", "biz_date", "unit_no"],
    "filter_recent": ["store", "biz_date", "unit_no"],
    "filter_month_days": ["store", "biz_date", "unit_no"],
    "filter_weekdays": ["store", "biz_date", "unit_no"],
    "filter_month_weeks": ["store", "biz_date", "unit_no"],
    "filter_doublet_dates": ["store", "biz_date", "unit_no"],
    "search_units": ["store", "biz_date", "unit_no"],
    "date_bounds": ["store", "model"],
    "dimension_values": ["store", "kind", "value"],
    "page_dates": ["store", "biz_date"],
    "dedup_unit_days": ["row_ord"],
    "daily_totals": ["store", "biz_date"],
    "tail_stats": ["store", "biz_date", "tail"],
    "tail_stats_with_winners": ["store", "biz_date", "tail"],
    "strongest_tail": ["store", "biz_date"],
    "model_day_stats": ["store", "biz_date", "model"],
    "model_badges": ["store", "biz_date", "model"],
    "trailing_totals": ["store", "model", "unit_no"],
    "history_matrix": ["store", "model", "unit_no", "biz_date"],
    "ace_stats": ["store", "unit_no", "model"],
    "with_calendar": ["store", "biz_date", "unit_no"],
    "with_tail": ["store", "biz_date", "unit_no"],
    "with_odds": ["store", "biz_date", "unit_no"],
    "classify_maker": ["model"],
    "attach_specs": ["model"],
    "with_grape_odds": ["store", "biz_date", "unit_no"],
    "with_setting_tier": ["store", "biz_date", "unit_no"],
    "with_labels": ["store", "biz_date"],
    "attach_memos": ["store", "biz_date"],
    "flag_event_days": ["store", "biz_date"],
    "with_previous": ["store", "biz_date", "unit_no"],
    "neighbor_means": ["store", "biz_date", "unit_no"],
    "coverage_gate": ["store", "biz_date"],
    "unit_master": ["store", "unit_no", "run_no"],
    "island_day_stats": ["store", "biz_date", "island"],
    "coverage_quarantine": ["store", "biz_date", "unit_no"],
    "unit_setting_streaks": ["store", "unit_no", "first_date"],
    "new_machine_effect": ["store", "model"],
    "next_day_scores": ["store", "unit_no"],
    "sync_public_data": ["store", "biz_date"],
    "quality_report": ["store", "defect"],
    "dashboard_reports": ["store", "report"],
    "nightly_update": ["store", "biz_date"],
    "announced_event_results": ["store", "rule"],
    "adjusted_payouts": ["kind", "name"],
    "score_backtest": ["store", "month"],
    "memo_tip_results": ["store", "biz_date", "model"],
    "page_file_check": ["store", "biz_date", "unit_no"],
    "crawl_gaps": ["store", "biz_date", "kind", "url"],
    "bonus_backfill": ["store", "biz_date", "unit_no"],
    "event_day_lift": ["store"],
    "weekday_profile": ["store", "weekday", "week_of_month"],
    "setting_tier_counts": ["store", "biz_date", "model"],
    "store_ranking": ["store"],
    "net_quantiles_by_model": ["model"],
    "distinct_units_by_store_month": ["store", "month"],
    "late_file_audit": ["store"],
    "usable_pages": ["url"],
    "dated_links": ["url", "link_pos"],
    "page_chain": ["store", "page_no"],
    "unit_table": ["url", "row_pos"],
    "model_links": ["url", "name"],
    "bonus_table": ["url", "unit_raw"],
    "filter_time_of_day": ["page_id"],
    "infer_link_years": ["store", "page_no", "link_pos"],
    "select_report_links": ["store", "link_date"],
    "with_report_url": ["store", "link_date"],
    "detail_target_links": ["url", "name"],
    "merge_bonus": ["url", "unit_raw"],
    "attach_bonus": ["url", "row_pos"],
    "pending_days": ["store", "link_date"],
    "ingest_pages": ["store", "biz_date", "row_pos"],
    "ingest_summary": ["store"],
    "ingest_incremental": ["store", "biz_date", "unit_no"],
    "streaming_daily_totals": ["store", "biz_date"],
}
