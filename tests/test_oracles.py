"""Every job with reference SQL, compared with DuckDB on the small and the odd tables."""

from __future__ import annotations

import pytest

from tallyframe.plans import history as PH
from tallyframe.plans import products as PP
from tallyframe.plans import records as PR
from tallyframe.plans import sessions as PS
from tallyframe.plans import streams as ST

from oracle import assert_same

CASES = {
    "tracked_product_counts": (PP.tracked_product_counts, PP.TRACKED_PRODUCT_COUNTS_SQL),
    "product_report_latest": (PP.product_report_latest, PP.PRODUCT_REPORT_LATEST_SQL),
    "product_report_history": (PP.product_report_history, PP.PRODUCT_REPORT_HISTORY_SQL),
    "product_changelog_daily": (PP.product_changelog_daily, PP.PRODUCT_CHANGELOG_DAILY_SQL),
    "product_running_count": (PP.product_running_count, PP.PRODUCT_RUNNING_COUNT_SQL),
    "product_counts_all": (PP.product_counts_all, PP.PRODUCT_COUNTS_ALL_SQL),
    "product_counts_daily": (PP.product_counts_daily, PP.PRODUCT_COUNTS_DAILY_SQL),
    "heavy_products_approx": (PP.heavy_products_approx, PP.HEAVY_PRODUCTS_SQL),
    "decode_products": (PP.decode_products, PP.DECODE_PRODUCTS_SQL),
    "quarantine_products": (PP.quarantine_products, PP.QUARANTINE_PRODUCTS_SQL),
    "rekey_tracked_products": (PP.rekey_tracked_products, PP.REKEY_TRACKED_PRODUCTS_SQL),
    "encode_count_records": (PP.encode_count_records, PP.ENCODE_COUNT_RECORDS_SQL),
    "redelivery_audit": (PP.redelivery_audit, PP.REDELIVERY_AUDIT_SQL),
    "watchlist_counts": (PP.watchlist_counts, PP.WATCHLIST_COUNTS_SQL),
    "product_count_as_of": (PP.product_count_as_of, PP.PRODUCT_COUNT_AS_OF_SQL),
    "parse_requests": (PR.parse_requests, PR.PARSE_REQUESTS_SQL),
    "assign_record_ids": (PR.assign_record_ids, PR.ASSIGN_RECORD_IDS_SQL),
    "apply_command_log": (PR.apply_command_log, PR.APPLY_COMMAND_LOG_SQL),
    "records_after_commands": (PR.records_after_commands, PR.RECORDS_AFTER_COMMANDS_SQL),
    "command_status_counts": (PR.command_status_counts, PR.COMMAND_STATUS_COUNTS_SQL),
    "records_diff": (PR.records_diff, PR.RECORDS_DIFF_SQL),
    "lookup_records": (PR.lookup_records, PR.LOOKUP_RECORDS_SQL),
    "upsert_records": (PR.upsert_records, PR.UPSERT_RECORDS_SQL),
    "update_records": (PR.update_records, PR.UPDATE_RECORDS_SQL),
    "delete_records": (PR.delete_records, PR.DELETE_RECORDS_SQL),
    "list_records": (PR.list_records, PR.LIST_RECORDS_SQL),
    "records_as_json": (PR.records_as_json, PR.RECORDS_AS_JSON_SQL),
    "audit_stored_records": (PR.audit_stored_records, PR.AUDIT_STORED_RECORDS_SQL),
    "watermark_loss_report": (PP.watermark_loss_report, PP.WATERMARK_LOSS_REPORT_SQL),
    "record_version_history": (PH.record_version_history, PH.RECORD_VERSION_HISTORY_SQL),
    "explain_not_found": (PH.explain_not_found, PH.EXPLAIN_NOT_FOUND_SQL),
    "open_session_load": (PS.open_session_load, PS.OPEN_SESSION_LOAD_SQL),
    "inbound_payload_profile": (PS.inbound_payload_profile, PS.INBOUND_PAYLOAD_PROFILE_SQL),
    "session_message_summary": (PS.session_message_summary, PS.SESSION_MESSAGE_SUMMARY_SQL),
    "orphan_messages": (PS.orphan_messages, PS.ORPHAN_MESSAGES_SQL),
    "product_count_stream": (ST.product_count_stream, ST.PRODUCT_COUNT_STREAM_SQL),
    "watchlist_count_stream": (ST.watchlist_count_stream, ST.WATCHLIST_COUNT_STREAM_SQL),
    "product_count_lookup": (ST.product_count_lookup, ST.PRODUCT_COUNT_LOOKUP_SQL),
    "apply_command_stream": (ST.apply_command_stream, ST.APPLY_COMMAND_STREAM_SQL),
    "records_snapshot_export": (ST.records_snapshot_export, ST.RECORDS_SNAPSHOT_EXPORT_SQL),
    "product_running_count_stream": (ST.product_running_count_stream, ST.PRODUCT_RUNNING_COUNT_STREAM_SQL),
}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), tables_dir, sql)
