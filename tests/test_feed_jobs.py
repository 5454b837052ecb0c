"""Feed and ledger jobs against their SQL statements over the landed tables."""

from __future__ import annotations

import pytest

from feedframe.plans import ledger_loads as L
from feedframe.plans import print_feeds as P
from tests.oracle import assert_same_rows

CASES = [
    (P.load_fixed_width_feed, P.FIXED_FEED_DETAILS_SQL),
    (P.load_pipe_delimited_feed, P.PIPE_FEED_DETAILS_SQL),
    (P.quarantined_feed_lines, P.QUARANTINED_LINES_SQL),
    (P.fixed_feed_trailer_check, P.FIXED_TRAILER_CHECK_SQL),
    (P.pipe_feed_trailer_check, P.PIPE_TRAILER_CHECK_SQL),
    (P.fixed_feed_headers, P.FIXED_FEED_HEADERS_SQL),
    (P.statement_running_totals, P.STATEMENT_RUNNING_TOTALS_SQL),
    (P.scrubbed_feed_lines, P.SCRUBBED_LINES_SQL),
    (P.pipe_lines_without_tag, P.PIPE_LINES_WITHOUT_TAG_SQL),
    (P.typed_fixed_feed_details, P.TYPED_DETAILS_SQL),
    (P.fixed_feed_trailers, P.FIXED_FEED_TRAILERS_SQL),
    (P.pipe_feed_headers_trailers, P.PIPE_HEADERS_TRAILERS_SQL),
    (P.fixed_feed_field_profile, P.FIELD_PROFILE_SQL),
    (P.double_printed_statements, P.DOUBLE_PRINTS_SQL),
    (P.publish_validated_statements, P.PUBLISHED_STATEMENTS_SQL),
    (P.piped_feed_as_fixed, P.PIPED_AS_FIXED_SQL),
    (L.ledger_data_with_control, L.LEDGER_DATA_WITH_CONTROL_SQL),
    (L.ledger_unmatched_lines, L.LEDGER_UNMATCHED_SQL),
    (L.load_ledger_files, L.LEDGER_DATA_SQL),
    (L.ledger_control_records, L.LEDGER_CONTROL_RECORDS_SQL),
    (L.routed_ledger_lines, L.ROUTED_LINES_SQL),
    (L.ledger_record_lengths, L.RECORD_LENGTHS_SQL),
    (L.ledger_control_check, L.CONTROL_CHECK_SQL),
    (L.ledger_totals_reconciliation, L.TOTALS_RECONCILIATION_SQL),
    (L.staged_positions, L.STAGED_POSITIONS_SQL),
    (L.export_ledger_tables_csv, L.EXPORT_TABLES_CSV_SQL),
    (L.export_ledger_by_feed, L.EXPORT_BY_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
