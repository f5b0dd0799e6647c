"""Column lists and explicit schemas for all inputs. Schema inference is never used."""

PAGE_KEYS = ("domain_code", "page_title")
COUNT_FIELDS = (*PAGE_KEYS, "count_views", "total_response_size")
RECORD_KEYS = ("hour_ts", *COUNT_FIELDS)
REPORT_FIELDS = ("domain_code", "count_views", "page_title", "domain_rank")

BLOCKLIST_SCHEMA = "domain_code STRING, page_title STRING"
COUNTS_SCHEMA = f"{BLOCKLIST_SCHEMA}, count_views BIGINT, total_response_size BIGINT, hour_ts TIMESTAMP_NTZ"
DELIVERED_COUNTS_SCHEMA = f"{COUNTS_SCHEMA}, arrived_at TIMESTAMP_NTZ"
REPORT_SCHEMA = (
    "domain_code STRING, count_views BIGINT, page_title STRING, domain_rank INT"
)

LINES_SCHEMA = "line_text STRING"
FILE_LINES_SCHEMA = f"file_path STRING, {LINES_SCHEMA}"
OBJECT_LISTING_SCHEMA = (
    "object_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
)
RUN_REQUESTS_SCHEMA = (
    "request_id BIGINT, submitted_at TIMESTAMP_NTZ, execution_datetime STRING, "
    "hourly STRING, top_rank STRING, force_reprocess STRING"
)
