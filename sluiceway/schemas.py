"""Explicit input schemas. No job infers a schema from data."""

MESSAGES = (
    "message_id string, sender_id string, sent_at timestamp, body string, "
    "attributes map<string, struct<data_type: string, string_value: string, binary_value: binary>>"
)
MESSAGE_COLUMNS = ("message_id", "sender_id", "sent_at", "body", "attributes")

# A redelivered message also carries its number of previous receives.
REDELIVERED_MESSAGES = MESSAGES + ", receive_count int"

CALL_FAULTS = "message_id string, receive_no int, callee string, error_code string"

CONTRACTS = "event_type string, schema_json string"

CONTRACT_FILES = "file_name string, loaded_at timestamp, file_text string"

EVENTS = (
    "id string, client_id string, event_id string, event_type string, payload string, "
    "created_at string"
)
EVENT_COLUMNS = ("id", "client_id", "event_id", "event_type", "payload", "created_at")
EVENT_KEY = ["client_id", "event_id"]

CHANGE_LINES = (
    "line_id bigint, file_name string, arrived_at timestamp, line_text string"
)

SILVER = (
    "id string, client_id string, event_id string, payload string, event_type string, "
    "event_name string, event_timestamp bigint, event_date timestamp, processed_at timestamp"
)

DATE_PARTS = "year int, month int, day int"
DAY_COLUMNS = ("year", "month", "day")

LOG_LINES = "entry_id bigint, logged_at timestamp, line_text string"

TABLES = {
    "queue_messages": MESSAGES,
    "dead_letter_messages": MESSAGES,
    "call_faults": CALL_FAULTS,
    "event_contracts": CONTRACTS,
    "contract_files": CONTRACT_FILES,
    "stored_events": EVENTS,
    "change_lines": CHANGE_LINES,
    "silver_snapshot": SILVER,
    "handler_logs": LOG_LINES,
}
