"""Explicit schemas for the stored tables. Schemas are never inferred, so even empty tables are read correctly."""

DUMP_LINES = "pos bigint, shard string, line string"
RULE_LINES = "line_id bigint, list_name string, line string"
NAME_FILE_LINES = "pos bigint, line string"
PATCHES = (
    "patch_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
    "editor string, op string, line string"
)
ENTITY_LOOKUPS = "request_id bigint, entity_id string, entity_name string"
DATE_LOOKUPS = "request_id bigint, date_from string, date_to string, named_only boolean"

TRIPLES = "pos bigint, s string, p string, o string"
NAMES = "id string, name string"
VECTORS = "id string, vector array<float>"
FACTS = "subject string, predicate string, object string, subject_name string, object_name string"
EVENTS = "date string, subject string, predicate string, subject_name string"

STATEMENT_COLUMNS = ("s", "p", "o")
FACT_COLUMNS = ("subject", "predicate", "object", "subject_name", "object_name")
EVENT_COLUMNS = ("date", "subject", "predicate", "subject_name")
