"""Explicit schemas for the input tables.

Schema inference is never used: account numbers such as ``8000E1230`` or ``000000012`` would be
inferred as numeric and corrupted.
"""

from collections.abc import Mapping

from fundsift.functions.money import AMOUNT_TYPE

# Payment fields in CSV column order.
PAYMENT_FIELDS = {
    "txn_time": "timestamp_ntz",
    "from_bank": "bigint",
    "from_account": "string",
    "to_bank": "bigint",
    "to_account": "string",
    "amount_received": AMOUNT_TYPE,
    "receiving_currency": "string",
    "amount_paid": AMOUNT_TYPE,
    "payment_currency": "string",
    "payment_format": "string",
    "is_laundering": "int",
}

# Wire message fields in layout order. The time and bank fields are unvalidated strings.
MESSAGE_FIELDS = {
    "txn_time": "string",
    "from_bank": "string",
    "from_account": "string",
    "to_bank": "string",
    "to_account": "string",
    "amount_paid": AMOUNT_TYPE,
    "payment_currency": "string",
    "amount_received": AMOUNT_TYPE,
    "receiving_currency": "string",
    "payment_format": "string",
    "is_laundering": "int",
}


def ddl(fields: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


TABLE_SCHEMAS = {
    "payments": f"txn_id bigint, {ddl(PAYMENT_FIELDS)}",
    "payment_lines": "file_name string, line_no bigint, line_text string",
    "wire_messages": "message_seq bigint, received_at timestamp_ntz, payload string",
    "wire_batches": "batch_id bigint, file_name string, received_at timestamp_ntz, xml_text string",
    "stored_wires": f"wire_id string, {ddl(MESSAGE_FIELDS)}, parsed_at timestamp_ntz",
    "accounts": (
        "account_number string, bank_id bigint, bank_name string, "
        "owner_id bigint, owner_name string"
    ),
}
