"""Column functions: calendar days, money text, JSON payload fields and masking."""

from ledgerlake.functions.dates import date_key, ntz_literal, payment_day, time_offset, truncate_day
from ledgerlake.functions.masking import mask_email, mask_phone, masked_email, masked_phone
from ledgerlake.functions.money import format_money
from ledgerlake.functions.payload import parse_payload, payload_decimal, payload_field, payload_text

__all__ = [
    "date_key",
    "format_money",
    "mask_email",
    "mask_phone",
    "masked_email",
    "masked_phone",
    "ntz_literal",
    "parse_payload",
    "payload_decimal",
    "payload_field",
    "payload_text",
    "payment_day",
    "time_offset",
    "truncate_day",
]
