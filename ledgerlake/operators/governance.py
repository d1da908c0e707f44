"""Role-based views: a country row policy, personal-data masking and card data in callbacks.

These are transformations applied when a view or export is built for a role. They are not a
security boundary: anyone who can read the underlying files sees everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.masking import mask_email, mask_phone, pseudonym, sees_pii
from ledgerlake.functions.payload import mask_members, parse_payload

# Roles that see every customer row.
ALL_ROWS_ROLES = ("ACCOUNTADMIN", "PAYMENTS_ANALYST")
# The read-only role sees customers of one country.
COUNTRY_LIMITED_ROLES = {"PAYMENTS_READONLY": "US"}
DEFAULT_ROLE = "PAYMENTS_READONLY"
# Columns that tell who a customer is.
IDENTIFYING_COLUMNS = ("customer_id", "full_name", "email", "phone")


def country_row_filter(df: DataFrame, role: str = DEFAULT_ROLE) -> DataFrame:
    """Rows ``role`` may see: all, one exact country code, or none."""
    if role in ALL_ROWS_ROLES:
        return df
    if role in COUNTRY_LIMITED_ROLES:
        return df.where(F.col("country_code") == F.lit(COUNTRY_LIMITED_ROLES[role]))
    return df.where(F.lit(False))


def mask_pii(
    df: DataFrame,
    role: str = DEFAULT_ROLE,
    emails: tuple[str, ...] = ("email",),
    phones: tuple[str, ...] = ("phone",),
) -> DataFrame:
    """``df`` with email and phone columns masked for roles not allowed to see them."""
    out = df
    for c in emails:
        out = out.withColumn(c, mask_email(c, role))
    for c in phones:
        out = out.withColumn(c, mask_phone(c, role))
    return out


def governed_customers(customers: DataFrame, role: str = DEFAULT_ROLE) -> DataFrame:
    """The customer rows ``role`` may see, with emails masked unless the role may see them."""
    return mask_pii(country_row_filter(customers, role), role, emails=("email",), phones=())


def governed_gateway_events(raw: DataFrame, role: str = DEFAULT_ROLE) -> DataFrame:
    """Gateway callbacks with parsed payloads, their card data masked unless ``role`` may see it.

    A payload that does not parse is NULL for every role, so its text cannot leak card data.
    """
    parsed = raw.select("event_id", "received_at", "gateway_name", parse_payload("payload").alias("payload"))
    return parsed if sees_pii(role) else parsed.withColumn("payload", mask_members("payload", "card"))


def pseudonymized(df: DataFrame, secret: bytes) -> DataFrame:
    """``df`` with every identifying column it has replaced by pseudonyms made with ``secret``.

    Tables treated with the same secret still join with each other.
    """
    return df.withColumns({c: pseudonym(c, c, secret) for c in IDENTIFYING_COLUMNS if c in df.columns})
