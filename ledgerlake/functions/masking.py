"""Personal-data masking and the roles that may see unmasked values.

A role is an explicit argument: Spark has no notion of a current role, and these policies are
transformations applied when building a view or export, not a security boundary on the files.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that see email and phone unmasked.
PII_VISIBLE_ROLES = ("ACCOUNTADMIN", "SECURITYADMIN", "PAYMENTS_ANALYST")

# Email mask: keep the first character and the text from the last '@' that has one or more
# characters after it and two or more before it; the middle becomes '***'.
EMAIL_MASK_PATTERN = r"(?s)^(.).+(@.+)$"
EMAIL_MASK_REPLACEMENT = "$1***$2"

PHONE_VISIBLE_TAIL = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def masked_email(c: Column | str, strict: bool = False) -> Column:
    """The masked form of an email.

    Values the pattern does not match (``a@x.com``, text without an ``@``) stay as they are,
    or with ``strict`` become ``***`` so that nothing unmasked leaks. NULL stays NULL.
    """
    value = _col(c)
    masked = F.regexp_replace(value, EMAIL_MASK_PATTERN, EMAIL_MASK_REPLACEMENT)
    if not strict:
        return masked
    return F.when(value.rlike(EMAIL_MASK_PATTERN), masked).when(value.isNotNull(), F.lit("***"))


def masked_phone(c: Column | str) -> Column:
    """``***`` followed by the last four characters (the whole value when shorter)."""
    value = _col(c)
    return F.concat(F.lit("***"), F.right(value, F.lit(PHONE_VISIBLE_TAIL)))


def sees_pii(role: str) -> bool:
    return role in PII_VISIBLE_ROLES


def mask_email(c: Column | str, role: str, strict: bool = False) -> Column:
    """The email as ``role`` may see it."""
    return _col(c) if sees_pii(role) else masked_email(c, strict)


def mask_phone(c: Column | str, role: str) -> Column:
    """The phone number as ``role`` may see it."""
    return _col(c) if sees_pii(role) else masked_phone(c)


def pseudonym(c: Column | str, kind: str, secret: bytes) -> Column:
    """A text that stands for a value of one ``kind``: its keyed hash (HMAC-SHA-256, in hex).

    Equal values get equal texts. Only who knows ``secret`` can tell which value a text stands for
    or find the text of a known value. NULL stays NULL.
    """
    key = hmac.digest(secret, kind.encode(), "sha256").ljust(hashlib.sha256().block_size, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    hashed = F.unhex(F.sha2(F.concat(inner, _col(c).cast("binary")), 256))
    return F.sha2(F.concat(outer, hashed), 256)
