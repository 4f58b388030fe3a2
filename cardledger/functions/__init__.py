"""Column expressions used by every projection: JSON fields, extended JSON, periods."""

from cardledger.functions.documents import (
    binary_id,
    document,
    extended_date,
    extended_date_form,
    field,
    integer,
    number_long,
)
from cardledger.functions.periods import (
    BUSINESS_UTC_OFFSET_HOURS,
    business_date,
    period_keys,
    previous_business_date,
    ym_of,
    ymd_of,
)

__all__ = [
    "binary_id",
    "document",
    "extended_date",
    "extended_date_form",
    "field",
    "integer",
    "number_long",
    "BUSINESS_UTC_OFFSET_HOURS",
    "business_date",
    "period_keys",
    "previous_business_date",
    "ym_of",
    "ymd_of",
]
