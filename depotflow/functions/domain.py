"""Role names, order states and the column predicates built on them.

Role and status values are compared exactly, as stored: a role written in
another case or with extra spaces matches no role.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# User roles, exactly as stored in users.user_type.
ADMINISTRATOR = "Administrator"
CONTRIBUTOR = "contributor"
SALES_MANAGER = "sales-manager"
WAREHOUSE_MANAGER = "warehouse-manager"
SALES_AGENT = "sales-agent"

# Order states and invoice flags, exactly as stored.
PENDING = "Pending"
ACCEPTED = "Accepted"
REJECTED = "Rejected"
PARTIAL = "Partial"
COMPLETED = "Completed"
ACTIVE_STATUSES = (PENDING, ACCEPTED, PARTIAL)
OPEN_FOR_AGING = (PENDING, PARTIAL)

NOT_FLAGGED = "Not Flagged"
INVOICED = "Invoiced"
NOT_INVOICED = "Not Invoiced"
INVOICE_FLAGS = (NOT_FLAGGED, INVOICED, NOT_INVOICED)

# Command kinds of the order command log.
COMMAND_KINDS = ("create", "decide", "fulfil", "complete", "invoice", "note")
DECIDERS = (ADMINISTRATOR, WAREHOUSE_MANAGER)


def is_active_status(status: Column) -> Column:
    """Pending, Accepted or Partial."""
    return status.isin(*ACTIVE_STATUSES)


def count_where(condition: Column) -> Column:
    """Number of rows where the condition is true (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def sum_or_zero(column: Column, dtype: str | None = None) -> Column:
    """Sum that is 0 rather than NULL over no rows."""
    total = F.sum(column)
    if dtype:
        total = total.cast(dtype)
    return F.coalesce(total, F.lit(0).cast(dtype or "bigint"))
