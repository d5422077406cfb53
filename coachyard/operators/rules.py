"""Validation rules for trip change requests.

Conditions read the request's own columns, the trip's ``found`` and ``bus_capacity`` (null without
a bus), and the trip's state just before the request: its status, ``seats`` and ``passengers``.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachyard.functions.statuses import MINIMUM_PASSENGERS

CANCEL = "CANCEL"
TICKETS = "TICKETS"
STATUS = "STATUS"


class ValidationRule(NamedTuple):
    reason: str
    code: int | None
    rejects_when: str


# Rejection reasons and error codes per request kind. The first match wins. Codes are reused
# with different meanings, so the reason is the stable identifier. {old} and {new} are the current
# and the requested status, upper-cased.
RULES = {
    CANCEL: (
        ValidationRule("TRIP_NOT_FOUND", -20001, "found IS NULL"),
        ValidationRule("ALREADY_CANCELLED", -20002, "{old} = 'CANCELLED'"),
        ValidationRule("ALREADY_ENDED", -20003, "{old} = 'END'"),
        ValidationRule("BUS_NOT_FOUND", -20001, "bus_capacity IS NULL"),
    ),
    TICKETS: (
        ValidationRule("BAD_QUANTITY", -20001, "quantity IS NULL OR quantity <= 0"),
        ValidationRule("BAD_PRICE", -20002, "price IS NULL OR price <= 0"),
        ValidationRule("TRIP_NOT_FOUND", -20003, "found IS NULL"),
        ValidationRule("NOT_PLANNING", -20004, "{old} IS DISTINCT FROM 'PLANNING'"),
        ValidationRule("BUS_NOT_FOUND", -20005, "bus_capacity IS NULL"),
        ValidationRule(
            "OVER_CAPACITY", -20006, "bigint(seats) + quantity > bus_capacity"
        ),
    ),
    STATUS: (
        ValidationRule("TRIP_NOT_FOUND", None, "found IS NULL"),
        ValidationRule(
            "INVALID_STATUS",
            -20013,
            "({new} IN ('SCHEDULED', 'END', 'CANCELLED')) IS NOT TRUE",
        ),
        ValidationRule("ALREADY_ENDED", -20008, "{old} = 'END'"),
        ValidationRule("BUS_NOT_FOUND", -20001, "bus_capacity IS NULL"),
        ValidationRule(
            "TOO_FEW_TO_END", -20009, "{new} = 'END' AND passengers < {minimum}"
        ),
        ValidationRule(
            "TOO_FEW_SEATS",
            -20009,
            "{new} = 'SCHEDULED' AND {old} = 'PLANNING' AND seats < {minimum}",
        ),
        ValidationRule(
            "ONLY_CANCEL_ALLOWED",
            -20010,
            "{new} = 'SCHEDULED' AND {old} IS DISTINCT FROM 'PLANNING' AND passengers < {minimum}",
        ),
    ),
}
ALL_KINDS = tuple(RULES)


class RuleSet(NamedTuple):
    """Validation rules for the request ``kinds`` in a batch. Others are rejected as unknown."""

    kinds: Collection[str] = ALL_KINDS
    minimum: int = MINIMUM_PASSENGERS

    def reason(self, status: str = "status") -> Column:
        """Return the first rejection reason given the trip's ``status``, or null if accepted."""

        def build_when_clause(kind: str) -> str:
            branches = (
                f"WHEN {rule.rejects_when} THEN '{rule.reason}'" for rule in RULES[kind]
            )
            return f"WHEN '{kind}' THEN CASE {' '.join(branches)} END"

        sql = f"CASE request_kind {' '.join(map(build_when_clause, self.kinds))} ELSE 'UNKNOWN_KIND' END"
        return F.expr(
            sql.format(
                old=f"upper({status})", new="upper(new_status)", minimum=self.minimum
            )
        )

    def accepts(self, status: str = "status") -> Column:
        return self.reason(status).isNull()

    def code(self) -> Column:
        """Look up the error code for a request's kind and ``reason``."""
        map_entries = (
            f"'{kind} {rule.reason}', {rule.code}"
            for kind in self.kinds
            for rule in RULES[kind]
            if rule.code is not None
        )
        return F.expr(
            f"map({', '.join(map_entries)})[concat(request_kind, ' ', reason)]"
        )
