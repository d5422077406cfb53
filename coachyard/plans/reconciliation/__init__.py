"""Reconciliation of ledgers, payments, refunds and seat inventory."""
