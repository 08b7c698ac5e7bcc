"""Audits of requests, deliveries and field contents."""
