"""Audits that validate the sync by checking the requests, the delivered data and the stored table."""
