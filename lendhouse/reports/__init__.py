"""Reports and audits built on the ledger, core tables and star schemas."""
