"""Read-only reports and audits over runs, gold rows and dimension tables."""
