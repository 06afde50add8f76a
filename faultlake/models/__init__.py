"""Statistical models of failures and recoveries."""
