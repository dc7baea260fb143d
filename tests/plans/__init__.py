"""End-to-end job tests, including failures and restarts."""
