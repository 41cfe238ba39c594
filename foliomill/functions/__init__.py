"""Column expressions for business rules, and numeric helpers that run on executors."""
