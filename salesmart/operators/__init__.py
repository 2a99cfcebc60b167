"""DataFrame operators: cleaning, star schema, reports, audits."""
