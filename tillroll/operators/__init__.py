"""DataFrame operators: line cleaning, KPIs, reports and presentation tables."""
