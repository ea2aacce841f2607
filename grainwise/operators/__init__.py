"""Operators: the metric model, grouping and report queries, periods, audits."""
