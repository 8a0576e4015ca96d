"""DataFrame -> DataFrame operators: classification, policies, dedupe, audit, cost, checks."""
