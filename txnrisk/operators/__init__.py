"""DataFrame operators: scoring, reports, evaluation, drift, training, service and monitoring."""
