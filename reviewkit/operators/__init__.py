"""DataFrame operators: filters, joins, aggregations, text mining, models."""
