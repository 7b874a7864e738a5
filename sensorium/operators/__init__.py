"""DataFrame operators: ordering, aggregation, validation, series and text transforms."""
