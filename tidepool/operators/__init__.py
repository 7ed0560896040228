"""DataFrame operators: row filters and projections, keyed and ordered aggregates, windows,
change-event analyses, consumer-offset checks and archive listing audits."""
