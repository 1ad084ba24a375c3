"""DataFrame-to-DataFrame operators: cleaning, windows, aggregates, events, joins."""
