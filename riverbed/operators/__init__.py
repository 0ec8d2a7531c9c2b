"""DataFrame operators: words, IP blocklist, greetings, telemetry, user hooks,
record quality, joins and partitioning. Each takes and returns DataFrames and
works on batch and streaming input alike unless its docstring says otherwise."""
