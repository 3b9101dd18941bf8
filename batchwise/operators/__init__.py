"""DataFrame operators: post identity, batch-scoped counts and maps, top-n,
partitioning controls, checked lookups, distributed positions, reproducible
draws and user code."""
