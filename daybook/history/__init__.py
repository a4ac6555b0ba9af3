"""Sales history across runs: current state, versioning and incremental imports."""
