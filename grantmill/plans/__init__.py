"""Multi-step jobs: the full refresh, its stages and incremental loads."""
