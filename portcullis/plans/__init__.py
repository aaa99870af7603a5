"""Multi-step jobs that persist their output and can be safely rerun after an interruption."""
