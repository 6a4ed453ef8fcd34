"""End-to-end jobs that read input paths, persist their results and can be rerun after an interruption."""
