"""Row-level expressions and executor-side Arrow helpers."""
