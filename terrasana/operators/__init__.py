"""Reusable DataFrame operators: latest-per-key, top-k, ids, scaling, fits, dedup."""
