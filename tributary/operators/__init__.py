"""Reusable DataFrame operators: ordered scans, sampling, histograms, graphs, wide tables."""
