"""Reusable DataFrame operators: top-k per group, shares, histograms, sampling, copies, trimming, PageRank and checked broadcasts."""
