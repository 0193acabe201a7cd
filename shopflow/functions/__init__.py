"""Reusable column expressions: cleaning, rounding, binning and text helpers."""
