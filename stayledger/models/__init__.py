"""Prediction and scoring models.

Each model first aggregates all of its training stays into weighted groups, so fitting iterates over a summary whose
size does not scale with the number of stays. Scoring then requires no additional shuffle.
"""
