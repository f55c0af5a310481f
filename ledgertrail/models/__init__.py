"""Scoring, segmentation and similarity models learned from fund flows."""
