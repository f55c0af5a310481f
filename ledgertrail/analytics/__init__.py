"""Investigative and operational analytics on the transfer graph."""
