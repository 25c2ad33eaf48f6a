"""Reusable DataFrame operators from which the analyses and jobs are composed."""
