"""Grading logic that turns class sections' score sheets into reports, audits and corrections.

Students have no ID, so they are keyed by section and exact name. Almost all operations group by
this composite key, which distributes very large sections across the cluster and avoids skew.
"""
