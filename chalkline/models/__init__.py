"""Models trained on grade and market data.

Each model is stored as a parameter table and applied as SQL expressions, so scoring needs no Python
workers. Supervised models hold out a fixed fraction of the rows and store their holdout metrics.
"""
