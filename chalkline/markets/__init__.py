"""Supply, demand, equilibrium and elasticity calculations across any number of markets.

The data can be heavily skewed towards one market, so rows are aggregated before being ordered by
price, and that ordering uses ``chalkline.operators.ordered``.
"""
