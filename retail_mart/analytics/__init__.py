"""Analyses of sales, sellers, buyers, logistics and geography on top of the warehouse."""
