"""Batch serving of valuation requests.

Throughout this package, ``listings`` means the current listings of the modelled city.
"""
