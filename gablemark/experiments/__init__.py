"""A/B test analysis for the valuation page, from raw events to the ship decision.

Events are delivered at least once and can arrive out of order, and a single bot visitor can
heavily skew the data. All metrics are unaffected by duplicate events, and events are
pre-aggregated before they are shuffled by visitor.
"""
