"""A small synthetic market with a known price function, for testing holdout accuracy.

The price depends on district, business circle and community, then on size and age, with 4% noise.
Some listings are missing a business circle, community, year or floor count. All data is synthetic.
"""

import math
import random

from gablemark.valuation.orders import TreeParams
from gablemark.valuation.training import Recipe

DISTRICT_PRICES = {"西城": 110_000, "海淀": 85_000, "朝阳": 65_000, "房山": 30_000}

# A few trees with a high learning rate fit this simple price function and keep the tests fast.
FAST_TREE_SETTINGS = TreeParams(max_trees=32, learning_rate=0.25, min_leaf_rows=20)
FAST_VALUATION_RECIPE = Recipe("full+te", FAST_TREE_SETTINGS)
