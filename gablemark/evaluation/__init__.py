"""Model evaluation and prediction interval calibration.

All functions take holdout predictions with the columns ``hhid``, ``y_true``, ``y_pred`` and, where
the model produced an interval, ``p10`` and ``p90``.
"""
