"""Default parameters of the repeat-purchase jobs.

The dates are those of the standard weekly scenario: training history ends
at the cutoff (a Monday), the label looks at the following week, and the
features for the predictions are built at the scoring date one week later.
"""

from __future__ import annotations

import datetime as dt

# Monday that splits history (before) from the outcome (on or after).
CUTOFF = dt.date(2021, 12, 27)
# Date the prediction features are built for: rows before it count.
SCORING_DATE = dt.date(2022, 1, 3)
# Label window in days; a next purchase within it is a positive.
HORIZON_DAYS = 7
# Fill for a missing gap or gap statistic.
GAP_FILL = 99
# Fill for a customer who never bought again after the cutoff.
NEXT_FILL = 999
# Share of training customers held out for validation.
VALIDATION_RATIO = 0.2
# Folds for cross-validation on the training part.
N_FOLDS = 3
# Salts of the key hashes that assign the split and the folds; they differ so
# that folds are independent of the split.
SPLIT_SALT = "validation-split:"
FOLD_SALT = "cv-fold:"
# Seed of every randomised estimator.
SEED = 7
# Names of the five gap features of the code-compatible model.
COMPAT_FEATURES = (
    "day_difference",
    "day_difference_2",
    "day_difference_3",
    "day_difference_mean",
    "day_difference_std",
)
# Model inputs of the documented variant; the raw last purchase date is left
# out because a date drifts between training and scoring, its recency is used.
DOCUMENTED_FEATURES = ("recency_days", "gap_1", "gap_2", "gap_3", "gap_mean", "gap_std")

# Partitions that training rows are spread over; part of what a seed reproduces.
FIT_PARTITIONS = 16
