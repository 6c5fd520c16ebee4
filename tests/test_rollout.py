"""Month-by-month promotion of route model versions."""

import os
from datetime import date, datetime

import numpy as np
import pytest

from tessel.plans import rollout


def test_promotion_rule():
    good, better, poor = {"rmse": 0.1, "r2": 0.8}, {"rmse": 0.09, "r2": 0.1}, {"rmse": 0.1, "r2": 0.7}
    assert rollout.is_promoted(good, None) and not rollout.is_promoted(poor, None) and not rollout.is_promoted(None, None)
    assert rollout.is_promoted(better, good) and not rollout.is_promoted(good, good)
