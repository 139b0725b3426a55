import json
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest
from skytab.operators.scaling import Scaler
from skytab.plans import preparation
from tests.support import load


def test_scaler_round_trips_through_json_and_transforms_new_data(spark):
    scaler = Scaler.fit(
        spark.createDataFrame([(1, 0.1), (3, 0.1)], "a int, b double"), ["a", "b"]
    )
    restored = Scaler(**json.loads(json.dumps(asdict(scaler))))
    new_df = spark.createDataFrame([(5, 7.0), (None, float("nan"))], "a int, b double")
    assert restored.transform(new_df).collect() == [(3.0, 0.0), (None, None)]
    with pytest.raises(ValueError, match="robust"):
        Scaler.fit(new_df, ["a"], "robust")
