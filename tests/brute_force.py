"""In-memory pandas and NumPy reference implementations used to verify the Spark jobs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd

from skytab.catalog import BANDS, CLASSES, MAIN_FEATURES, MEASURES
from tests.support import load

FEATURES = list(MAIN_FEATURES)


def mask_non_finite(df: pd.DataFrame) -> pd.DataFrame:
    float_df = df.select_dtypes("float")
    return df.assign(**float_df.where(np.isfinite(float_df)))


def catalog(data_dir: str) -> pd.DataFrame:
    return mask_non_finite(load(data_dir, "sky_objects"))


def read_training_objects(data_dir: str) -> pd.DataFrame:
    df = catalog(data_dir).drop_duplicates("objid").dropna(subset=FEATURES)
    return df[df["class"].isin(CLASSES)].sort_values("objid").reset_index(drop=True)


def read_complete_detections(data_dir: str) -> pd.DataFrame:
    df = (
        mask_non_finite(load(data_dir, "new_detections"))
        .drop_duplicates("detection_id")
        .dropna(subset=FEATURES)
    )
    return df.sort_values("detection_id").reset_index(drop=True)


def standardise(df: pd.DataFrame) -> pd.DataFrame:
    has_variance = df.max() > df.min()
    return (df - df.mean()) / df.std(ddof=0).where(has_variance, np.inf)


def folds(objects: pd.DataFrame) -> np.ndarray:
    ids_by_class = objects.groupby("class")["objid"]
    return (5 * ids_by_class.cumcount() // ids_by_class.transform("size")).to_numpy()


def distances(
    queries: np.ndarray, points: np.ndarray, norm_order: int = 2
) -> np.ndarray:
    return np.array(
        [np.linalg.norm(query - points, norm_order, axis=1) for query in queries]
    )


def nearest(distance_matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the `k` smallest distances in each row, breaking ties by lowest index."""
    return np.argsort(distance_matrix, axis=1, kind="stable")[:, :k]


def cleaned(raw_df: pd.DataFrame) -> pd.DataFrame:
    df = mask_non_finite(raw_df.drop_duplicates())
    df = df[
        [
            name
            for name in df
            if name in ("objid", "run") or df[name].isna().mean() <= 0.5
        ]
    ].copy()
    measure_cols = [name for name in MEASURES if name in df]
    df[measure_cols] = df[measure_cols].astype(float).fillna(df[measure_cols].median())
    df = df.fillna({name: min(df[name].mode()) for name in df.select_dtypes(object)})
    for name in measure_cols:
        q1, q3 = np.quantile(df[name], [0.25, 0.75])
        df = df[df[name].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    return df.sort_values("objid").reset_index(drop=True)


def engineered(df: pd.DataFrame) -> pd.DataFrame:
    """Compute the numeric features of a five-band catalog."""
    x = mask_non_finite(df[[name for name in MEASURES if name in df]].astype(float))
    bands = x[list(BANDS)]
    with np.errstate(all="ignore"):
        derived_features = {
            **{f"{a}_{b}": x[a] - x[b] for a, b in ("ug", "gr", "ri", "iz", "gi")},
            **{
                f"{a}_{b}_ratio": (x[a] / x[b]).mask(x[b] == 0, 0)
                for a, b in combinations(BANDS, 2)
            },
            "distance_from_gc": np.hypot(x.ra - 266.4, x.dec + 29),
            "abs_galactic_lat": x.dec.abs(),
            "log_redshift": np.log(1 + x.redshift.abs()),
            "total_magnitude": bands.T.sum(),
            "mean_magnitude": bands.T.mean(),
            "magnitude_std": bands.T.std(),
            **{f"{band}_flux": np.power(10, -0.4 * x[band]) for band in BANDS},
            **{
                f"{name}_snr": (x[name] / x[f"{name}_err"]).mask(
                    x[f"{name}_err"] == 0, 0
                )
                for name in FEATURES
            },
            "redshift_squared": x.redshift.pow(2),
            "redshift_cubed": x.redshift.pow(3),
        }
    for name in df.columns.intersection(["field", "campaign", "remarks"]):
        derived_features[f"{name}_encoded"] = pd.factorize(
            df[name].fillna("nan"), sort=True
        )[0]
    features_df = mask_non_finite(x.assign(**derived_features))
    return features_df.fillna(features_df.median())


def f_score(values: pd.Series, labels: pd.Series) -> float:
    class_means = values.groupby(labels).transform("mean")
    k = labels.nunique()
    ss_between = ((class_means - values.mean()) ** 2).sum()
    ss_within = ((values - class_means) ** 2).sum()
    return ss_between / (k - 1) / (ss_within / (len(values) - k))


def binned_mutual_information(values: pd.Series, labels: pd.Series) -> float:
    values, labels = values.dropna(), labels[values.notna()]
    p_joint = pd.crosstab(
        32 * (values.rank(method="min") - 1) // len(values), labels, normalize=True
    ).to_numpy()
    p_independent = np.outer(p_joint.sum(axis=1), p_joint.sum(axis=0))
    return float(
        p_joint[p_joint > 0] @ np.log(p_joint[p_joint > 0] / p_independent[p_joint > 0])
    )
