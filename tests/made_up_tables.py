"""Small synthetic test tables that cover edge cases."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa

from skytab.catalog import BANDS, CLASSES, ERRORS, MAIN_FEATURES
from skytab.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

# Synthetic CSV files with deliberately malformed lines.
CSV_FILES = {
    1: [
        "",
        "\r",
        'objid,"u",class,camcol,unknown,u,remarks\r',
        "1,19.5,STAR,3,x,77,plain\r",
        '2, +1.5e1 ,"GALAXY"," 4 ",,,"a ""quoted"", back\\slash"',
        "3,NA,null,N/A",
        "4",
        "4",
        '5,-inf, NA ,-0,,,""',
        "6,.5,QSO,+2",
        "7,5.,QSO,2147483647",
        "8,1,QSO,2147483648",
        "9,1.0d,QSO",
        "10,Infinity,QSO",
        "11,1,QSO,1.0",
        "12,1,QSO,1,,,,",
        '13,1,"open',
        '14,1,"shut"early',
        '15,1,in"side',
        ",1,STAR",
        "9223372036854775808,1,STAR",
        "objid,u,class",
        " ",
        "16,\t1,STAR",
        '17,1,STAR,1,,,"' + 'long ""note"", ' * 5000 + '"',
    ],
    2: [
        "class,redshift,objid,mjd",
        "STAR,0.1,20,59000",
        "QSO,inf,21,59001",
        "GALAXY,1e-3,22,59002",
    ],
    3: ["objid,g"],
    4: ["u,g", "1,2", "3,"],
    5: ['"objid,g', "1,2"],
}


def table(name: str, rows: list[dict]) -> pa.Table:
    fields = (field.replace("`", "").split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def make_lines_table(files: dict[int, list[str]]) -> pa.Table:
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return table("catalog_lines", rows[::-1])


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)

    def pick(self, choices):
        return choices[self.random.integers(len(choices))]

    def rarely(self, value, edge_cases=(None, nan, inf, -inf), chance=0.03):
        return self.pick(edge_cases) if self.random.random() < chance else value

    def shuffled_with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + [self.pick(rows) for _ in range(len(rows) // 10)]
        return [rows[i] for i in self.random.permutation(len(rows))]

    def photometry(self, class_index: int) -> dict:
        magnitude = self.random.normal(19, 1)
        slope = (0.7, 0.15, 0.45)[class_index]
        values = {
            band: magnitude - slope * i + self.random.normal(0, 0.1)
            for i, band in enumerate(BANDS)
        }
        values["redshift"] = self.random.normal(
            *((0.4, 0.1), (1.8, 0.4), (0, 0.001))[class_index]
        )
        row = {
            name: self.rarely(float(value), (None, nan, inf, -inf, 0.0, -0.0))
            for name, value in values.items()
        }
        return row | {
            "redshift": self.rarely(row["redshift"], (0.1, 0.5, 1.0)),
            "ra": self.rarely(
                self.random.uniform(0, 360), (None, -0.5, 360.0, 725.25, inf)
            ),
            "dec": self.rarely(
                self.random.uniform(-20, 70), (None, 90.0, -90.0, 91.0, nan)
            ),
        }

    def sky_object(self, index: int) -> dict:
        class_index = self.pick([0, 0, 0, 1, 2, 2])
        return self.photometry(class_index) | {
            **{
                name: self.rarely(
                    self.random.gamma(9, 0.005), (None, nan, 0.0, -9999.0)
                )
                for name in ERRORS
            },
            "objid": 7 * index - 50,
            "proper_motion": self.rarely(self.random.gamma(2, 4), chance=0.7),
            "camcol": self.rarely(int(self.random.integers(1, 7)), (None,)),
            "mjd": self.rarely(int(self.random.integers(59000, 59020)), (None,)),
            "run": self.rarely(self.pick([707, 707, 1, 2]), (None,)),
            "field": self.pick(
                ["deep", "deep", None, "nan", "Z", "Ａ", "\U0001f52d", f"f{index % 40}"]
            ),
            "campaign": self.pick(
                ["", "it's ${odd}", "it's ${odd}", "süd", "süd", " a, b ", None]
            ),
            "remarks": self.rarely(
                None, ('two\nlines "quoted" \\', "\\N", "x" * 30_000), chance=0.1
            ),
            "class": self.rarely(
                CLASSES[class_index],
                (None, "star", "STAR ", "", "unlabelled"),
                chance=0.06,
            ),
        }

    def detection(self, index: int) -> dict:
        observed_at = datetime(2024, 2, 28, 23, 30, tzinfo=UTC) + timedelta(
            minutes=30 * int(self.random.integers(90))
        )
        measurements = self.photometry(self.pick([0, 1, 2]))
        return measurements | {
            "u": self.rarely(measurements["u"], (-9999.0,)),
            "detection_id": 1000 - index,
            "objid": self.pick([1, int(self.random.integers(60))]),
            "observed_at": self.rarely(observed_at, (None,), chance=0.1),
            "received_at": observed_at + timedelta(days=self.pick([0, 0, 9])),
        }

    def prediction(self, objid: int, model: str) -> dict:
        actual = 1 if model == "one class" else objid % 3
        probs = self.random.dirichlet(1 + 2 * (np.arange(3) == actual)).round(
            1 if model == "Coarse/1" else 9
        )
        return {
            **{
                f"p{i}": None if model == "svm" else self.rarely(float(p))
                for i, p in enumerate(probs)
            },
            "objid": objid,
            "model": model,
            "actual": self.rarely(actual, (None, 3, -1)),
            "predicted": self.rarely(
                0 if model == "svm" else int(probs.argmax()), (None, 7)
            ),
        }

    def trial(self, study: int, model: str, setting_no: int, fold: int) -> dict:
        score = (
            None
            if (study, model) == (2, "knn")
            else self.rarely(self.pick([0.7, 0.8, 0.9]))
        )
        keys = {
            "study_id": study,
            "model": model,
            "setting_no": setting_no,
            "params": f'{{"k": {setting_no}}}',
        }
        return keys | {
            "fold": fold,
            "score": score,
            "fit_seconds": self.rarely(self.random.random(), chance=0.2),
        }

    def epoch(self, study: int, model: str, epoch: int) -> dict:
        metric_names = ["loss", "accuracy"] + ["val_loss", "val_accuracy"] * (
            study != 1
        )
        metrics = {
            name: self.rarely(self.pick([0.25, 0.5, 0.75]), chance=0.3)
            for name in metric_names
        }
        return {"study_id": study, "model": model, "epoch": epoch} | (
            metrics if study != 3 else {}
        )


def make_edge_case_tables(num_objects: int = 600) -> dict[str, pa.Table]:
    """Build all nine tables with nulls, NaN, infinities, signed zeros, ties, duplicates and inconsistent spellings."""
    generator = _RowGenerator(7)
    models = ["knn", "KNN", "svm", "Coarse/1", "one class", "", "random_forest"]
    training_runs = [
        (study, model) for study in range(4) for model in models[study:]
    ] + [(2, "knn")]
    rows_by_table = {
        "sky_objects": [generator.sky_object(i) for i in range(num_objects)],
        "new_detections": [generator.detection(i) for i in range(200)],
        "three_band_objects": [
            generator.sky_object(i)
            | {"source_id": i // 2, "err_g": generator.pick([0.0, None, 0.1, 0.2])}
            for i in range(60)
        ],
        "model_predictions": [
            generator.prediction(7 * i - 64, model)
            for i in range(120)
            for model in models
            if generator.random.random() < 0.6
        ],
        "search_trials": [
            generator.trial(study, model, setting_no, fold)
            for study, model in training_runs
            for setting_no in range(1, 2 + study)
            for fold in range(6)
        ],
        "importance_log": [
            {
                "study_id": study,
                "model": model,
                "feature": f"f{i}",
                "importance": generator.rarely(importance),
            }
            for study, model in training_runs
            for i, importance in enumerate(
                generator.random.integers(0, 9, generator.pick([3, 25])) / 8
            )
        ],
        "epoch_log": [
            generator.epoch(*run, epoch)
            for run in training_runs
            for epoch in (1, 2, 3, 5, 8)
        ],
    }
    rows_by_table["sky_objects"].append(
        generator.sky_object(num_objects) | {"class": "ALONE"}
    )
    scores = {
        "knn": [0.9, nan, None, 0.8],
        "KNN": [],
        "svm": None,
        "Coarse/1": [0.0],
        "absent": [1.0],
    }
    return {
        **{
            name: table(name, generator.shuffled_with_repeats(rows))
            for name, rows in rows_by_table.items()
        },
        "saved_models": table(
            "saved_models",
            [{"model": name, "cv_scores": vals} for name, vals in scores.items()],
        ),
        "catalog_lines": make_lines_table(CSV_FILES),
    }


def make_empty_tables() -> dict[str, pa.Table]:
    return {name: table(name, []) for name in SCHEMAS}


def make_constant_tables() -> dict[str, pa.Table]:
    """Build a single-class catalog of mostly constant or null columns, plus one detection; other tables are empty."""
    base_row = dict.fromkeys(MAIN_FEATURES, 0.1) | {"class": "STAR", "camcol": 2}
    rows = [base_row | {"objid": i, "ra": float(i)} for i in range(7)]
    detections = [
        base_row
        | {
            "detection_id": 1,
            "objid": 1,
            "received_at": datetime(1969, 12, 31, 23, tzinfo=UTC),
        }
    ]
    return make_empty_tables() | {
        "sky_objects": table("sky_objects", rows),
        "new_detections": table("new_detections", detections),
    }
