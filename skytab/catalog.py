"""Column and class names of a sky catalog, used as defaults throughout the library."""

BANDS = ("u", "g", "r", "i", "z")
MAIN_FEATURES = (*BANDS, "redshift")
POSITION = ("ra", "dec")
ERRORS = tuple(f"{name}_err" for name in MAIN_FEATURES)
MEASURES = (*MAIN_FEATURES, *POSITION, *ERRORS, "proper_motion", "camcol", "mjd")

KEY = "objid"
ID_COLUMNS = (KEY, "run")

TARGET = "class"
# Each class is encoded as its index in this alphabetically sorted tuple.
CLASSES = ("GALAXY", "QSO", "STAR")
DISPLAY_NAMES = {"GALAXY": "Galaxy", "QSO": "Quasar", "STAR": "Star"}

SEED = 42
