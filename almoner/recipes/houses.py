"""Feature engineering and model definitions for house price prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.features.imputers import MedianImputer
from almoner.functions.lookups import bucketize_ranges, code_to_label, ordinal_encode
from almoner.functions.numbers import to_flag, log_if_positive, log_transform
from almoner.models.boosting import BoostedTrees
from almoner.operators.columns import fill_constants, numeric_columns

KEY_COLUMNS = ("id",)
NON_FEATURE_COLUMNS = ("id", "saleprice", "origin")

# Columns grouped by null fill value. A null usually means the house lacks the feature; otherwise use the typical value.
COLUMNS_BY_FILL_VALUE = {
    0: (
        "bedroomabvgr bsmtfullbath bsmthalfbath bsmtunfsf enclosedporch fireplaces garagearea garagecars halfbath "
        "kitchenabvgr lotfrontage masvnrarea miscval openporchsf poolarea screenporch totrmsabvgrd wooddecksf"
    ),
    "No": (
        "bsmtqual bsmtcond bsmtexposure bsmtfintype1 bsmtfintype2 fence fireplacequ garagetype garagefinish "
        "garagequal garagecond miscfeature poolqc"
    ),
    "TA": "extercond exterqual heatingqc kitchenqual",
    "None": "alley masvnrtype",
    "N": "centralair paveddrive",
    "Norm": "condition1 condition2",
    "Typ": "functional",
    "Reg": "lotshape",
    "Normal": "salecondition",
    "AllPub": "utilities",
}

# Ordinal encodings as (columns, levels from worst to best, code of the worst level).
ORDINAL_SCALES = (
    (
        "bsmtcond bsmtqual fireplacequ garagecond garagequal",
        ("No", "Po", "Fa", "TA", "Gd", "Ex"),
        0,
    ),
    ("bsmtfintype1 bsmtfintype2", ("No", "Unf", "LwQ", "Rec", "BLQ", "ALQ", "GLQ"), 0),
    ("bsmtexposure", ("No", "Mn", "Av", "Gd"), 0),
    ("poolqc", ("No", "Fa", "TA", "Gd", "Ex"), 0),
    ("paveddrive", ("N", "P", "Y"), 0),
    ("extercond exterqual heatingqc kitchenqual", ("Po", "Fa", "TA", "Gd", "Ex"), 1),
    ("functional", ("Sal", "Sev", "Maj2", "Maj1", "Mod", "Min2", "Min1", "Typ"), 1),
    ("landslope", ("Sev", "Mod", "Gtl"), 1),
    ("lotshape", ("IR3", "IR2", "IR1", "Reg"), 1),
    ("street", ("Grvl", "Pave"), 1),
    ("utilities", ("ELO", "NoSeWa", "NoSewr", "AllPub"), 1),
)

# Codes treated as categorical rather than numeric. ``alley`` also stays categorical because "None" has no ordinal rank.
DWELLING_CLASSES = (20, 30, 40, 45, 50, 60, 70, 75, 80, 85, 90, 120, 150, 160, 180, 190)
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
CODE_LABELS = {
    "mssubclass": {code: f"SC{code}" for code in DWELLING_CLASSES},
    "mosold": dict(enumerate(MONTHS, 1)),
    "alley": {"Grvl": "1", "Pave": "2"},
}

# Simplified grades as (columns, value ranges that map to buckets 1, 2 and so on).
GRADE_RANGES = (
    ("overallqual overallcond", ((1, 3), (4, 6), (7, 10))),
    ("poolqc", ((1, 2), (3, 4))),
    ("functional", ((1, 2), (3, 4), (5, 7), (8, 8))),
    ("bsmtfintype1 bsmtfintype2", ((1, 3), (4, 6))),
    (
        "garagecond garagequal fireplacequ kitchenqual heatingqc bsmtcond bsmtqual extercond exterqual",
        ((1, 3), (4, 5)),
    ),
)

FILL_VALUES = {
    name: default
    for default, names in COLUMNS_BY_FILL_VALUE.items()
    for name in names.split()
}
SCALES_BY_COLUMN = {
    name: (levels, start)
    for names, levels, start in ORDINAL_SCALES
    for name in names.split()
}
SIMPLE_GRADES = {
    f"simpl{name}": (name, ranges)
    for names, ranges in GRADE_RANGES
    for name in names.split()
}


def is_labelled() -> Column:
    """Return a predicate matching training rows with a positive sale price."""
    return (F.col("origin") == "train") & (F.col("saleprice") > 0)


def log_price() -> Column:
    """Return the log sale price label, so that relative errors on cheap and expensive houses count equally."""
    return log_transform(F.col("saleprice"))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls with the per-column defaults in ``FILL_VALUES``."""
    return fill_constants(df, FILL_VALUES)


def encode_ordinals(df: DataFrame) -> DataFrame:
    """Encode ordinal columns as numbers and map categorical codes to labels."""
    label_exprs = {
        name: code_to_label(F.col(name), mapping)
        for name, mapping in CODE_LABELS.items()
    }
    ordinal_exprs = {
        name: ordinal_encode(F.col(name), levels, start)
        for name, (levels, start) in SCALES_BY_COLUMN.items()
    }
    return df.withColumns(label_exprs | ordinal_exprs)


def add_simple_grades(df: DataFrame) -> DataFrame:
    """Add simplified grade columns that bucket adjacent ordinal levels."""
    return df.withColumns(
        {
            grade: bucketize_ranges(F.col(name), ranges)
            for grade, (name, ranges) in SIMPLE_GRADES.items()
        }
    )


def preprocess_houses(df: DataFrame) -> DataFrame:
    """Prepare houses for one-hot encoding: fill defaults, encode ordinals, add grades, log areas and impute medians."""
    basement_area = F.col("totalbsmtsf")
    features_df = add_simple_grades(encode_ordinals(fill_defaults(df))).withColumns(
        {
            "grlivarea": log_transform(F.col("grlivarea")),
            "totalbsmtsf": log_if_positive(basement_area),
            "hasbsmt": to_flag(basement_area > 0),
        }
    )
    return (
        MedianImputer(
            columns=numeric_columns(features_df, NON_FEATURE_COLUMNS), fallback=0.0
        )
        .fit(features_df)
        .transform(features_df)
    )


def build_price_model() -> BoostedTrees:
    """Build the gradient-boosted tree regressor for log prices."""
    sampling_params = {"rowShare": 0.8, "featuresPerNode": "sqrt"}
    return BoostedTrees(
        rounds=1250, learningRate=0.05, maxDepth=3, minRows=9, l2=0.0, **sampling_params
    )


def build_light_price_model() -> BoostedTrees:
    """Build a faster, smaller price model for cross-validation."""
    return BoostedTrees(rounds=360, learningRate=0.1, maxDepth=2)
