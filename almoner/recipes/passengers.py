"""Feature engineering and model definitions for passenger survival prediction."""

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.features.assembly import FeatureAssembler, FeatureModel
from almoner.features.encoders import Binner, LabelEncoder
from almoner.features.imputers import GroupMedianImputer, MedianImputer, ModeImputer
from almoner.features.stage import ParallelPipeline, ParamsMixin
from almoner.functions.lookups import recode
from almoner.functions.numbers import to_flag, sum_columns
from almoner.functions.text import contains_flag, extract_token
from almoner.models.boosting import BoostedTrees
from almoner.models.forest import RandomForest
from almoner.models.network import NeuralNetwork
from almoner.operators.columns import fill_constants, overwrite_where

KEY_COLUMNS = ("passengerid",)
FILE_SCHEMA = (
    "passengerid bigint, survived int, pclass int, name string, sex string, age double, "
    "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
)

# Titles that are too rare to train on, keyed by the group that replaces them.
TITLE_GROUPS = {
    "Rare": ("Don", "Rev", "Major", "Col", "Capt"),
    "Miss": ("Mme", "Ms", "Mlle"),
    "Royal": ("Lady", "Sir", "Countess", "Jonkheer", "Dona"),
}
TITLE_PATTERN = r"([A-Za-z]+)\."

# Age bins in years, and labels for the fare quartiles.
AGE_BIN_EDGES = [0, 2, 17, 55, 99]
AGE_BIN_LABELS = ["Baby", "Child", "Adult", "Elderly"]
FARE_BIN_LABELS = ["Low", "Med", "MedHigh", "High"]

# Neural network inputs: reversed class order (higher is better), null fill value for boys, and age assigned to infants.
CLASS_SWAP = {1: 3, 3: 1}
BOY_FILL_VALUE = 9
MIN_AGE = 3.0

NETWORK_FEATURES = [
    "embarked_q",
    "embarked_s",
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "is_married_fem",
    "is_firstclass",
    "is_kid",
    "has_siblings",
    "has_parent",
]

# Values are listed in order of preference because ties go to the first candidate.
NETWORK_PARAM_GRID = {
    "batch_size": (5, 10, 100),
    "epochs": (5, 10),
    "optimizer": ("adam", "rmsprop"),
}


def is_labelled() -> Column:
    """Return a predicate matching training rows with a valid ``survived`` label."""
    return (F.col("origin") == "train") & F.col("survived").isin(0, 1)


def title() -> Column:
    """Extract the raw title from the passenger's name."""
    return extract_token(F.col("name"), TITLE_PATTERN)


def group_rare_title(raw_title: Column) -> Column:
    """Map a rare title to its group in ``TITLE_GROUPS``."""
    return recode(
        raw_title,
        {
            rare_title: group
            for group, titles in TITLE_GROUPS.items()
            for rare_title in titles
        },
    )


def family_size() -> Column:
    """Return the number of relatives on board."""
    return sum_columns(F.col("sibsp"), F.col("parch"))


def name_flags() -> dict[str, Column]:
    """Return the binary features derived from the passenger's name."""
    return {
        "is_married_fem": contains_flag(F.col("name"), "Mrs"),
        "is_kid": contains_flag(F.col("name"), "Master"),
    }


def candidate_flags() -> dict[str, Column]:
    """Return the candidate binary features. Despite its name, ``is_alone`` means exactly one relative on board."""
    return {
        "is_firstclass": to_flag(F.col("pclass") == 1),
        "has_siblings": to_flag(F.col("sibsp") > 2),
        "has_parent": to_flag(F.col("parch") > 1),
        "is_alone": to_flag(family_size() == 1),
        "is_elderly": to_flag(F.col("age") > 60),
        "is_highfare": to_flag(F.col("fare") > 100),
        "s_embarked": 1 - to_flag(F.col("embarked").isin("C", "Q")),
    }


class TreeFeatureTransformer(ParamsMixin, Transformer):
    """Adds the name flags, ``has_family`` and ``title``, with rare titles grouped."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            name_flags()
            | {"has_family": family_size(), "title": group_rare_title(title())}
        )


class SurnameExtractor(ParamsMixin, Transformer):
    """Adds ``surname``, the part of ``name`` before the first comma."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("surname", F.substring_index("name", ",", 1))


class NetworkFeatureTransformer(ParamsMixin, Transformer):
    """Reverses ``pclass``, adds the flags, fills nulls for boys and sets ages below 1 to ``MIN_AGE``.

    The flags are computed after the reversal, so here ``is_firstclass`` marks third class.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        recoded_df = df.withColumn("pclass", recode(F.col("pclass"), CLASS_SWAP))
        flagged_df = recoded_df.withColumns(name_flags() | candidate_flags())
        defaults = dict.fromkeys(
            ("pclass", "age", "sibsp", "parch", "fare"), BOY_FILL_VALUE
        )
        filled_df = fill_constants(flagged_df, defaults, where=F.col("is_kid") == 1)
        return overwrite_where(filled_df, "age", F.col("age") < 1, MIN_AGE)


class EmbarkedEncoder(ParamsMixin, Transformer):
    """One-hot encodes ``embarked`` as ``embarked_q`` and ``embarked_s``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"embarked_{port.lower()}": to_flag(F.col("embarked") == port)
                for port in "QS"
            }
        )


def _imputation_stages(impute_fare: bool) -> list[Estimator | Transformer]:
    return [
        GroupMedianImputer(column="age", by="pclass"),
        *([MedianImputer(columns=["fare"])] if impute_fare else []),
        ModeImputer(columns=["embarked"]),
        Binner(
            column="age", output="age_range", edges=AGE_BIN_EDGES, labels=AGE_BIN_LABELS
        ),
    ]


def cleaning_stages(impute_fare: bool = True) -> list[Estimator | Transformer]:
    """Return the stages that add name flags and titles, impute missing values and bin ages."""
    return [
        TreeFeatureTransformer(),
        ParallelPipeline(
            ["pclass", "age", "fare", "embarked"], _imputation_stages(impute_fare)
        ),
    ]


def tree_feature_stages(impute_fare: bool = True) -> list[Estimator | Transformer]:
    """Return the stages that clean the data and assemble unscaled ``features`` for the tree models."""
    assembler = FeatureAssembler(
        numeric=["sex", "age", "fare", "is_married_fem", "is_kid", "has_family"],
        categorical=["pclass", "title", "age_range", "embarked"],
        levels={"age_range": AGE_BIN_LABELS},
    )
    # Mode imputation adds no new ``embarked`` category, so the assembler can be fitted on the unimputed rows.
    stages = [
        *_imputation_stages(impute_fare),
        LabelEncoder(columns=["sex"]),
        assembler,
    ]
    return [
        TreeFeatureTransformer(),
        ParallelPipeline(["pclass", "age", "fare", "embarked", "sex", "title"], stages),
    ]


def network_feature_stages(
    features: list[str] = NETWORK_FEATURES,
) -> list[Estimator | Transformer]:
    """Return the stages that assemble unscaled ``features`` for the neural networks."""
    stages = [
        MedianImputer(columns=["age", "fare"]),
        ModeImputer(columns=["embarked"]),
        LabelEncoder(columns=["sex"]),
    ]
    preprocessor = ParallelPipeline(["age", "fare", "embarked", "sex"], stages)
    return [
        NetworkFeatureTransformer(),
        preprocessor,
        EmbarkedEncoder(),
        FeatureModel(numeric=features),
    ]


def party_feature_stages() -> list[Estimator | Transformer]:
    """Return the stages for sparse ``features``, one-hot encoding surname, ticket and cabin to identify travel parties."""
    categorical = ["sex", "pclass", "title", "embarked", "surname", "ticket", "cabin"]
    assembler = FeatureAssembler(
        numeric=["age", "fare", "has_family"], categorical=categorical, sparse=True
    )
    return [TreeFeatureTransformer(), SurnameExtractor(), assembler]


def boosted_model() -> BoostedTrees:
    """Build the gradient-boosted tree classifier for survival."""
    return BoostedTrees(
        loss="logistic",
        rounds=100,
        maxDepth=5,
        learningRate=0.1,
        minGain=0.4,
        featuresPerTree=0.3,
    )


def build_party_model() -> BoostedTrees:
    """Build the boosted trees for the sparse features, without feature subsampling since most indicators are rare."""
    return BoostedTrees(
        loss="logistic", rounds=20, maxDepth=3, learningRate=0.3, minGain=0.4
    )


def build_party_network() -> NeuralNetwork:
    """Build the neural network for the sparse features, using few epochs to avoid overfitting to rare tickets."""
    return NeuralNetwork(
        hidden=[6, 6], classes=2, epochs=4, batchSize=5, learningRate=0.003
    )


def build_forest_model() -> RandomForest:
    """Build the random forest used as a baseline for the boosted trees."""
    return RandomForest(numTrees=500, impurity="entropy", seed=0)


def build_network_model(
    optimizer: str = "adam", epochs: int = 10, batch_size: int = 5
) -> NeuralNetwork:
    """Build a small neural network classifier for survival."""
    training_params = {
        "optimizer": optimizer,
        "epochs": epochs,
        "batchSize": batch_size,
        "learningRate": 0.003,
    }
    return NeuralNetwork(hidden=[6, 6], classes=2, **training_params)
