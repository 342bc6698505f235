"""Test the data preparation queries on small synthetic datasets with hand-computed expected results."""

import math

import pytest

from almoner.operators.bounded import create_local_df
from almoner.plans import houses, passengers
from almoner.recipes.passengers import FILE_SCHEMA

PASSENGERS = [
    (1, 1, 1, "Ash, Mrs. Ann", "female", 17.0, 1, 0, "T1", 101.0, "C1", "Q", "train"),
    (2, 0, 1, "Birch, Col. Bo", "male", 61.0, 3, 2, "T2", 10.0, None, "S", "train"),
    (
        3,
        1,
        1,
        "Cedar, Master. Cy",
        "male",
        None,
        None,
        1,
        "T3",
        None,
        None,
        None,
        "train",
    ),
    (4, 0, 3, "Dale Dee", "female", 0.5, 0, 0, "T4", 20.0, None, None, "train"),
    (5, None, 2, "Elm, Dona. Eva", None, None, 0, 0, "T5", 999.0, None, "S", "test"),
]
HOUSES = [
    {
        "id": 1,
        "mssubclass": 20,
        "mosold": 12,
        "alley": "Grvl",
        "poolqc": "Gd",
        "functional": "Mod",
        "overallqual": 7,
    },
    {
        "id": 2,
        "mssubclass": 21,
        "mosold": 1,
        "alley": "",
        "poolqc": "gd",
        "grlivarea": 100,
        "totalbsmtsf": 50,
    },
    {"id": 3, "overallqual": 2, "grlivarea": 0, "totalbsmtsf": 0},
]


@pytest.fixture(scope="module")
def tables(spark, small_data_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    schema = spark.read.parquet(f"{small_data_dir}/houses.parquet").schema
    create_local_df(spark, PASSENGERS, f"{FILE_SCHEMA}, origin string").write.parquet(
        f"{tables_dir}/passengers.parquet"
    )
    rows = (
        [(house | {"origin": "train"}).get(name) for name in schema.names]
        for house in HOUSES
    )
    create_local_df(spark, rows, schema.toDDL()).write.parquet(
        f"{tables_dir}/houses.parquet"
    )
    return str(tables_dir)


def assert_columns(df, **expected):
    assert df.orderBy(df.columns[0]).select(*expected).toArrow().to_pydict() == expected


def test_prepare_passengers(spark, tables):
    assert_columns(
        passengers.prepare_passengers(spark, tables),
        age=[17, 61, 39, 0.5, None],
        age_range=["Child", "Elderly", "Adult", "Baby", None],
        fare=[101, 10, 20, 20, 999],
        embarked=["Q", "S", "Q", "Q", "S"],
        has_family=[1, 5, None, 0, 0],
        title=["Mrs", "Rare", "Master", None, "Royal"],
    )


def test_review_table_has_unique_columns_and_prefers_cleaned_values(spark, tables):
    review_df = passengers.passenger_review_table(spark, tables)
    assert len(review_df.columns) == len(set(review_df.columns)) == 25
    assert_columns(
        review_df,
        age=[17, 61, 39, 0.5, None],
        ticket=["T1", "T2", "T3", "T4", "T5"],
        is_alone=[1, 0, 0, 0, 0],
        is_elderly=[0, 1, 0, 0, 0],
        is_highfare=[1, 0, 0, 0, 1],
        s_embarked=[0, 1, 1, 1, 1],
    )


def test_survival_network_features(spark, tables):
    assert_columns(
        passengers.survival_network_features(spark, tables),
        pclass=[3, 3, 3, 1],
        is_firstclass=[0, 0, 0, 1],
        age=[17, 61, 9, 3],
        fare=[101, 10, 9, 20],
        sibsp=[1, 3, 9, 0],
        has_siblings=[0, 1, 0, 0],
        sex=[0, 1, 1, 0],
        embarked_q=[1, 0, 1, 1],
    )


def test_house_imputation_encoding_and_grade_binning(spark, tables):
    assert_columns(
        houses.fill_house_defaults(spark, tables),
        alley=["Grvl", "", "None"],
        poolqc=["Gd", "gd", "No"],
    )
    assert_columns(
        houses.encode_house_scales(spark, tables),
        mssubclass=["SC20", "21", None],
        mosold=["Dec", "Jan", None],
        alley=["1", "", "None"],
        poolqc=[3, None, 0],
        functional=[5, 8, 8],
    )
    assert_columns(
        houses.coarsen_house_grades(spark, tables),
        simploverallqual=[3, None, 1],
        simplpoolqc=[2, None, 0],
        simplfunctional=[3, 4, 4],
    )


def test_house_features(spark, tables):
    features_df = houses.house_features(spark, tables)
    selected_df = features_df.filter(
        "feature RLIKE '^(grlivarea|totalbsmtsf|hasbsmt|mosold|poolqc)'"
    )
    expected = {(house_id, "grlivarea"): math.log(100) for house_id in (1, 2, 3)}
    expected |= {
        (1, "totalbsmtsf"): math.log(50) / 2,
        (2, "totalbsmtsf"): math.log(50),
        (2, "hasbsmt"): 1,
    }
    expected |= {(1, "poolqc"): 3, (2, "poolqc"): 1.5, (2, "mosold_Jan"): 1}
    assert {row[:2]: row.value for row in selected_df.collect()} == pytest.approx(
        expected
    )
