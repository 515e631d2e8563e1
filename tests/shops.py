"""A small synthetic shop sales dataset with a learnable label, independent of the rentals data."""

import random

from tabflow import FeatureSpec
from tabflow.operators.training import TrainSettings
from tabflow.operators.tuning import TuningConfig
from tests.support import INF, NAN, frame

SHOP_FEATURE_SPEC = FeatureSpec(
    key="day",
    categorical=("region",),
    numeric=("unit price", "staff"),
    label="sales",
    training_only=("refunds",),
    row_id="id",
)
SHOP_SCHEMA = """id bigint, data_version string, split string, day string, region string,
    `unit price` double, staff bigint, refunds bigint, sales double"""

JANUARY = "240101_000000"
FEBRUARY = "240201_000000"
MARCH = "240301_000000"

FAST_TUNING = TuningConfig(TrainSettings(num_epochs=3, learning_rate=0.01))
UNDERFIT_TUNING = TuningConfig(TrainSettings(num_epochs=1, learning_rate=1e-7))

_REGION_SALES_OFFSETS = {"north": 0, "south": 40, "west": -30}


def generate_shop_rows(
    num_rows=600,
    data_version=JANUARY,
    regions=tuple(_REGION_SALES_OFFSETS),
    train_noise=2.0,
):
    rng = random.Random(data_version)
    rows = []
    for index in range(num_rows):
        split = ("train", "train", "train", "val", "test")[index % 5]
        region = regions[index // 5 % len(regions)]
        price = rng.uniform(1, 9)
        staff = rng.randrange(9)
        noise = rng.gauss(0, train_noise if split == "train" else 2.0)
        sales = (
            200
            - 20 * abs(price - 5)
            + 6 * staff
            + _REGION_SALES_OFFSETS.get(region, 0)
            + noise
        )
        row_id = int(data_version[:6]) * 10**6 + index
        rows.append(
            (
                row_id,
                data_version,
                split,
                f"day {index}",
                region,
                price,
                staff,
                index % 4,
                sales,
            )
        )
    return rows


def generate_invalid_rows(data_version=JANUARY):
    """Generate rows with missing or non-finite features or labels for every split."""
    invalid_cases = [
        (None, NAN, None, 0, 180.0),
        ("", INF, 4, 0, 180.0),
        ("north", 1.0, 1, 0, None),
    ]
    invalid_cases.append(("north", 1.0, 1, 0, NAN))
    rows = [
        (data_version, split, None, *values)
        for split in ("train", "val", "test")
        for values in invalid_cases
    ]
    return [(-index, *row) for index, row in enumerate(rows, 1)]


def shops(spark, rows=None):
    return frame(spark, SHOP_SCHEMA, generate_shop_rows() if rows is None else rows)
