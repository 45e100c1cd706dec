"""Train/test splits for model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.schemas import DAY


def hold_out_latest_day(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set of all earlier days and a test set of the latest day."""
    latest_day = F.lit(raw.agg(F.max(DAY)).first()[0]).cast("string")
    return raw.filter(F.col(DAY) < latest_day), raw.filter(F.col(DAY) == latest_day)


def split_train_test(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts 75/25 into training and test sets, holding out ids that start with 0 to 3."""
    in_test_set = F.substring("id", 1, 1).isin(list("0123"))
    return raw.filter(~in_test_set), raw.filter(in_test_set)
