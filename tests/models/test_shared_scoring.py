"""A model shared by several test periods scores their rows in one call per batch."""

from dataclasses import dataclass

from pyspark import Accumulator

from holdfast.functions.time import from_micros
from holdfast.models.inference import with_margins
from holdfast.operators.folds import DateCount, DateRange
from tests.support import collect_sorted_tuples


def test_shared_model_runs_once_per_batch_and_scores_each_period(spark):
    @dataclass
    class DoublingModel:
        calls: Accumulator
        feature_names = ("mrr",)

        def margins(self, values):
            self.calls.add(1)
            return 2 * values[0]

    model = DoublingModel(spark.sparkContext.accumulator(0))
    df = spark.range(3, numPartitions=1).selectExpr(
        "id", "timestamp_micros(id) AS t0", "id + 1D AS mrr"
    )
    periods = [DateRange((DateCount(from_micros(micros), 1, 0),)) for micros in (0, 2)]
    actual = collect_sorted_tuples(with_margins(df, [model, model], ["id"], periods))
    assert (
        actual == [(0, [2.0, None]), (1, [None, None]), (2, [None, 6.0])]
        and model.calls.value == 1
    )
